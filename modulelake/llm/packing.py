"""Pack tokenized documents into training sequences using online, bounded-space best-fit packing.

Each partition keeps a fixed number of open windows (bins) and adds each piece to the fullest one
that can hold it. If none can, the fullest window is emitted and a new one is opened. Underfilled
windows left at the end are merged across partitions; no other tokens are shuffled.
"""

from __future__ import annotations

import bisect
import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from modulelake.llm.batches import (
    Broadcast,
    releasing_memory,
    slice_by_bytes,
    text_or_empty,
)
from modulelake.llm.tokens import SLICE_BYTES, Encoder, load_vocabulary
from modulelake.operators.skew import union_all
from modulelake.scratch import materialize_with_metrics
from modulelake.sources.records import register_pickle_by_value

TOKEN_ID_DTYPE = np.dtype("<u4")

# Number of input windows and open windows per task when merging leftovers.
LEFTOVERS_PER_TASK = 256
MERGING_WINDOWS = 4

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "token_ids": pa.binary(),
        "pieces": pa.list_(pa.struct([(name, pa.int64()) for name in _PIECE_FIELDS])),
        "leftover": pa.bool_(),
    }
)
_free_space_key = attrgetter("room")


class Piece(NamedTuple):
    """A slice of token ``ids`` at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def part(self, start: int, end: int | None = None) -> Piece:
        """Return a slice, copying its IDs so an open window does not retain the whole document."""
        return Piece(
            self.doc_id, self.start + start, self.doc_tokens, self.ids[start:end].copy()
        )


@dataclass
class Window:
    room: int
    pieces: list[Piece] = field(default_factory=list)
    leftover: bool = False

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.room -= len(piece.ids)


def pack_best_fit(
    pieces: Iterable[Piece], length: int, open_windows: int, max_padding: int
) -> Iterator[Window]:
    """Pack pieces of at most ``length`` tokens, keeping at most ``open_windows`` windows open.

    If an evicted window would need more than ``max_padding`` padding tokens, it is first filled
    with a prefix of the piece that did not fit. Windows that still exceed ``max_padding`` at the
    end of the input are marked ``leftover``.
    """
    windows: list[Window] = []
    for piece in pieces:
        if len(windows) == open_windows and windows[-1].room < len(piece.ids):
            fullest = windows.pop(0)
            if (free_space := fullest.room) > max_padding:
                fullest.add(piece.part(0, free_space))
                piece = piece.part(free_space)
            yield fullest
        best_index = bisect.bisect_left(windows, len(piece.ids), key=_free_space_key)
        window = (
            windows.pop(best_index) if best_index < len(windows) else Window(length)
        )
        window.add(piece)
        if window.room:
            bisect.insort(windows, window, key=_free_space_key)
        else:
            yield window
    for window in windows:
        window.leftover = window.room > max_padding
        yield window


def _iter_document_pieces(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, length: int, end_id: int
) -> Iterator[Piece]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], SLICE_BYTES):
            doc_ids = batch["doc_id"][row_slice].to_pylist()
            for doc_id, ids in zip(doc_ids, encoder.encode(batch["text"][row_slice])):
                ids_with_eos = np.concatenate(
                    [ids, [end_id]], dtype=TOKEN_ID_DTYPE, casting="unsafe"
                )
                document = Piece(doc_id, 0, len(ids_with_eos), ids_with_eos)
                yield from (
                    document.part(i, i + length)
                    for i in range(0, len(ids_with_eos), length)
                )


def _iter_leftover_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
    for batch in batches:
        for token_bytes, pieces in zip(batch["token_ids"], batch["pieces"]):
            ids = np.frombuffer(token_bytes.as_py(), TOKEN_ID_DTYPE)
            for doc_id, start, length, doc_tokens, offset in map(
                dict.values, pieces.as_py()
            ):
                yield Piece(doc_id, start, doc_tokens, ids[offset : offset + length])


def _to_record_batches(
    windows: Iterable[Window], task_offset: int
) -> Iterator[pa.RecordBatch]:
    """Convert windows to Arrow batches of sequences.

    The upper 32 bits of each sequence ID hold the task index, counted across all packing rounds.
    """
    sequence_ids = itertools.count(
        (task_offset + TaskContext.get().partitionId()) << 32
    )

    def to_row(window: Window) -> tuple:
        pieces, offset = [], 0
        for doc_id, start, doc_tokens, ids in window.pieces:
            pieces.append((doc_id, start, len(ids), doc_tokens, offset))
            offset += len(ids)
        token_bytes = b"".join(piece.ids for piece in window.pieces)
        return next(sequence_ids), offset, token_bytes, pieces, window.leftover

    for rows in itertools.batched(map(to_row, windows), 256):
        yield pa.record_batch(list(zip(*rows)), schema=_SEQUENCE_SCHEMA)


def pack_documents(
    docs: DataFrame,
    length: int = 2048,
    end_id: int = 1,
    open_windows: int = 64,
    max_padding: int = 16,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, ``token_ids`` and ``pieces``.

    Each document is tokenized and terminated with ``end_id``. It is split every ``length`` tokens,
    and otherwise only to keep a sequence's padding within ``max_padding``; at most one sequence
    exceeds that limit. With ``max_padding=length``, documents that fit in one sequence are never
    split.

    ``token_ids`` holds unpadded little-endian uint32 IDs. Each entry in ``pieces`` maps ``length``
    tokens at ``offset`` in the sequence to position ``start`` in document ``doc_id``, which has
    ``doc_tokens`` tokens in total. Sequence IDs are unique but not consecutive. The assignment of
    documents to sequences depends on the partitioning and is fixed once this function returns.

    Every row is packed, including duplicates and rows with a null ID. Null or empty text produces
    only ``end_id``. Ties between equally full windows go to the one that reached that size first.
    Other columns are ignored, and empty input produces no sequences.
    """
    if length < 1 or open_windows < 1:
        raise ValueError("length and open_windows must be positive")
    vocabulary = Broadcast(docs.sparkSession, load_vocabulary(tokenizer_path))

    def run_packing_round(
        df: DataFrame, read_pieces, max_windows: int, task_offset: int
    ):
        @releasing_memory
        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            windows = pack_best_fit(
                read_pieces(batches), length, max_windows, max_padding
            )
            return _to_record_batches(windows, task_offset)

        return materialize_with_metrics(
            df.mapInArrow(pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA)),
            "sequences",
            leftovers="count_if(leftover)",
            next_task="shiftright(max(sequence_id), 32) + 1",
        )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        return _iter_document_pieces(
            batches, Encoder(vocabulary.load()), length, end_id
        )

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().cast("binary"))
    sequences, metrics = run_packing_round(
        texts.toDF("doc_id", "text"), tokenize, open_windows, 0
    )
    completed_dfs = []
    while metrics["leftovers"] > 1:
        # Each round shrinks the leftovers. The last uses one open window, so at most one remains.
        completed_dfs.append(sequences.where("NOT leftover"))
        num_tasks = math.ceil(metrics["leftovers"] / LEFTOVERS_PER_TASK)
        leftovers = sequences.where("leftover").repartition(num_tasks)
        sequences, metrics = run_packing_round(
            leftovers.sortWithinPartitions("sequence_id"),
            _iter_leftover_pieces,
            MERGING_WINDOWS if num_tasks > 1 else 1,
            metrics["next_task"],
        )
    return union_all([*completed_dfs, sequences]).drop("leftover")


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with its ``token_ids`` and their CRC-32 checksum."""
    ids_expr = "substring(token_ids, INT(4 * piece.offset + 1), INT(4 * piece.length))"
    return sequences.selectExpr(
        "sequence_id",
        f"inline(transform(pieces, piece -> struct(piece, {ids_expr}))) AS (piece, ids)",
    ).selectExpr(
        "piece.doc_id",
        "piece.start",
        "piece.length",
        "crc32(ids) AS ids_crc32",
        "piece.doc_tokens",
        "sequence_id",
        "piece.offset",
        "ids AS token_ids",
    )


register_pickle_by_value(__name__)
