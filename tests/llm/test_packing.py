import random
import zlib
from collections import Counter, defaultdict

import numpy as np

from modulelake.llm import packing
from modulelake.llm.packing import Piece, pack_best_fit, pack_documents
from modulelake.llm.queries import packed_pieces
from tests.llm.support import make_df, library_ids, random_text, with_clashing_columns
from tests.support import read_rows


def packed_sizes(sizes, **kwargs):
    pieces = (
        Piece(doc_id, 0, size, np.arange(size)) for doc_id, size in enumerate(sizes)
    )
    windows = pack_best_fit(pieces, length=10, open_windows=2, **kwargs)
    return [
        ([len(piece.ids) for piece in window.pieces], window.leftover)
        for window in windows
    ]


def test_best_fit_picks_tightest_window_and_evicts_fullest():
    assert packed_sizes([5, 7, 2, 6, 4], max_padding=1) == [
        ([7, 2], False),
        ([6, 4], False),
        ([5], True),
    ]


def test_splits_piece_to_fill_window_exceeding_max_padding():
    assert packed_sizes([6, 6, 6], max_padding=1) == [([6, 4], False), ([6, 2], True)]
    assert packed_sizes([6, 6, 6], max_padding=10) == [([6], False)] * 3


def test_preserves_tokens_of_edge_case_rows_across_merge_rounds(spark, monkeypatch):
    monkeypatch.setattr(packing, "LEFTOVERS_PER_TASK", 12)
    rng = random.Random(8)
    rows = [(doc_id, random_text(rng, rng.randint(8, 24))) for doc_id in range(10, 300)]
    rows += [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, "a " * 63),
    ]
    rows.append((5, random_text(rng, 20_000)))
    docs = with_clashing_columns(make_df(spark, rows)).repartition(9)
    sequences = pack_documents(docs, length=64, open_windows=3, max_padding=2).collect()

    actual = Counter()
    for sequence in sequences:
        ids, end = np.frombuffer(sequence.token_ids, "<u4").tolist(), 0
        for doc_id, start, length, doc_tokens, offset in sequence.pieces:
            assert offset == end
            end += length
            actual.update(
                (doc_id, doc_tokens, *entry)
                for entry in enumerate(ids[offset:end], start)
            )
        assert end == len(ids) == sequence.n_tokens <= 64
    documents = [(doc_id, [*library_ids(text), 1]) for doc_id, text in rows]
    expected = (
        (doc_id, len(ids), *entry)
        for doc_id, ids in documents
        for entry in enumerate(ids)
    )
    assert actual == Counter(expected)
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert sum(sequence.n_tokens < 62 for sequence in sequences) <= 1


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(make_df(spark, [])).collect() == []


def test_packed_pieces_query_covers_all_tokens_with_low_padding(spark, data_dir):
    pieces = packed_pieces(spark, data_dir).collect()
    pieces_by_doc = defaultdict(list)
    for piece in pieces:
        pieces_by_doc[piece.doc_id].append(piece)
    for row in read_rows(data_dir, "documents"):
        ids = np.array([*library_ids(row["text"]), 1], "<u4")
        end = 0
        for piece in sorted(pieces_by_doc.pop(row["doc_id"])):
            assert (piece.start, piece.doc_tokens) == (end, len(ids))
            end += piece.length
            assert piece.ids_crc32 == zlib.crc32(ids[piece.start : end])
        assert end == len(ids)
    capacity = 2048 * len({piece.sequence_id for piece in pieces})
    assert (
        not pieces_by_doc
        and sum(piece.length for piece in pieces) > 0.99 * capacity - 2048
    )
