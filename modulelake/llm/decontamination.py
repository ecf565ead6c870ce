"""Find and remove the passages of training documents that occur in benchmark items.

Tasks compile the items into a suffix automaton and write it to shared storage, and the documents
are streamed through it partition by partition. A benchmark too large for one automaton is split
into blocks, which are compiled in parallel and matched several at a time in each document scan.
"""

from __future__ import annotations

import itertools
import math
import pickle
import string
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    expr,
    lit,
    regexp_extract_all,
    sha2,
    struct,
    translate,
    when,
)

from modulelake.llm.batches import (
    text_or_empty,
    unique_column_name,
    with_computed_columns,
)
from modulelake.llm.suffix_automaton import SuffixAutomaton
from modulelake.llm.words import (
    Words,
    build_byte_mask_table,
    lengths_to_offsets,
    split_words,
)
from modulelake.operators.skew import union_all
from modulelake.scratch import materialize, materialize_with_metrics, scratch_path
from modulelake.sources.files import ContentAddressedStore, Opener
from modulelake.sources.records import register_pickle_by_value

WINDOW_WORDS = 10
WORD_CHAR_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"

# Approximate bytes of benchmark items per automaton. At this size an automaton uses about 30 MB.
BLOCK_BYTES = 1 << 20
BLOCKS_PER_PASS = 8

_WORD_BYTES = build_byte_mask_table(WORD_CHAR_PATTERN.encode())
_CHUNK_WORDS = 1024
_SLICE_BYTES = 2 << 20
_SPAN_FIELDS = ("start_word", "end_word", "start_byte", "end_byte")
_MATCH_SCHEMA = (
    "n_words BIGINT, n_hit BIGINT, item_ids ARRAY<STRING>, "
    f"spans ARRAY<STRUCT<{', '.join(f'{name}: INT' for name in _SPAN_FIELDS)}>>"
)


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans."""
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = starts[1:] > ends[:-1]
    return starts[np.append(True, has_gap)], ends[np.append(has_gap, True)]


class _BenchmarkBlock:
    """A suffix automaton over one benchmark block, built from (item_id, words) rows."""

    def __init__(self, pieces: pa.Table, window: int) -> None:
        word_lists = pieces["words"].combine_chunks()
        words = word_lists.flatten().cast(pa.large_binary()).dictionary_encode()
        offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
        self._vocabulary = words.dictionary
        self._item_ids = pieces["item_id"].to_pylist()
        self._automaton = SuffixAutomaton(words.indices.to_numpy(), offsets, window)

    def hits(
        self, words: Words
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, set[str]]]:
        """Yield (row index, span start words, span end words, item ids) for each matching text."""
        word_ids = (
            pc.index_in(words.as_array(), self._vocabulary).fill_null(-1).to_numpy()
        )
        matches = np.stack(self._automaton.find(word_ids, words.offsets))
        matches = matches[:, np.argsort(matches[0])]
        bounds = np.searchsorted(matches[0], words.offsets)
        for row in np.flatnonzero(np.diff(bounds)).tolist():
            starts, ends, states = matches[:, bounds[row] : bounds[row + 1]]
            item_ids = {
                self._item_ids[item] for item in self._automaton.items_with(states)
            }
            yield row, *_merge_spans(
                starts - words.offsets[row], ends - words.offsets[row]
            ), item_ids


def _find_matches(
    blocks: Sequence[_BenchmarkBlock], texts: pa.Array, earlier: pa.Array | None = None
) -> tuple:
    """Match each text against the blocks and merge in its ``earlier`` matches from prior passes."""
    words = split_words(texts, _WORD_BYTES)
    hits_by_row = defaultdict(list)
    for block in blocks:
        for row, *hit in block.hits(words):
            hits_by_row[row].append(hit)
    for row, prior_hits in enumerate([] if earlier is None else earlier.to_pylist()):
        for prior_hit in prior_hits or ():
            bounds = (
                [span[field] for span in prior_hit["spans"]]
                for field in ("start_word", "end_word")
            )
            hits_by_row[row].append((*bounds, prior_hit["item_ids"]))

    n_hit = [0] * len(texts)
    item_ids = [()] * len(texts)
    spans = [()] * len(texts)
    for row, row_hits in hits_by_row.items():
        starts, ends, id_sets = zip(*row_hits)
        starts, ends = _merge_spans(np.concatenate(starts), np.concatenate(ends))
        word_offset = words.offsets[row]
        byte_offset = words.origins[row]
        byte_bounds = (
            words.starts[word_offset + starts] - byte_offset,
            words.ends[word_offset + ends - 1] - byte_offset,
        )
        spans[row] = list(zip(starts, ends, *byte_bounds))
        n_hit[row], item_ids[row] = (ends - starts).sum(), sorted(
            set().union(*id_sets) - {None}
        )
    return np.diff(words.offsets), n_hit, item_ids, spans


def _build_matcher(locations: Sequence[str]) -> Callable[..., tuple]:
    """Load the compiled blocks from ``locations`` and bind them to ``_find_matches``."""
    opener, blocks = Opener(), []
    for location in locations:
        with opener.open(location) as file:
            blocks.append(pickle.loads(file.read()))
    return partial(_find_matches, blocks)


def _compile_blocks(benchmark: DataFrame, window: int, block_bytes: int) -> list[str]:
    """Compile the normalised items in blocks of bounded size, and return the blocks' locations.

    Long items are split into overlapping chunks.
    """
    spark = benchmark.sparkSession
    store = ContentAddressedStore(spark, scratch_path(spark, "automata"))

    def compile_block(pieces: pa.Table) -> pa.Table:
        staged_file = store.draft([cloudpickle.dumps(_BenchmarkBlock(pieces, window))])
        return pa.table({"location": [store.keep(staged_file)]})

    lowercase_text = translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    starts_sql = f"sequence(1, greatest(size(words) - {window - 1}, 1), {_CHUNK_WORDS})"
    chunks_sql = f"transform({starts_sql}, start -> slice(words, start, {_CHUNK_WORDS + window - 1}))"
    items_df = benchmark.select(
        col("item_id").cast("string"),
        regexp_extract_all(lowercase_text, lit(f"{WORD_CHAR_PATTERN}+"), 0).alias(
            "words"
        ),
    )
    chunks_df, metrics = materialize_with_metrics(
        items_df.filter("size(words) > 0")
        .selectExpr("item_id", f"explode({chunks_sql}) AS words")
        .distinct(),
        "items",
        size="sum(octet_length(concat_ws(' ', item_id, words)))",
    )
    num_blocks = max(math.ceil((metrics["size"] or 0) / block_bytes), 1)
    # Set the partition count explicitly: blocks are small but expensive to compile, and Spark
    # would otherwise coalesce them by size.
    compiled_df = (
        chunks_df.selectExpr(
            "*", f"pmod(xxhash64(item_id, words), {num_blocks}) AS block"
        )
        .repartition(num_blocks, "block")
        .groupBy("block")
        .applyInArrow(compile_block, "location STRING")
    )
    return [row.location for row in compiled_df.collect()]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
    blocks_per_pass: int = BLOCKS_PER_PASS,
) -> DataFrame:
    """Annotate each document with its overlap with the (item_id, text) rows of ``benchmark``.

    Words are runs of digits, lower-cased A-Z and non-ASCII characters. A word is a hit if it is in
    a match of at least ``window`` words, or in one that covers a whole item. The new columns are
    ``n_words``, ``n_hit``, the matching ``item_ids`` as sorted strings, and ``spans``: the maximal
    runs of hits, from ``start_word`` and ``start_byte`` up to ``end_word`` and ``end_byte``.

    Each automaton holds ``block_bytes`` of items, and the documents are scanned once for every
    ``blocks_per_pass`` automata. These settings bound task memory and do not change the result.
    The documents are not shuffled when a single pass is enough.

    A null text has no words, and an item without words matches nothing. Items with the same id
    count as one. An item with a null id produces hits but is omitted from ``item_ids``. Documents
    are matched independently, so their ids and duplicates do not matter, and texts are never
    truncated. An empty benchmark produces no hits, and empty ``docs`` produce an empty result.
    """

    def scan(df: DataFrame, blocks: Sequence[str], *earlier: Column) -> DataFrame:
        matcher_factory = partial(_build_matcher, blocks)
        return with_computed_columns(
            df, _MATCH_SCHEMA, matcher_factory, *earlier, slice_bytes=_SLICE_BYTES
        )

    block_locations = _compile_blocks(benchmark, window, block_bytes)
    if len(block_locations) <= blocks_per_pass:
        return scan(docs, block_locations)

    *prior_passes, final_pass = itertools.batched(block_locations, blocks_per_pass)
    digest_col = unique_column_name(docs, "_digest")
    prior_col = unique_column_name(docs, "_earlier")
    hit_dfs = []
    keyed_df = docs.withColumn(digest_col, sha2(text_or_empty(), 256))
    for blocks in prior_passes:
        matches_df = scan(keyed_df.select(digest_col, "text"), blocks)
        matches_df = matches_df.filter("n_hit > 0").select(
            digest_col, "item_ids", "spans"
        )
        hit_dfs.append(materialize(matches_df, "hits"))
    hits_agg = collect_set(struct("item_ids", "spans")).alias(prior_col)
    prior_hits_df = materialize(
        union_all(hit_dfs).groupBy(digest_col).agg(hits_agg), "hits"
    )
    return scan(
        keyed_df.join(prior_hits_df, digest_col, "left"), final_pass, col(prior_col)
    ).drop(digest_col, prior_col)


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_coverage: float = 0.5,
) -> DataFrame:
    """Replace each ``find_contamination`` span with a newline, keeping the columns of ``docs``.

    A document is dropped if the fraction of its words that are hits exceeds ``max_coverage``; 0
    drops every contaminated document. Rows without hits, including null texts, are unchanged.
    Spans come from the original text: words that become adjacent after removal are not rematched.
    """
    original_col = unique_column_name(docs, "_original")
    packed_df = docs.select(struct("*").alias(original_col), "text")
    matches_df = find_contamination(packed_df, benchmark, window)
    starts_sql = "array_prepend(spans.end_byte, 0)"
    ends_sql = "array_append(spans.start_byte, octet_length(text))"
    substring_sql = "(start, end) -> STRING(substring(bytes, start + 1, end - start))"
    segments_sql = f"transform(array(BINARY(text)), bytes -> zip_with({starts_sql}, {ends_sql}, {substring_sql}))[0]"
    clean_text = when(col("n_hit") > 0, array_join(expr(segments_sql), "\n")).otherwise(
        col("text")
    )
    return (
        matches_df.filter(col("n_hit") <= max_coverage * col("n_words"))
        .select(col(original_col).withField("text", clean_text).alias(original_col))
        .select(f"{original_col}.*")
    )


register_pickle_by_value(__name__)
