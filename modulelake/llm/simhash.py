"""Find and remove near-duplicate documents using SimHash fingerprints and BK-tree search.

At this Hamming radius, a single tree over all fingerprints would need a nearly full scan. Distinct
fingerprints are therefore sharded so that any two within the radius share a shard (Manku, Jain and
Das Sarma, 2007), and one tree is built per shard. Each task reduces its matches to a spanning
forest, so no stage enumerates all pairs in a group.

A skewed shard is split into parts of bounded size, and all its members probe the trees of the first
few. Any remaining parts are processed in another round. If near-duplicates caused the skew, most
are already connected by then and need not be compared with each other. If many are still
unconnected, the shard is split into finer shards on the bits in which its members differ.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    explode,
    expr,
    struct,
    xxhash64,
)

from modulelake.llm.batches import (
    doc_id_sort_key,
    text_or_empty,
    unique_column_name,
    with_computed_columns,
)
from modulelake.llm.bk_trees import build_forest, search_forest
from modulelake.llm.hashing import xxh64
from modulelake.llm.words import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
    split_words,
)
from modulelake.operators.graphs import connected_components, merge_roots
from modulelake.operators.skew import skew_join, union_all
from modulelake.scratch import materialize, materialize_with_metrics
from modulelake.sources.records import register_pickle_by_value

SHINGLE_WORDS = 4
HAMMING_RADIUS = 4
TREE_NODES = 2048

# Maximum number of trees a fingerprint probes per shard in one round.
TREES_PER_ROUND = 8

# Broadcast the trees if their total node count is within this limit (16 bytes per node).
MAX_BROADCAST_NODES = 100_000

_LOW_BIT_OF_EACH_BYTE = 0x0101010101010101


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the strict bitwise majority of each segment of hashes, with lengths given by ``counts``.

    Each sum counts eight bit positions at once, one per byte, so hashes are summed in chunks of at
    most 255 to avoid overflow.
    """
    n_chunks = -(-counts // 255)
    chunk_starts = np.repeat(lengths_to_offsets(counts)[:-1], n_chunks) + 255 * ranges(
        0, n_chunks
    )
    bit_counts = np.zeros((len(chunk_starts) + 1, 8, 8), np.int64)
    for bit in range(8):
        sums = np.add.reduceat(hashes >> bit & _LOW_BIT_OF_EACH_BYTE, chunk_starts)
        bit_counts[1:, :, bit] = sums.astype("<u8").view(np.uint8).reshape(-1, 8)
    bit_counts = np.diff(
        bit_counts.reshape(-1, 64).cumsum(axis=0)[lengths_to_offsets(n_chunks)], axis=0
    )
    return np.packbits(2 * bit_counts > counts[:, None], bitorder="little").view("<i8")


def compute_simhashes(
    texts: pa.Array, shingle_words: int = SHINGLE_WORDS
) -> np.ndarray:
    """Return the signed 64-bit SimHash of each text in a binary array."""
    words = split_words(texts)
    lengths = words.ends - words.starts + 1
    # Keep one space after each word, so that every shingle is a contiguous byte range.
    gap_starts = np.append(0, words.ends + 1)
    gaps = np.append(words.starts, len(words.data)) - gap_starts
    gap_idx = np.flatnonzero(gaps)
    data = np.delete(words.data, ranges(gap_starts[gap_idx], gaps[gap_idx]))
    starts = lengths_to_offsets(lengths)
    data[starts[1:] - 1] = ord(" ")

    n_words = np.diff(words.offsets)
    width = np.minimum(n_words, shingle_words)
    n_shingles = n_words - width + (n_words > 0)
    first_word = ranges(words.offsets[:-1], n_shingles)
    hashes = xxh64(
        data, starts[first_word], starts[first_word + np.repeat(width, n_shingles)] - 1
    )
    return _majority_bits(hashes, n_shingles)


def with_simhash(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a ``fingerprint`` column with the 64-bit SimHash of the full text, as a signed long.

    Text is split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in the XXH64
    of more than half of the shingles, including duplicates; a tie leaves it unset. A text shorter
    than ``shingle_words`` forms a single shingle, and a null or blank text has fingerprint zero.
    """

    def compute(texts: pa.Array) -> tuple[np.ndarray]:
        return (compute_simhashes(texts, shingle_words),)

    return with_computed_columns(docs, "fingerprint BIGINT", lambda: compute)


def shard_masks(
    n_fingerprints: int, radius: int, tree_nodes: int = TREE_NODES
) -> list[int]:
    """Return signed bit masks such that fingerprints within ``radius`` are equal under at least one.

    The bits are split into ``radius + j`` blocks, of which ``j`` must match exactly. Uses the
    smallest ``j`` that keeps the average shard size within half of ``tree_nodes``.
    """
    for n_matching in range(1, 6):
        n_blocks = radius + n_matching
        if n_fingerprints >> n_matching * (64 // n_blocks) <= tree_nodes // 2:
            break
    boundaries = [64 * i // n_blocks for i in range(n_blocks + 1)]
    masks = [(1 << end) - (1 << start) for start, end in itertools.pairwise(boundaries)]
    return [
        (sum(subset) ^ 2**63) - 2**63
        for subset in itertools.combinations(masks, n_matching)
    ]


def _to_ragged_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return lists.flatten().to_numpy().view(np.uint64), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def _build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values, offsets = _to_ragged_array(batch["members"])
        trees = batch.drop_columns("members")
        for name, array in zip(("nodes", "edges"), build_forest(values, offsets)):
            lists = pa.ListArray.from_arrays(
                offsets.astype(np.int32), array.view(np.int64)
            )
            trees = trees.append_column(name, lists)
        yield trees


def _search_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        (nodes, offsets), (edges, _) = _to_ragged_array(
            batch["nodes"]
        ), _to_ragged_array(batch["edges"])
        probes, probe_offsets = _to_ragged_array(batch["probes"])
        values, vertex_ids = np.unique(
            np.concatenate([probes, nodes]), return_inverse=True
        )
        roots = np.arange(len(values))
        matches = search_forest(
            nodes, edges, offsets, probes, offsets_to_segment_ids(probe_offsets), radius
        )
        for probe, node in matches:
            roots = merge_roots(
                roots, vertex_ids[probe], vertex_ids[len(probes) + node]
            )
        values = values.view(np.int64)
        has_parent = roots != np.arange(len(roots))
        yield pa.record_batch(
            {"one": values[has_parent], "other": values[roots[has_parent]]}
        )


def _plant(dealt: DataFrame, tree_nodes: int) -> tuple[DataFrame, int]:
    """Build a BK-tree per shard and ``part``; return the trees and the maximum ``loose_parts``.

    Members flagged as ``joined`` are already known to be connected and go in the shard's last parts.
    ``loose_parts`` is the number of parts that hold the other members.
    """
    part_counts = dealt.groupBy("shard").agg(
        expr(f"INT(ceil(count_if(NOT joined) / {tree_nodes})) AS loose_parts"),
        expr(f"INT(ceil(count_if(joined) / {tree_nodes})) AS joined_parts"),
    )
    skewed_shards, metrics = materialize_with_metrics(
        part_counts.filter("loose_parts > 1 OR joined_parts > 0"),
        "crowded",
        most="max(loose_parts)",
    )
    salt = "hash(fingerprint, shard)"
    part_expr = f"IF(joined, loose_parts + pmod({salt}, joined_parts), pmod({salt}, loose_parts)) AS part"
    members = (
        skew_join(dealt, skewed_shards, ["shard"], "left")
        .fillna(1, ["loose_parts"])
        .filter("loose_parts > 0")
        .groupBy("shard", "loose_parts", expr(part_expr))
        .agg(collect_list("fingerprint").alias("members"))
    )
    schema = "shard BIGINT, loose_parts INT, part INT, nodes ARRAY<BIGINT>, edges ARRAY<BIGINT>"
    return (
        materialize(members.mapInArrow(_build_trees, schema), "trees"),
        metrics["most"] or 1,
    )


def _search_first_trees(trees: DataFrame, radius: int, broadcast: bool) -> DataFrame:
    """Return edges (one, other) spanning all matches in each shard's first unconnected parts."""
    last_part = f"least(part, loose_parts - 1, {TREES_PER_ROUND - 1})"
    probes = trees.filter("part > 0 OR size(nodes) > 1").selectExpr(
        "shard", f"explode(sequence(0, {last_part})) AS part", "nodes AS probes"
    )
    searches = skew_join(
        probes, F.broadcast(trees) if broadcast else trees, ["shard", "part"]
    )
    return searches.select("probes", "nodes", "edges").mapInArrow(
        partial(_search_trees, radius=radius), "one BIGINT, other BIGINT"
    )


def _with_component(fingerprints: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each fingerprint's ``component``, defaulting to the fingerprint itself if it has no edges."""
    labelled = fingerprints.join(
        labels.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    return labelled.withColumn("component", coalesce("component", "fingerprint"))


def _split_skewed_shards(
    members: DataFrame, radius: int, max_unconnected: int
) -> DataFrame:
    """Flag each shard's largest ``component`` as ``joined``, and split shards with many other members.

    Bits are assigned round-robin to ``radius + 1`` masks, the most balanced bits first, so that
    every mask discriminates between the shard's members. Two members within ``radius`` are equal
    under at least one mask.
    """
    members = materialize(members, "members")
    component_sizes = members.groupBy("shard", "component").count()
    largest_components = component_sizes.groupBy("shard").agg(
        expr("max(struct(count, component)).component AS largest"),
        expr("sum(count) - max(count) AS loose"),
    )
    bit_biases = ", ".join(
        f"struct(abs(2 * sum(getbit(fingerprint, {bit})) - count(*)) AS leaning, {bit} AS bit)"
        for bit in range(64)
    )
    ranked_bits = members.groupBy("shard").agg(
        expr(f"sort_array(array({bit_biases})).bit AS bits")
    )
    mask_bits = f"filter(bits, (bit, rank) -> rank % {radius + 1} = turn)"
    mask = f"aggregate({mask_bits}, 0L, (mask, bit) -> mask | shiftleft(1L, bit))"
    masks = f"IF(loose > {max_unconnected}, transform(sequence(0, {radius}), turn -> {mask}), array(0L))"
    splits = largest_components.join(ranked_bits, "shard").selectExpr(
        "shard", "largest", f"{masks} AS masks"
    )
    return (
        skew_join(members, materialize(splits, "splits"), ["shard"])
        .withColumn("mask", explode("masks"))
        .selectExpr(
            "fingerprint",
            "xxhash64(shard, mask, fingerprint & mask) AS shard",
            "component = largest AS joined",
        )
    )


def build_similarity_edges(
    distinct_fingerprints: DataFrame,
    count: int,
    radius: int = HAMMING_RADIUS,
    tree_nodes: int = TREE_NODES,
    broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Return edges (one, other) between the ``count`` distinct fingerprints.

    The edges yield the same connected components as the full set of pairs within ``radius``.
    """
    if not 0 <= radius <= 16:
        raise ValueError("radius must be between 0 and 16")
    masks = shard_masks(count, radius, tree_nodes)
    shard_keys = ", ".join(
        f"xxhash64({mask}L, fingerprint & {mask}L)" for mask in masks
    )
    sharded = distinct_fingerprints.selectExpr(
        "fingerprint", f"explode(array({shard_keys})) AS shard", "false AS joined"
    )
    trees, max_unconnected_parts = _plant(sharded, tree_nodes)
    edges = _search_first_trees(trees, radius, count * len(masks) <= broadcast_nodes)
    while max_unconnected_parts > TREES_PER_ROUND:
        labels = connected_components(edges)
        pending_trees = trees.filter(
            f"loose_parts > {TREES_PER_ROUND} AND part >= {TREES_PER_ROUND}"
        )
        members = pending_trees.selectExpr("shard", "explode(nodes) AS fingerprint")
        sharded = _split_skewed_shards(
            _with_component(members, labels), radius, TREES_PER_ROUND * tree_nodes
        )
        trees, max_unconnected_parts = _plant(sharded, tree_nodes)
        new_edges = _search_first_trees(trees, radius, broadcast=False)
        edges = union_all([labels.toDF("one", "other"), new_edges])
    return edges


def _assign_components(
    fingerprints: DataFrame, order: str, radius: int, **search_options: int
) -> DataFrame:
    """Return each distinct fingerprint with its ``component`` and its minimum ``order`` as ``first``."""
    distinct_fingerprints, metrics = materialize_with_metrics(
        fingerprints.groupBy("fingerprint").agg(F.min(order).alias("first")),
        "distinct",
        count="count(*)",
    )
    edges = build_similarity_edges(
        distinct_fingerprints, metrics["count"], radius, **search_options
    )
    return _with_component(distinct_fingerprints, connected_components(edges))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    **search_options: int,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every input row.

    Documents match if their fingerprints differ in at most ``radius`` bits, and ``component_id`` is
    the smallest ``doc_id`` in the connected component. ``search_options`` accepts ``tree_nodes`` and
    ``broadcast_nodes``, which never affect the result.

    Null and blank texts have fingerprint zero and are matched like any other. Rows with duplicate
    ids are each matched on their own text. Rows with a null id are matched too, and a group of only
    such rows has a null ``component_id``. Other columns are ignored, and empty input returns an
    empty result.
    """
    fingerprints = with_simhash(docs.select("doc_id", "text"), shingle_words).drop(
        "text"
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    labelled = _assign_components(fingerprints, "doc_id", radius, **search_options)
    component_ids = labelled.groupBy("component").agg(
        F.min("first").alias("component_id")
    )
    assignments = skew_join(labelled.drop("first"), component_ids, ["component"])
    return skew_join(fingerprints, assignments, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest ``doc_id`` is kept, with nulls last. Ties are broken by the hash of
    the text, and any remaining ties arbitrarily.
    """
    key_cols = [unique_column_name(docs, "_row"), unique_column_name(docs, "_digest")]
    keyed_docs = docs.withColumns(
        dict(zip(key_cols, [doc_id_sort_key(), xxhash64(text_or_empty())]))
    )
    fingerprints = with_simhash(
        keyed_docs.select(struct(*key_cols).alias("row"), "text"), shingle_words
    )
    min_keys = (
        _assign_components(fingerprints, "row", radius)
        .groupBy("component")
        .agg(F.min("first").alias("row"))
    )
    # The deduplication and the join use the same key, so the texts are shuffled only once.
    return (
        keyed_docs.dropDuplicates(key_cols)
        .join(min_keys.select("row.*"), key_cols)
        .drop(*key_cols)
    )


register_pickle_by_value(__name__)
