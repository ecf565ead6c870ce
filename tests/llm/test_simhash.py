import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from modulelake.llm import simhash
from modulelake.llm.bk_trees import build_forest, search_forest
from modulelake.llm.hashing import xxh64
from modulelake.llm.queries import simhash_groups
from tests.llm.support import (
    ascii_lower,
    assert_clashing_columns_kept,
    make_df,
    get_executed_plan,
    random_text,
    with_clashing_columns,
)
from tests.support import read_rows, collect_sorted


def plain_simhash(text) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        int(2 * (hashes >> bit & 1).sum() > len(hashes)) << bit for bit in range(64)
    )


def brute_force_components(fingerprints: list[int], radius: int = 4) -> np.ndarray:
    """Compare all pairs and label each fingerprint with the lowest index in its connected component."""
    values = np.array(fingerprints, np.uint64)
    labels = np.arange(len(fingerprints))
    adjacency = np.bitwise_count(values[:, None] ^ values) <= radius
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1), labels
    ):
        labels = min_labels
    return labels


def brute_force_groups(rows):
    fingerprints = [plain_simhash(text) for _, text in rows]
    labels = brute_force_components(fingerprints)
    min_doc_ids = {}
    for (doc_id, _), label in zip(rows, labels):
        if doc_id is not None:
            min_doc_ids[label] = min(doc_id, min_doc_ids.get(label, doc_id))
    return [
        (row[0], value, min_doc_ids.get(label))
        for row, value, label in zip(rows, fingerprints, labels)
    ]


def make_clustered_fingerprints(
    rng: random.Random, num_clusters: int, cluster_size: int
) -> list[int]:
    """Generate clusters of distinct fingerprints by flipping 1-5 bits of earlier cluster members."""
    fingerprints = []
    for _ in range(num_clusters):
        cluster = [rng.getrandbits(64)]
        for _ in range(cluster_size):
            flipped_bits = rng.sample(range(64), rng.randint(1, 5))
            cluster.append(rng.choice(cluster) ^ sum(1 << bit for bit in flipped_bits))
        fingerprints += cluster
    return list(dict.fromkeys(fingerprints))


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(3)
    base_text = random_text(rng, 3000)
    long_text = random_text(rng, 40_000)
    unique_text = random_text(rng, 50)
    rows = [
        (None, base_text),
        (30, base_text.upper().replace("É", "é")),
        (20, f"{base_text} end"),
    ]
    rows += [
        (3, None),
        (2, ""),
        (4, " \t\n"),
        (5, "two\n words"),
        (6, "Two words"),
        (6, "other"),
    ]
    return rows + [(7, long_text), (7, long_text), (None, unique_text)]


@given(st.binary(max_size=150))
@settings(deadline=None, max_examples=25)
def test_span_hashes_match_xxhash(data):
    ends = np.arange(len(data) + 1)
    hashes = xxh64(np.frombuffer(data, np.uint8), ends // 7, ends)
    assert hashes.tolist() == [
        xxhash.xxh64_intdigest(data[end // 7 : end], 42) for end in ends
    ]


@given(st.lists(st.text("aB é😀\t\n\x1c ", max_size=80), min_size=1, max_size=5))
@settings(deadline=None, max_examples=60)
def test_simhashes_match_reference_implementation(texts):
    actual = simhash.compute_simhashes(pa.array([text.encode() for text in texts]))
    assert actual.view(np.uint64).tolist() == list(map(plain_simhash, texts))


@pytest.mark.parametrize("radius", [0, 4, 16])
def test_bk_tree_search_returns_exactly_the_neighbours_within_radius(radius):
    values = np.array(
        [
            0,
            2**64 - 1,
            2**64 - 2,
            *make_clustered_fingerprints(random.Random(4), 6, 150),
        ],
        np.uint64,
    )
    offsets = np.array([0, 400, 401, len(values)])
    nodes, edges = build_forest(values, offsets)
    tree_ids = np.repeat(np.arange(3), np.diff(offsets))
    actual = [
        pair
        for probe, node in search_forest(
            nodes, edges, offsets, values, tree_ids, radius
        )
        for pair in zip(values[probe], nodes[node])
    ]
    is_neighbour = (np.bitwise_count(values[:, None] ^ values) <= radius) & (
        tree_ids[:, None] == tree_ids
    )
    assert sorted(actual) == sorted(map(tuple, values[np.argwhere(is_neighbour)]))


@pytest.mark.parametrize("count, tables", [(10**6, 5), (10**9, 15), (10**11, 35)])
def test_near_duplicates_share_a_shard_at_each_corpus_size(count, tables):
    masks = simhash.shard_masks(count, 4)
    rng = random.Random(5)
    assert len(masks) == tables
    for _ in range(2000):
        difference = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not difference & mask for mask in masks)


def components_from_links(
    spark, fingerprints: list[int], **search_options: int
) -> list[int]:
    """Build similarity edges and label each fingerprint with the lowest index in its connected component."""
    signed_values = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = make_df(
        spark, [(value,) for value in signed_values], "fingerprint BIGINT"
    )
    labels = dict(zip(signed_values, itertools.count()))
    for src, dst in simhash.build_similarity_edges(
        fingerprints_df, len(fingerprints), **search_options
    ).collect():
        low, high = sorted([labels[src], labels[dst]])
        if low != high:
            labels = {
                value: low if label == high else label
                for value, label in labels.items()
            }
    return list(labels.values())


@pytest.fixture
def loose_parts(monkeypatch) -> list[int]:
    """Record the maximum number of unmerged parts in any shard for each search round."""
    original_plant = simhash._plant
    max_parts_per_round = []

    def plant_spy(*args):
        trees, max_parts = original_plant(*args)
        max_parts_per_round.append(max_parts)
        return trees, max_parts

    monkeypatch.setattr(simhash, "_plant", plant_spy)
    return max_parts_per_round


def test_skewed_shards_preserve_components_without_broadcast(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    fingerprints = make_clustered_fingerprints(random.Random(6), 3, 250)
    actual = components_from_links(
        spark, fingerprints, tree_nodes=16, broadcast_nodes=0
    )
    assert actual == brute_force_components(fingerprints).tolist()


def test_search_skips_already_connected_near_duplicates(spark, loose_parts):
    rng = random.Random(7)
    near_duplicates = [0xF0E1D2C3B4A59687 ^ low_bits for low_bits in range(2048)]
    # Each outlier is within the radius of exactly one near-duplicate and shares only the skewed shard with it.
    bit_flips = (
        [rng.randrange(start, start + 12) for start in (12, 25, 38)] for _ in range(40)
    )
    outliers = [
        rng.choice(near_duplicates) ^ sum(1 << bit for bit in [11, *bits])
        for bits in bit_flips
    ]
    fingerprints = list(dict.fromkeys(near_duplicates + outliers))
    assert components_from_links(spark, fingerprints, tree_nodes=16) == [0] * len(
        fingerprints
    )
    assert loose_parts[0] >= 128 and loose_parts[1:] in ([1], [2], [3])


def test_splits_skewed_shard_of_dissimilar_fingerprints(spark, loose_parts):
    rng = random.Random(8)
    originals = [rng.getrandbits(52) << 12 for _ in range(1000)]
    # Flip one bit in each block but the first, so each pair shares only the shard common to all fingerprints.
    bit_flips = (
        [rng.randrange(start, start + 13) for start in (12, 25, 38, 51)]
        for _ in originals
    )
    near_duplicates = [
        value ^ sum(1 << bit for bit in bits)
        for value, bits in zip(originals, bit_flips)
    ]
    actual = components_from_links(spark, originals + near_duplicates, tree_nodes=16)
    assert actual == brute_force_components(originals + near_duplicates).tolist()
    assert loose_parts == [125, 1]


def test_edge_case_groups_match_brute_force(spark, odd_rows):
    groups = simhash.find_near_duplicate_groups(
        with_clashing_columns(make_df(spark, odd_rows))
    ).collect()
    actual = Counter(
        (doc_id, value % 2**64, component) for doc_id, value, component in groups
    )
    assert actual == Counter(brute_force_groups(odd_rows))


def test_deduplication_keeps_one_row_per_group_and_shuffles_texts_once(
    spark, odd_rows, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result = simhash.drop_near_duplicates(
        with_clashing_columns(make_df(spark, odd_rows))
    )
    assert (
        get_executed_plan(result).partition("Scan ExistingRDD")[0].count("Exchange")
        == 1
    )
    deduplicated_rows = result.collect()
    assert Counter(row.doc_id for row in deduplicated_rows) == Counter(
        [20, 2, 5, 6, 7, None]
    )
    assert_clashing_columns_kept(deduplicated_rows)


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_near_duplicate_groups(make_df(spark, [])).collect() == []


def test_simhash_groups_query_matches_brute_force(spark, data_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]
    expected = [
        (doc_id, f"{value:016x}", component)
        for doc_id, value, component in brute_force_groups(rows)
    ]
    assert collect_sorted(simhash_groups(spark, data_dir)) == sorted(expected)
