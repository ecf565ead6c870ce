"""Vectorized BK-tree forests over 64-bit fingerprints (Burkhard and Keller, 1973).

A child is keyed by its Hamming distance to its parent, and its whole subtree is at that same
distance from the parent. A tree is stored as two arrays in breadth-first order: ``nodes``, and
``edges``, a bitmask per node in which bit ``d - 1`` marks a child at distance ``d``. The trees of
a forest are concatenated, and ``offsets`` gives the start of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from modulelake.llm.words import lengths_to_offsets, offsets_to_segment_ids, ranges
from modulelake.sources.records import register_pickle_by_value

MAX_VISITS_PER_BATCH = 1 << 15


def build_forest(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build one tree per segment of distinct unsigned ``values`` and return (nodes, edges)."""
    edges = np.zeros(len(values), np.uint64)
    levels = [offsets[:-1]]
    tree_ids = offsets_to_segment_ids(offsets)
    remaining = np.delete(np.arange(len(values)), levels[0])
    parent_idx = tree_ids[remaining]
    while len(remaining):
        distance = np.bitwise_count(values[remaining] ^ values[levels[-1][parent_idx]])
        edge_keys, first_idx, child_idx = np.unique(
            parent_idx * 64 + distance - 1, True, True
        )
        np.bitwise_or.at(
            edges, levels[-1][edge_keys // 64], 1 << (edge_keys % 64).astype(np.uint64)
        )
        levels.append(remaining[first_idx])
        remaining = np.delete(remaining, first_idx)
        parent_idx = np.delete(child_idx, first_idx)
    order = np.concatenate(levels)
    order = order[np.argsort(tree_ids[order], kind="stable")]
    return values[order], edges[order]


def search_forest(
    nodes: np.ndarray,
    edges: np.ndarray,
    offsets: np.ndarray,
    probes: np.ndarray,
    tree_ids: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all (probe, node) index pairs within ``radius``, searching each probe's assigned tree.

    From a node at distance ``d``, only edges from ``d - radius`` to ``d + radius`` can lead to a
    match. Matches are yielded in batches of bounded size.
    """
    prefix_masks = np.array(
        [(1 << min(max(d, 0), 64)) - 1 for d in range(-65, 130)], np.uint64
    )
    below_range_masks = prefix_masks[64 - radius :][:65]
    in_range_masks = prefix_masks[65 + radius :][:65] & ~below_range_masks
    child_offsets = lengths_to_offsets(np.bitwise_count(edges))[:-1]
    first_child = child_offsets + offsets_to_segment_ids(offsets) + 1
    stack = [(np.arange(len(probes)), offsets[tree_ids])]
    while stack:
        probe_idx, node_idx = stack.pop()
        if len(probe_idx) > MAX_VISITS_PER_BATCH:
            stack.append(
                (probe_idx[MAX_VISITS_PER_BATCH:], node_idx[MAX_VISITS_PER_BATCH:])
            )
            probe_idx = probe_idx[:MAX_VISITS_PER_BATCH]
            node_idx = node_idx[:MAX_VISITS_PER_BATCH]
        distance = np.bitwise_count(probes[probe_idx] ^ nodes[node_idx])
        matches = np.flatnonzero(distance <= radius)
        yield probe_idx[matches], node_idx[matches]
        candidate_edges = edges[node_idx] & in_range_masks[distance]
        if len(active := np.flatnonzero(candidate_edges)):
            node_idx = node_idx[active]
            counts = np.bitwise_count(candidate_edges[active]).astype(np.int64)
            starts = first_child[node_idx] + np.bitwise_count(
                edges[node_idx] & below_range_masks[distance[active]]
            )
            stack.append((np.repeat(probe_idx[active], counts), ranges(starts, counts)))


register_pickle_by_value(__name__)
