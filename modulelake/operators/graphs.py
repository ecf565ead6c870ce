"""Connected components and chain resolution, each in a logarithmic number of iterations.

Every iteration is checkpointed to the shared scratch directory. This keeps query plans short and
limits recomputation after an executor failure to the current iteration.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from modulelake.operators.skew import skew_join, union_all
from modulelake.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_with_metrics,
)
from modulelake.sources.records import register_pickle_by_value

MAX_EDGES_IN_MEMORY = 1_000_000

# Larger partitions contract better, so later iterations coalesce to about this many edges per task.
EDGES_PER_TASK = 250_000


def merge_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Union the (src, dst) edges into ``roots``, the lowest node index in each node's component."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    return roots


def _to_star_edges(edges: pa.Table) -> pa.Table:
    """Link each node to the lowest-ranked node of its component within ``edges``."""
    endpoints = pa.chunked_array(edges["one"].chunks + edges["other"].chunks)
    ranks = pa.chunked_array(edges["one_rank"].chunks + edges["other_rank"].chunks)
    grouped = pa.table({"rank": ranks, "node": endpoints}).group_by(
        ["rank", "node"], use_threads=False
    )
    nodes = grouped.aggregate([]).sort_by(
        [("rank", "ascending"), ("node", "ascending")]
    )["node"]
    src, dst = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
    roots = merge_roots(np.arange(len(nodes)), src, dst)
    return pa.table({"node": nodes, "root": nodes.take(roots)})


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        num_edges += batch.num_rows
        if num_edges >= MAX_EDGES_IN_MEMORY:
            yield from _to_star_edges(pa.Table.from_batches(buffer)).to_batches()
            buffer, num_edges = [], 0
    if num_edges:
        yield from _to_star_edges(pa.Table.from_batches(buffer)).to_batches()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) labels for (one, other) edges with string or numeric node IDs.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). In each iteration, tasks first
    reduce their own edges to stars. Every node then merges into its lowest-ranked root, leaving a
    fraction of the nodes for the next iteration. No task has to hold a node's full adjacency list.
    """
    merge_history = []
    node_type = edges.schema["one"].dataType.simpleString()
    star_checkpointer = IterationCheckpointer("stars")
    for seed in itertools.count():
        ranked = edges.selectExpr(
            "one",
            "other",
            f"xxhash64(one, {seed}) AS one_rank",
            f"xxhash64(other, {seed}) AS other_rank",
        )
        stars = ranked.mapInArrow(
            _contract_partition, f"node {node_type}, root {node_type}"
        )
        stars, star_metrics = star_checkpointer.advance_measured(
            stars, edges="count(*)"
        )
        merged, merge_metrics = materialize_with_metrics(
            stars.groupBy("node").agg(
                expr(f"min_by(root, (xxhash64(root, {seed}), root)) AS component"),
                expr("min(root) <> max(root) AS bridges"),
            ),
            "merged",
            bridges="count_if(bridges)",
        )
        merged = merged.drop("bridges")
        merge_history.append(merged)
        if not merge_metrics["bridges"]:
            break
        relabelled = skew_join(stars, merged.toDF("node", "one"), ["node"]).select(
            "one", "root"
        )
        relabelled = skew_join(
            relabelled.distinct(), merged.toDF("root", "other"), ["root"]
        )
        edges = relabelled.filter("one <> other").select("one", "other").distinct()
        edges = edges.coalesce(math.ceil(star_metrics["edges"] / EDGES_PER_TASK))

    labels = merge_history.pop()
    label_checkpointer = IterationCheckpointer("labels")
    for merged in reversed(merge_history):
        resolved = skew_join(
            merged, labels.toDF("component", "final"), ["component"], "left"
        )
        labels = label_checkpointer.advance(
            resolved.selectExpr("node", "coalesce(final, component) AS component")
        )
    return labels


def resolve_chains(links: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Resolve (node, next) links to their roots by pointer jumping, within each ``scope`` group.

    ``links`` has one row per node, with a null ``next`` for terminal nodes. The result has each
    node's ``root``, the ``hops`` to it and a ``cyclic`` flag. Every iteration doubles the distance
    covered and resolves at least the shortest remaining acyclic chain, so once an iteration
    resolves nothing, all remaining chains lead into cycles.
    """
    state = links.selectExpr(
        *scope,
        "node",
        "coalesce(next, node) AS target",
        "IF(next IS NULL, 0L, 1L) AS hops",
        "next IS NULL AS closed",
    )
    state = materialize(state, "chains")
    resolved_dfs = []
    while True:
        successors = union_all([state, *resolved_dfs]).selectExpr(
            *scope, "node AS target", "struct(target, hops, closed) AS ahead"
        )
        resolved_dfs.append(state.filter("closed"))
        next_state = skew_join(
            state.filter("NOT closed"), successors, [*scope, "target"], "left"
        ).selectExpr(
            *scope,
            "node",
            "coalesce(ahead.target, target) AS target",
            "hops + coalesce(ahead.hops, 0) AS hops",
            "coalesce(ahead.closed, true) AS closed",
        )
        state, metrics = materialize_with_metrics(
            next_state, "chains", closed="count_if(closed)", open="count_if(NOT closed)"
        )
        if not metrics["closed"] or not metrics["open"]:
            return union_all([state, *resolved_dfs]).selectExpr(
                *scope,
                "node",
                "IF(closed, target, NULL) AS root",
                "INT(IF(closed, hops, NULL)) AS hops",
                "NOT closed AS cyclic",
            )


register_pickle_by_value(__name__)
