"""Joins, row numbering and consecutive run detection that stay parallel under data skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from modulelake.scratch import materialize

DEFAULT_BLOCK_SIZE = 4096


def skew_join(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split hot keys on the left side.

    Spark broadcasts a side that it measures as small. Otherwise it splits skewed partitions, but
    only if both sides come directly from a shuffle and no downstream operator relies on the join's
    partitioning. An adjacent ``groupBy`` on the join key breaks one of these conditions, leaving the
    hot key in a single task. Adding a derived hash column to the join keys gives the join its own
    partitioning, which no upstream or downstream operator can reuse.
    """
    key_hash_expr = f"hash(CAST({on[0]} AS STRING)) AS _key_hash"
    joined_df = left_df.selectExpr("*", key_hash_expr).join(
        right_df.selectExpr("*", key_hash_expr), [*on, "_key_hash"], how
    )
    return joined_df.drop("_key_hash")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition the rows into similarly sized partitions, with the partition ID in ``_range``.

    The result is materialized because range boundaries are sampled and would change on recomputation.
    """
    partitioned_df = df.repartitionByRange(*order_by).selectExpr(
        "*", "spark_partition_id() AS _range"
    )
    return materialize(partitioned_df, "ranges")


def _range_row_number_expr(group_by: Sequence[str], order_by: Sequence[str]) -> str:
    partition_by = ", ".join([*group_by, "_range"])
    return f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {', '.join(order_by)})"


def add_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_column: str
) -> tuple[DataFrame, int]:
    """Add a 1-based global row number and return the result with the total row count.

    Only the per-partition row counts are collected to the driver.
    """
    partitioned_df = _range_partition(df, order_by)
    partition_sizes = dict(partitioned_df.groupBy("_range").count().collect())
    offsets = [
        0,
        *accumulate(
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0) + 1)
        ),
    ]
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    row_number_expr = (
        f"{offset_expr} + {_range_row_number_expr([], order_by)} AS {output_column}"
    )
    return partitioned_df.selectExpr(*df.columns, row_number_expr), offsets[-1]


def add_group_row_number(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add a 1-based row number within each group, without sending a whole group to one task.

    Each range partition is numbered independently, then offset by the group's row count in the
    preceding partitions. The ``group_by`` columns must not be null.
    """
    partitioned_df = _range_partition(df, [*group_by, *order_by])
    range_keys = [*group_by, "_range"]
    offset_expr = (
        f"sum(_rows) OVER (PARTITION BY {', '.join(group_by)} ORDER BY _range) - _rows"
    )
    sizes_df = partitioned_df.groupBy(*range_keys).agg(expr("count(*) AS _rows"))
    return partitioned_df.join(
        sizes_df.selectExpr(*range_keys, f"{offset_expr} AS _offset"), range_keys
    ).selectExpr(
        *df.columns,
        f"_offset + {_range_row_number_expr(group_by, order_by)} AS {output_column}",
    )


def find_consecutive_runs(
    df: DataFrame,
    group_by: Sequence[str],
    value_column: str,
    block: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Return the maximal runs (run_start, run_end) of consecutive integers in each group.

    Values must be distinct within a group. This is a two-stage gaps-and-islands query: runs are
    first found within blocks of ``block`` values. Only those that touch a block boundary, at most
    two per block, are then merged across the group.
    """
    group_keys = ", ".join(group_by)
    block_window = f"PARTITION BY {group_keys}, _block ORDER BY {value_column}"
    block_runs_df = (
        df.selectExpr(
            *group_by, value_column, f"floor({value_column} / {block}) AS _block"
        )
        .selectExpr(
            "*",
            f"CAST({value_column} AS BIGINT) - row_number() OVER ({block_window}) AS _run",
        )
        .groupBy(*group_by, "_block", "_run")
        .agg(
            expr(f"min({value_column}) AS run_start"),
            expr(f"max({value_column}) AS run_end"),
        )
    )
    is_interior = (
        f"run_start > _block * {block} AND run_end < (_block + 1) * {block} - 1"
    )
    cumulative_length_expr = f"sum(run_end - run_start + 1) OVER (PARTITION BY {group_keys}, _inner ORDER BY run_start)"
    return (
        block_runs_df.selectExpr(
            *group_by,
            "run_start",
            "run_end",
            f"IF({is_interior}, _block, NULL) AS _inner",
        )
        .selectExpr("*", f"run_end - {cumulative_length_expr} AS _run")
        .groupBy(*group_by, "_inner", "_run")
        .agg(expr("min(run_start) AS run_start"), expr("max(run_end) AS run_end"))
        .drop("_inner", "_run")
    )
