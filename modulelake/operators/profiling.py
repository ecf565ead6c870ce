"""Profile staged columns: maximum values, text widths, cast failures and approximate statistics.

Each profile scans a row table once, regardless of how many layouts are stacked in it, and
aggregates before it shuffles or joins.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from modulelake.functions.casts import is_uncastable, cast_value
from modulelake.functions.text import string_literal_list, case_when
from modulelake.layouts import Field, Layout
from modulelake.operators.consolidation import TAG_COLUMNS
from modulelake.operators.skew import skew_join, union_all
from modulelake.sources.sqlite import COLUMN_READABLE_EXPR
from modulelake.staging import RowTable, Staging

COLUMN_KEY = ["mtype", "table_name", "column_name"]

# 2^15 buckets give a distinct count estimate with about 0.6% relative error.
SKETCH_BITS = 15
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

MetricsFactory = Callable[[Field], Mapping[str, str]]


def aggregate_columns(
    staging: Staging, build_metrics: MetricsFactory, group_by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate each layout column, returning one row per column and ``group_by`` value.

    ``build_metrics`` returns a field's named aggregate expressions, or an empty mapping to skip it.
    """

    def build_metrics_struct(field: Field) -> str:
        agg_exprs = ", ".join(
            f"{agg_expr} AS {name}" for name, agg_expr in build_metrics(field).items()
        )
        return f"struct('{field.name}' AS column_name, {agg_exprs})"

    def aggregate_table(table: RowTable) -> DataFrame:
        metrics_by_table = {
            layout.table: f"array({', '.join(map(build_metrics_struct, filter(build_metrics, layout.fields)))})"
            for layout in table.layouts
        }
        return (
            table.rows.groupBy(*group_by, "table_name")
            .agg(expr(f"{case_when('table_name', metrics_by_table)} AS measured"))
            .selectExpr(
                *group_by,
                f"'{table.mtype}' AS mtype",
                "table_name",
                "inline_outer(measured)",
            )
        )

    filtered_staging = staging.only(
        [layout for layout in staging.layouts if any(map(build_metrics, layout.fields))]
    )
    return union_all(map(aggregate_table, filtered_staging.row_tables))


def _include_empty_columns(
    metrics_df: DataFrame,
    layouts: Sequence[Layout],
    get_columns: Callable[[Layout], Sequence[str]],
) -> DataFrame:
    """Include a row with null metrics for each column that has no data."""
    values = ", ".join(
        f"({string_literal_list([layout.mtype, layout.table, name])})"
        for layout in layouts
        for name in get_columns(layout)
    )
    expected_df = metrics_df.sparkSession.sql(
        f"VALUES {values} AS t({', '.join(COLUMN_KEY)})"
    )
    return expected_df.join(metrics_df, COLUMN_KEY, "left")


def _text_columns(layout: Layout) -> list[str]:
    return [field.name for field in layout.fields if field.is_text]


def column_maxima(staging: Staging, modules_df: DataFrame) -> DataFrame:
    """Return row, null and cast failure counts and the maximum for each column of each module."""

    def build_metrics(field: Field) -> dict[str, str]:
        name = field.name
        cast_expr = cast_value(field.name, field.type)
        return {
            "row_count": "count(*)",
            "null_cells": f"count(*) - count({name})",
            "unreadable": f"count({name}) - count({cast_expr})",
            "max_int": (
                f"max({cast_expr})" if field.type in ("int", "bigint") else "INT(NULL)"
            ),
            "max_text": f"max({name})" if field.is_text else "STRING(NULL)",
        }

    declared_columns = string_literal_list(
        f"{layout.name}.{name}" for layout in staging.layouts for name in layout.columns
    )
    module_columns_df = (
        modules_df.selectExpr(staging.source, "mtype", "explode(columns) AS column")
        .filter(f"concat(mtype, '.', column) IN ({declared_columns})")
        .selectExpr(
            staging.source,
            "mtype",
            "substring_index(column, '.', 1) AS table_name",
            "substring_index(column, '.', -1) AS column_name",
        )
    )
    metrics_df = aggregate_columns(staging, build_metrics, [staging.source])
    return (
        module_columns_df.join(metrics_df, [staging.source, *COLUMN_KEY], "left")
        .fillna(0, ["row_count", "null_cells", "unreadable"])
        .drop("mtype")
    )


def compute_text_stats(staging: Staging) -> DataFrame:
    """Return text statistics per module and layout column.

    Besides the row count, ``filled`` counts non-null text values and ``width`` is their max length.
    """

    def build_metrics(field: Field) -> dict[str, str]:
        text_expr = field.name if field.is_text else "STRING(NULL)"
        return dict(
            row_count="count(*)",
            filled=f"count({text_expr})",
            width=f"max(length({text_expr}))",
        )

    return aggregate_columns(staging, build_metrics, [staging.source])


def column_widths(
    staging: Staging, modules_df: DataFrame, text_stats_df: DataFrame
) -> DataFrame:
    """Return the max length (at least 1) of each text and tag column the modules would publish.

    ``text_stats_df`` is the result of ``compute_text_stats``.
    """
    has_column = "array_contains(columns, concat(table_name, '.', column_name))"
    # Tags occur once per row, so count them only with the first column of each table.
    first_columns = string_literal_list(
        f"{layout.name}.{layout.columns[0]}" for layout in staging.layouts
    )
    is_first_column = (
        f"concat_ws('.', mtype, table_name, column_name) IN ({first_columns})"
    )
    stack_rows = [f"{has_column}, column_name, filled, width"]
    stack_rows += [
        f"{is_first_column}, '{tag}', row_count, length({tag})" for tag in TAG_COLUMNS
    ]
    stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (counts, column_name, filled, width)"
    widths_df = (
        text_stats_df.join(modules_df, [staging.source, "mtype"])
        .filter("array_contains(tables, table_name)")
        .selectExpr("mtype", "table_name", stack_expr)
        .filter("counts")
        .groupBy(*COLUMN_KEY)
        .agg(expr("sum(filled) AS filled"), expr("max(width) AS width"))
    )
    return _include_empty_columns(
        widths_df,
        staging.layouts,
        lambda layout: [*TAG_COLUMNS, *_text_columns(layout)],
    ).selectExpr(
        *COLUMN_KEY, "coalesce(filled, 0) AS filled", "greatest(width, 1) AS width"
    )


def unreadable_rows(staging: Staging, modules_df: DataFrame) -> DataFrame:
    """Return the rows of the given modules that contain a value that fails to cast.

    ``cells`` maps each column to its raw text, and ``unreadable`` lists the columns that failed.
    """

    def find_cast_failures(table: RowTable) -> DataFrame:
        cells_exprs, unreadable_exprs = {}, {}
        for layout in table.layouts:
            failure_exprs = ", ".join(
                f"IF({is_uncastable(field.name, field.type)}, '{field.name}', NULL)"
                for field in layout.fields
                if not field.is_text
            )
            unreadable_exprs[layout.table] = f"concat_ws(',', {failure_exprs})"
            map_entries = ", ".join(f"'{name}', {name}" for name in layout.columns)
            cells_exprs[layout.table] = f"map({map_entries})"
        return table.rows.selectExpr(
            staging.source,
            f"'{table.mtype}' AS mtype",
            "table_name",
            f"{case_when('table_name', unreadable_exprs)} AS unreadable",
            f"{case_when('table_name', cells_exprs)} AS cells",
        ).filter("unreadable <> ''")

    typed_staging = staging.only(
        [
            layout
            for layout in staging.layouts
            if layout.columns != _text_columns(layout)
        ]
    )
    has_column = "array_contains(columns, concat(table_name, '.', name))"
    return (
        skew_join(
            union_all(map(find_cast_failures, typed_staging.row_tables)),
            modules_df.select(staging.source, "mtype", "columns"),
            [staging.source, "mtype"],
        )
        .selectExpr(
            staging.source,
            "table_name",
            f"filter(split(unreadable, ','), name -> {has_column}) AS unreadable",
            f"map_filter(cells, (name, cell) -> {has_column}) AS cells",
        )
        .filter("size(unreadable) > 0")
    )


def count_uncastable_values(quarantined_df: DataFrame) -> DataFrame:
    """Count the occurrences of each uncastable value in the result of ``unreadable_rows``."""
    return (
        quarantined_df.selectExpr("*", "explode(unreadable) AS column_name")
        .groupBy(
            "module", "table_name", "column_name", expr("cells[column_name] AS value")
        )
        .agg(expr("count(*) AS cells"))
    )


def estimate_cardinality(staging: Staging) -> DataFrame:
    """Estimate the number of distinct raw values in each column with a HyperLogLog sketch."""

    def build_metrics(field: Field) -> dict[str, str]:
        # Hash the values first, because the sketch ignores empty strings.
        hash_expr = f"IF({field.name} IS NULL, NULL, xxhash64({field.name}))"
        return {
            "filled": f"count({field.name})",
            "distinct_values": f"hll_sketch_estimate(hll_sketch_agg({hash_expr}, {SKETCH_BITS}))",
        }

    metrics_df = aggregate_columns(staging, build_metrics)
    return _include_empty_columns(
        metrics_df, staging.layouts, lambda layout: layout.columns
    ).fillna(0)


def estimate_length_quantiles(staging: Staging) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of value length for each text column."""

    def build_metrics(field: Field) -> dict[str, str]:
        if not field.is_text:
            return {}
        length_expr = f"length({field.name})"
        return {
            "filled": f"count({field.name})",
            "quantiles": f"percentile_approx({length_expr}, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})",
            "longest": f"max({length_expr})",
        }

    metrics_df = aggregate_columns(staging, build_metrics)
    return _include_empty_columns(
        metrics_df, staging.layouts, _text_columns
    ).selectExpr(
        *COLUMN_KEY,
        "coalesce(filled, 0) AS filled",
        "quantiles[0] AS p50",
        "quantiles[1] AS p90",
        "quantiles[2] AS p99",
        "longest",
    )


def detect_type_drift(cells_df: DataFrame) -> DataFrame:
    """Find numeric columns that contain text or blobs, and integer columns that contain reals.

    ``cells_df`` is the result of ``scan_cells``.
    """
    is_integer = "contains(declared_type, 'INT')"
    is_numeric = f"{is_integer} OR (declared_type <> '' AND NOT declared_type RLIKE 'CHAR|CLOB|TEXT|BLOB')"
    storage_classes = ("integer", "real", "text", "blob")
    count_exprs = (
        expr(f"count_if(storage = '{name}') AS {name}_cells")
        for name in storage_classes
    )
    return (
        cells_df.filter(is_numeric)
        .groupBy("module", "table_name", "column_name", "declared_type")
        .agg(*count_exprs, expr(f"{COLUMN_READABLE_EXPR} AS sound"))
        .filter(
            f"sound AND (text_cells + blob_cells > 0 OR ({is_integer} AND real_cells > 0))"
        )
        .drop("sound")
    )
