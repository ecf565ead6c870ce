"""Consolidate a table across modules: tag rows by source, null-fill missing columns and cast."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from modulelake.functions.casts import cast_value
from modulelake.functions.text import string_literal_list
from modulelake.layouts import Layout
from modulelake.operators.catalog import filter_modules_with_table
from modulelake.operators.skew import skew_join, union_all
from modulelake.scratch import materialize, materialize_with_metrics
from modulelake.staging import RowTable, Staging

TAG_COLUMNS = ("module", "abr")
MAX_FAN_OUT = 512


def select_raw_rows(
    staging: Staging,
    modules: DataFrame,
    layout: Layout,
    tag_columns: Sequence[str] = TAG_COLUMNS,
) -> DataFrame:
    """Select one layout's raw rows for ``modules``, which must have ``tables`` and ``columns``.

    Columns missing from a module's table are null. Rows are not deduplicated.
    """
    presence_flags = (
        f"array_contains(columns, '{layout.table}.{name}') AS has_{name}"
        for name in layout.columns
    )
    module_columns = dict.fromkeys([staging.source, *tag_columns])
    matching_modules = filter_modules_with_table(modules, layout).selectExpr(
        *module_columns, *presence_flags
    )
    return skew_join(
        staging.rows(layout), matching_modules, [staging.source]
    ).selectExpr(
        *tag_columns,
        *(f"IF(has_{name}, {name}, NULL) AS {name}" for name in layout.columns),
    )


def cast_to_layout(df: DataFrame, layout: Layout) -> DataFrame:
    """Cast the layout's columns to their declared types. Unparseable values become null."""
    casts = {field.name: cast_value(field.name, field.type) for field in layout.fields}
    return df.selectExpr(*(f"{casts.get(name, name)} AS {name}" for name in df.columns))


def consolidate(
    staging: Staging,
    modules: DataFrame,
    layout: Layout,
    tag_columns: Sequence[str] = TAG_COLUMNS,
) -> DataFrame:
    """Return one layout's typed rows for the given inspected modules."""
    return cast_to_layout(
        select_raw_rows(staging, modules, layout, tag_columns), layout
    )


def consolidate_stacked(
    table: RowTable,
    source_column: str,
    modules: DataFrame,
    tag_columns: Sequence[str] = TAG_COLUMNS,
) -> DataFrame:
    """Consolidate all layouts of a row table in one pass, keeping each row's ``table_name``.

    Columns outside a row's layout are null. Layouts must agree on the type of a shared column.
    Column presence is computed once per module and table, before the join with the rows.
    """
    column_types = {
        field.name: field.type for layout in table.layouts for field in layout.fields
    }
    presence_flags, cast_exprs = [], []
    for name, column_type in column_types.items():
        tables = string_literal_list(
            layout.table for layout in table.layouts if name in layout.columns
        )
        is_present = f"table_name IN ({tables}) AND array_contains(columns, table_name || '.{name}')"
        presence_flags.append(f"{is_present} AS has_{name}")
        cast_exprs.append(
            f"IF(has_{name}, {cast_value(name, column_type)}, NULL) AS {name}"
        )
    module_columns = dict.fromkeys([source_column, *tag_columns])
    module_tables = (
        modules.filter(f"mtype = '{table.mtype}'")
        .selectExpr(
            *module_columns, "columns", "explode(array_distinct(tables)) AS table_name"
        )
        .selectExpr(*module_columns, "table_name", *presence_flags)
    )
    rows = skew_join(table.rows, module_tables, [source_column, "table_name"])
    return rows.selectExpr("table_name", *tag_columns, *cast_exprs)


def split_skewed_sources(
    staging: Staging, modules: DataFrame, fan_out: int = MAX_FAN_OUT
) -> tuple[Staging, DataFrame]:
    """Salt sources shared by many ``modules`` to avoid join skew during consolidation.

    The join repeats a source's rows once per module within the task that holds them, and adaptive
    query execution cannot anticipate this fan-out. A source with n > ``fan_out`` modules is
    therefore salted into sqrt(n) keys, each with a copy of the rows and a subset of the modules.
    """
    source_column = staging.source
    salt_counts = modules.groupBy(source_column).agg(
        expr(f"IF(count(*) > {fan_out}, ceil(sqrt(count(*))), 1) AS shares")
    )
    modules, metrics = materialize_with_metrics(
        skew_join(modules, salt_counts, [source_column]),
        "modules",
        crowded="count_if(shares > 1)",
    )
    if not metrics["crowded"]:
        return staging, modules
    skewed_sources = materialize(salt_counts.filter("shares > 1"), "crowded")
    num_partitions = modules.sparkSession.sparkContext.defaultParallelism

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return df.withColumn(
            source_column, expr(f"concat({source_column}, '#', {salt_expr})")
        )

    def replicate_skewed_rows(table: RowTable) -> RowTable:
        replicated_rows = skew_join(
            table.rows, skewed_sources, [source_column]
        ).selectExpr("*", "explode(sequence(0, shares - 1)) AS share")
        replicated_rows = (
            add_salt(replicated_rows, "share")
            .drop("shares", "share")
            .repartition(num_partitions, source_column)
        )
        unskewed_rows = add_salt(
            skew_join(table.rows, skewed_sources, [source_column], "left_anti"), "0"
        )
        return RowTable(unskewed_rows.unionByName(replicated_rows), table.layouts)

    module_salt_expr = f"pmod(xxhash64({', '.join(modules.columns)}), shares)"
    row_tables = tuple(map(replicate_skewed_rows, staging.row_tables))
    return replace(staging, row_tables=row_tables), add_salt(modules, module_salt_expr)


def exclusion_reason(layout: Layout) -> str:
    """Return a SQL expression for why an inspected module is excluded from the layout's table.

    The reason is either a validation error or a duplicate key in that table.
    """
    duplicate_findings = f"filter(findings, it -> it.table_name = '{layout.table}')"
    return f"coalesce(validation_error, 'Not unique {layout.table}: ' || get({duplicate_findings}, 0).detail)"


def table_sizes(
    staging: Staging, modules: DataFrame, row_counts: DataFrame | None = None
) -> DataFrame:
    """Return the module count and total row count per layout, including empty layouts.

    The rows are not scanned if ``row_counts`` provides the ``row_count`` of each module's tables.
    """
    join_keys = [staging.source, "mtype", "table_name"]
    if row_counts is not None:
        row_counts = row_counts.select(*join_keys, "row_count").distinct()
    else:
        row_counts = union_all(
            table.rows.groupBy(staging.source, "table_name").agg(
                expr(f"'{table.mtype}' AS mtype"), expr("count(*) AS row_count")
            )
            for table in staging.row_tables
        )
    module_tables = modules.selectExpr(
        staging.source, "mtype", "explode(tables) AS table_name"
    )
    layout_values = ", ".join(
        f"('{layout.mtype}', '{layout.table}', {position})"
        for position, layout in enumerate(staging.layouts, start=1)
    )
    layouts = modules.sparkSession.sql(
        f"VALUES {layout_values} AS t(mtype, table_name, position)"
    )
    return (
        union_all([layouts, module_tables.join(row_counts, join_keys, "left")])
        .groupBy("mtype", "table_name")
        .agg(
            expr("max(position) AS position"),
            expr(f"count({staging.source}) AS modules"),
            expr("coalesce(sum(row_count), 0) AS row_count"),
        )
        .filter("position IS NOT NULL")
    )
