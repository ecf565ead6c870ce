"""Catalog of modules and their tables and columns.

Module names are case-sensitive. Table and column names are case-insensitive.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from modulelake.functions import names
from modulelake.functions.text import LAYOUT_NAME_EXPR, string_literal_list, case_when
from modulelake.layouts import Layout
from modulelake.operators.skew import skew_join, union_all
from modulelake.scratch import materialize
from modulelake.staging import RowTable, Staging


def list_modules(files: DataFrame, path_column: str = "path") -> DataFrame:
    """Filter a file listing to module files and add ``module``, ``abr`` and ``mtype``."""
    return (
        files.drop("abr")
        .filter(names.is_module_file(path_column))
        .selectExpr("*", f"{names.module_name(path_column)} AS module")
        .selectExpr(
            "*",
            f"{names.abbreviation('module')} AS abr",
            f"{names.module_type('module')} AS mtype",
        )
    )


def classify_files(files: DataFrame) -> DataFrame:
    """Classify module files under both naming rules and flag (abr, mtype) collisions."""
    modules = list_modules(files)
    collisions = (
        modules.groupBy("abr", "mtype")
        .agg(expr("count(*) > 1 AS collides"))
        .filter("collides")
    )
    classified = modules.selectExpr(
        "module",
        "abr",
        "mtype",
        f"{names.catalog_type('module')} AS second_type",
        "CAST(length(content) AS BIGINT) AS size",
    )
    return skew_join(classified, collisions, ["abr", "mtype"], "left").selectExpr(
        *classified.columns, "collides IS NOT NULL AS collides"
    )


def apply_denylist(df: DataFrame, denylist: DataFrame) -> DataFrame:
    """Drop rows whose module name exactly matches a denylist entry."""
    return skew_join(df, denylist.select("module").distinct(), ["module"], "left_anti")


def with_name_tags(df: DataFrame) -> DataFrame:
    """Derive ``abr`` and ``mtype`` using the catalog naming rule, without a ledger lookup."""
    return df.selectExpr(
        "module",
        f"{names.abbreviation('module')} AS abr",
        f"{names.catalog_type('module')} AS mtype",
        *(name for name in df.columns if name != "module"),
    )


def get_file_scan_status(scan_results: DataFrame) -> DataFrame:
    """Return one row per scanned file, with ``error`` set if its schema could not be read."""
    return scan_results.filter("record = 'file'")


def build_column_catalog(
    scan_results: DataFrame, source_column: str = "module"
) -> DataFrame:
    """Build a catalog of the scanned files, with one row per column of each table."""
    return scan_results.filter("record = 'table'").selectExpr(
        source_column, "table_name", "inline(columns)"
    )


def staging_from_scan(
    scan_results: DataFrame, layouts: Sequence[Layout], source_column: str = "module"
) -> Staging:
    """Build a ``Staging`` from the materialised output of ``sources.sqlite.scan_layouts``."""
    row_tables = tuple(
        RowTable(
            scan_results.filter(f"record = 'rows' AND mtype = '{mtype}'").select(
                source_column, "table_name", "cells.*"
            ),
            tuple(layout for layout in layouts if layout.mtype == mtype),
        )
        for mtype in dict.fromkeys(layout.mtype for layout in layouts)
    )
    catalog = scan_results.filter("record = 'table'").selectExpr(
        source_column, "table_name", "inline_outer(columns)", "error AS read_error"
    )
    return Staging(catalog, row_tables, tuple(layouts), source_column)


def overlay_staging(base: Staging, updates: Staging, modules: DataFrame) -> Staging:
    """Replace the data of ``modules`` in ``base`` with ``updates``, keeping all other modules."""

    def replace_module_rows(base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return union_all(
            [skew_join(base_df, modules, [base.source], "left_anti"), updates_df]
        )

    row_tables = tuple(
        RowTable(
            replace_module_rows(
                table.rows, updates.only(table.layouts).row_tables[0].rows
            ),
            table.layouts,
        )
        for table in base.row_tables
    )
    return replace(
        base,
        catalog=replace_module_rows(base.catalog, updates.catalog),
        row_tables=row_tables,
    )


class CatalogMasks:
    """Per-table bitmasks of the layout tables and columns present in each catalogued module.

    Bitmasks keep the aggregation small and hash-based, however many other tables a module has. The
    methods return SQL expressions over ``per_module``, which are false for a module with no row.
    """

    def __init__(self, staging: Staging) -> None:
        expected_columns: dict[str, set[str]] = {}
        for layout in staging.layouts:
            expected_columns.setdefault(layout.table, set()).update(layout.columns)
        self._tables = list(expected_columns)
        self._bits: dict[tuple[str, str], str] = {}
        aggregates = []
        for table, columns in expected_columns.items():
            table_filter = f"table_name = '{table}'"
            aggregates.append(
                f"max(IF({table_filter}, unread, NULL)) AS `{table} unread`"
            )
            for mask_index, batch in enumerate(itertools.batched(sorted(columns), 63)):
                mask = f"`{table} {mask_index}`"
                bits = {name: 1 << n for n, name in enumerate(batch)}
                aggregates.append(
                    f"bit_or(IF({table_filter}, {case_when('column_name', bits)}, 0)) AS {mask}"
                )
                for name, bit in bits.items():
                    self._bits[table, name] = f"(({mask} & {bit}) <=> {bit})"
        self.tracks_reads = "read_error" in staging.catalog.columns
        normalised_catalog = staging.catalog.selectExpr(
            staging.source,
            "lower(table_name) AS table_name",
            "lower(column_name) AS column_name",
            f"{'read_error IS NOT NULL' if self.tracks_reads else 'false'} AS unread",
        )
        self.per_module = normalised_catalog.groupBy(staging.source).agg(
            *map(expr, aggregates)
        )

    def has_table(self, table: str) -> str:
        return f"(`{table} unread` IS NOT NULL)"

    def has_column(self, table: str, column: str) -> str:
        return self._bits[table, column]

    def is_unread(self, table: str) -> str:
        return f"(`{table} unread` <=> true)"

    def as_arrays(self) -> list[str]:
        """Return SQL expressions for the ``tables`` and ``columns`` arrays.

        Column names are qualified by their table, e.g. 'books.long_name'.
        """
        tables = (
            f"IF({self.has_table(table)}, '{table}', NULL)" for table in self._tables
        )
        columns = (
            f"IF({is_present}, '{'.'.join(name)}', NULL)"
            for name, is_present in self._bits.items()
        )
        return [
            f"array_compact(array({', '.join(tables)})) AS tables",
            f"array_compact(array({', '.join(columns)})) AS columns",
        ]


def get_module_schemas(staging: Staging) -> DataFrame:
    """Return one row per catalogued module, listing its layout ``tables`` and ``columns``."""
    masks = CatalogMasks(staging)
    return masks.per_module.selectExpr(staging.source, *masks.as_arrays())


def filter_modules_with_table(modules: DataFrame, layout: Layout) -> DataFrame:
    """Return the modules of the layout's type that contain its table, even if it is empty."""
    return modules.filter(
        f"mtype = '{layout.mtype}' AND array_contains(tables, '{layout.table}')"
    )


def table_catalog(catalog: DataFrame, denylist: DataFrame) -> DataFrame:
    """Return one row per module and table, excluding denylisted modules."""
    tables = catalog.selectExpr("module", "lower(table_name) AS table_name").distinct()
    return with_name_tags(apply_denylist(tables, denylist))


def column_presence(
    catalog: DataFrame, modules: DataFrame, layouts: Sequence[Layout]
) -> DataFrame:
    """Report whether each layout column is present, per module and existing layout table."""
    fields_by_layout = {
        layout.name: "array({})".format(
            ", ".join(
                f"struct('{field.name}' AS column_name, {field.required} AS required)"
                for field in layout.fields
            )
        )
        for layout in layouts
    }
    known_columns = string_literal_list(
        sorted({name for layout in layouts for name in layout.columns})
    )
    column_struct = "struct(ordinal, declared_type, lower(column_name) AS name)"
    tables = catalog.groupBy("module", expr("lower(table_name) AS table_name")).agg(
        expr(
            f"collect_list({column_struct}) FILTER (WHERE lower(column_name) IN ({known_columns})) AS listed"
        )
    )
    return (
        skew_join(tables, modules.select("module", "mtype"), ["module"])
        .selectExpr("*", f"inline({case_when(LAYOUT_NAME_EXPR, fields_by_layout)})")
        .selectExpr(
            "*", "array_min(filter(listed, it -> it.name = column_name)) AS found"
        )
        .selectExpr(
            "module",
            "mtype",
            "table_name",
            "column_name",
            "required",
            "found IS NOT NULL AS present",
            "found.ordinal",
            "found.declared_type",
        )
    )


def schema_variants(catalog: DataFrame, modules: DataFrame) -> DataFrame:
    """Return each table's distinct column sets, with the fraction of its modules that use each."""
    table_schemas = catalog.groupBy(
        "module", expr("lower(table_name) AS table_name")
    ).agg(expr("array_join(sort_array(collect_set(lower(column_name))), ',') AS shape"))
    variants = materialize(
        skew_join(table_schemas, modules.select("module", "mtype"), ["module"])
        .groupBy("mtype", "table_name", "shape")
        .agg(expr("count(*) AS modules"), expr("min(module) AS example_module")),
        "variants",
    )
    module_counts = variants.groupBy("mtype", "table_name").agg(
        expr("sum(modules) AS holders")
    )
    return skew_join(variants, module_counts, ["mtype", "table_name"]).selectExpr(
        "mtype",
        "table_name",
        "shape",
        "modules",
        "modules / holders AS share",
        "example_module",
    )
