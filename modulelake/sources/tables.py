"""Schemas and readers for the input tables of a data directory, stored as ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from modulelake.layouts import (
    BIBLE_LAYOUTS,
    DICTIONARY_LAYOUTS,
    ENTRIES,
    VERSES,
    Layout,
)
from modulelake.sources.files import locate
from modulelake.staging import RowTable, Staging

# Maps each input table to the layouts whose raw rows it contains.
ROW_TABLES = {
    "verse_rows": (VERSES,),
    "bible_rows": tuple(layout for layout in BIBLE_LAYOUTS if layout != VERSES),
    "entry_rows": (ENTRIES,),
    "dictionary_rows": tuple(
        layout for layout in DICTIONARY_LAYOUTS if layout != ENTRIES
    ),
}


def _row_schema(layouts: Sequence[Layout]) -> str:
    id_cols = ["module", "table_name"] if len(layouts) > 1 else ["module"]
    columns = dict.fromkeys(
        id_cols + [name for layout in layouts for name in layout.columns]
    )
    return ", ".join(f"{name} STRING" for name in columns)


SCHEMAS = {
    "registry_fetches": (
        "fetch_id BIGINT, requested_version BIGINT, fetched_at TIMESTAMP, body STRING"
    ),
    "registry_snapshots": "version BIGINT, doc STRING",
    "downloads_status": "version BIGINT, abr STRING, downloaded BOOLEAN, errors STRING",
    "mirror_files": "url STRING, status INT, content BINARY",
    "module_files": "path STRING, modified_at TIMESTAMP, content BINARY",
    "modules_status": (
        "module STRING, abr STRING, mtype STRING, attached BOOLEAN, attach_error STRING, "
        "valid BOOLEAN, validation_error STRING"
    ),
    "module_columns": (
        "module STRING, table_name STRING, column_name STRING, ordinal INT, declared_type STRING"
    ),
    "denylist": "module STRING",
    # Not used by the import pipeline: an example of a table with a custom layout.
    "lineitem": "l_suppkey BIGINT, l_orderkey BIGINT, l_linenumber INT, l_quantity DOUBLE",
} | {name: _row_schema(layouts) for name, layouts in ROW_TABLES.items()}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_with_locations(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of files with their ``location``, for use in joins."""
    return locate(read_table(spark, data_dir, name))


def read_staging(
    spark: SparkSession, data_dir: str, layouts: Sequence[Layout]
) -> Staging:
    """Read the catalog and the raw rows of the given built-in layouts."""
    row_tables = []
    for name, table_layouts in ROW_TABLES.items():
        if selected := tuple(layout for layout in table_layouts if layout in layouts):
            name_expr = (
                "lower(table_name)"
                if len(table_layouts) > 1
                else f"'{table_layouts[0].table}'"
            )
            columns = dict.fromkeys(
                column for layout in selected for column in layout.columns
            )
            rows_df = read_table(spark, data_dir, name).selectExpr(
                "module", f"{name_expr} AS table_name", *columns
            )
            row_tables.append(RowTable(rows_df, selected))
    return Staging(
        read_table(spark, data_dir, "module_columns"), tuple(row_tables), tuple(layouts)
    )
