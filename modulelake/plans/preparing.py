"""Build a data folder from raw source files, for use as the input to any job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from modulelake.layouts import ALL_LAYOUTS
from modulelake.operators import catalog
from modulelake.plans.corpora import load_from_files
from modulelake.scratch import write_parquet
from modulelake.sources.folders import read_documents, read_folder
from modulelake.sources.tables import ROW_TABLES, SCHEMAS, read_table, table_path


def _build_staging_tables(files: DataFrame) -> dict[str, DataFrame]:
    """Build the ledger, catalog and row tables from a folder of module files."""
    modules = catalog.list_modules(files).select("module", "abr", "mtype", "content")
    corpus = load_from_files(modules, ALL_LAYOUTS)
    # An unreadable table looks empty in the row tables, so mark its module as unattached.
    read_error = (
        "IF(array_contains(findings.kind, 'read_error'), validation_error, NULL)"
    )
    ledger = corpus.modules.selectExpr(
        "* EXCEPT (attached, attach_error)",
        f"coalesce(attach_error, {read_error}) IS NULL AS attached",
        f"coalesce(attach_error, {read_error}) AS attach_error",
    )
    row_tables = {
        name: corpus.staging.only(layouts).row_tables[0].rows
        for name, layouts in ROW_TABLES.items()
    }
    return {
        "modules_status": ledger,
        "module_columns": corpus.staging.catalog,
    } | row_tables


def prepare_data_folder(
    spark: SparkSession,
    target_dir: str,
    module_dir: str | None = None,
    document_dir: str | None = None,
    denylist_file: str | None = None,
) -> None:
    """Write all input tables to a new folder. Tables without a source are written empty.

    ``module_dir`` contains SQLite files, ``document_dir`` contains registry documents, and
    ``denylist_file`` lists one module name per line.
    """
    pending_schemas = {
        name: StructType.fromDDL(schema) for name, schema in SCHEMAS.items()
    }

    def write_table(name: str, df: DataFrame | None) -> None:
        schema = pending_schemas.pop(name)
        df = (
            spark.createDataFrame([], schema)
            if df is None
            else df.select(*schema.names)
        )
        write_parquet(df, table_path(target_dir, name))

    tables = {}
    if module_dir:
        write_table("module_files", read_folder(spark, module_dir))
        tables |= _build_staging_tables(read_table(spark, target_dir, "module_files"))
    if document_dir:
        tables["registry_fetches"] = read_documents(spark, document_dir)
    if denylist_file:
        tables["denylist"] = spark.read.text(denylist_file).toDF("module")
    for name in list(pending_schemas):
        write_table(name, tables.get(name))
