"""Jobs that scan module files and maintain the module ledger and catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modulelake.layouts import ALL_LAYOUTS
from modulelake.operators import catalog, ledgers, profiling
from modulelake.operators.column_mapping import suggest_columns
from modulelake.plans import corpora
from modulelake.plans.corpora import ATTACHMENTS, CATALOG, MODULE_LEDGER
from modulelake.scratch import materialize, materialize_with_metrics, short_lived
from modulelake.sources import sqlite
from modulelake.sources.tables import read_with_locations, read_table
from modulelake.store import Store

CELLS = "staging.cells"
UNREADABLE = "staging.unreadable"

# Maximum number of translations in one validation batch.
VALIDATION_BATCH_SIZE = 20_000

# Default number of files per core in the first attach batch.
FILES_PER_CORE = 2_000


def _list_module_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.list_modules(read_table(spark, data_dir, "module_files"))


def classify_module_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the folder's module files, with abbreviation and type under both naming rules."""
    return catalog.classify_files(read_table(spark, data_dir, "module_files"))


def _attach_batch(
    store: Store, ledger: DataFrame, files: DataFrame, predicate: str
) -> None:
    """Scan the unattached modules matching ``predicate`` and commit their status and columns."""
    scanned = materialize(sqlite.scan_schemas(files.filter(predicate)), "schemas")
    pending = ledger.filter("NOT attached").filter(predicate)
    scan_status = catalog.get_file_scan_status(scanned)
    outcomes = ledgers.with_attach_status(
        pending.select("module", "mtype"), scan_status
    )
    outcomes = materialize(outcomes.drop("mtype"), "attachments")
    newly_attached = outcomes.filter("attached").select("module")
    columns = catalog.build_column_catalog(
        scanned.join(newly_attached, "module", "left_semi")
    )
    with store.transaction() as txn:
        txn.merge(CATALOG, columns, newly_attached)
        if MODULE_LEDGER in store:
            updates = ledgers.record(pending, outcomes, ["module"])
            txn.merge(MODULE_LEDGER, updates, outcomes.select("module"))
        else:
            txn.replace(MODULE_LEDGER, ledgers.record(ledger, outcomes, ["module"]))


def attach_modules(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Register new module files, open those not yet attached, and catalog their tables.

    Progress is committed about every ``batch_size`` files, so a crash loses at most one batch.
    If ``batch_size`` is not set, batches are sized adaptively by elapsed time.
    """
    store = Store(spark, store_dir)
    files = catalog.list_modules(read_with_locations(spark, data_dir, "module_files"))
    existing_ledger = corpora.read_module_ledger(spark, data_dir, store)
    pending = files.join(
        existing_ledger.filter("attached").select("module"), "module", "left_anti"
    )
    pending, metrics = materialize_with_metrics(pending, "waiting", files="count(*)")
    initial_rows = ledgers.init_module_rows(pending.select("module", "abr", "mtype"))
    ledger = ledgers.insert_missing(existing_ledger, initial_rows, ["module"])
    size = batch_size or FILES_PER_CORE * spark.sparkContext.defaultParallelism
    predicates = ledgers.batch_predicates(
        "module", metrics["files"], size, paced=not batch_size
    )
    for predicate in predicates:
        with short_lived(spark):
            _attach_batch(store, ledger, pending, predicate)
    return store.read(MODULE_LEDGER)


def reattach_all_modules(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the catalog from every module file, listing each column or the file's error."""
    store = Store(spark, store_dir)
    scanned = materialize(
        sqlite.scan_schemas(_list_module_files(spark, data_dir)), "schemas"
    )
    attachments = catalog.get_file_scan_status(scanned).selectExpr(
        "module", "error IS NULL AS attached", "error AS attach_error"
    )
    with store.transaction() as txn:
        txn.replace(CATALOG, catalog.build_column_catalog(scanned))
        txn.replace(ATTACHMENTS, attachments)
    return store.read(CATALOG).join(store.read(ATTACHMENTS), "module", "right")


def scan_module_cells(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stage all tables of all module files in long format (one row per cell), for any schema."""
    store = Store(spark, store_dir)
    with store.transaction() as txn:
        txn.replace(CELLS, sqlite.scan_cells(_list_module_files(spark, data_dir)))
        failed = txn.written(CELLS).filter("error IS NOT NULL")
        txn.replace(UNREADABLE, failed.select("module", "table_name", "error"))
    cells = sqlite.filter_readable_cells(store.read(CELLS), store.read(UNREADABLE))
    return cells.select(
        "module", "table_name", "row_no", "column_name", "storage", "value"
    )


def storage_class_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns whose values do not match their declared type and so must be read as text."""
    return profiling.detect_type_drift(
        sqlite.scan_cells(_list_module_files(spark, data_dir))
    )


def suggest_column_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest mappings from renamed columns to missing required columns, based on their values."""
    module_files = read_table(spark, data_dir, "module_files")
    files = corpora.list_modules_by_type(module_files, "bible", "dictionary")
    schemas = materialize(sqlite.scan_schemas(files, ["module", "mtype"]), "schemas")
    return suggest_columns(
        schemas, sqlite.scan_cells(files, ["module", "mtype"]), ALL_LAYOUTS
    )


def table_catalog(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Expose the tables of all non-denylisted modules as the temp view ``module_tables``."""
    columns = corpora.read_module_catalog(spark, data_dir, Store(spark, store_dir))
    tables = catalog.table_catalog(columns, read_table(spark, data_dir, "denylist"))
    tables.createOrReplaceTempView("module_tables")
    return spark.table("module_tables")


def column_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which expected columns are present in each attached module's expected tables."""
    modules = read_table(spark, data_dir, "modules_status").filter("attached")
    columns = read_table(spark, data_dir, "module_columns")
    return catalog.column_presence(columns, modules, ALL_LAYOUTS)


def schema_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the schema variants (column sets) of each table to detect schema drift."""
    modules = read_table(spark, data_dir, "modules_status").filter("attached")
    return catalog.schema_variants(
        read_table(spark, data_dir, "module_columns"), modules
    )


def ledger_stage_counts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count the ledger rows eligible for each stage, by module type."""
    return ledgers.stage_counts(
        corpora.read_module_ledger(spark, data_dir, Store(spark, store_dir))
    )


def validation_batch(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    size: int = VALIDATION_BATCH_SIZE,
) -> DataFrame:
    """Select up to ``size`` translations for one validation run, in a deterministic order."""
    ledger = corpora.read_module_ledger(spark, data_dir, Store(spark, store_dir))
    return ledgers.select_validation_batch(ledger, size)
