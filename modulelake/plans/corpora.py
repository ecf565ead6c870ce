"""Load the sets of validated modules that jobs take as input.

Each loader validates its modules once and materializes the results, one row per module. All tables
in a job then use the same results, and Spark has their size statistics when it plans the joins.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from modulelake.functions.text import LAYOUT_NAME_EXPR, string_literal_list, case_when
from modulelake.layouts import ALL_LAYOUTS, BIBLE_LAYOUTS, DICTIONARY_LAYOUTS, Layout
from modulelake.operators import catalog, ledgers
from modulelake.operators.consolidation import (
    consolidate,
    exclusion_reason,
    table_sizes,
)
from modulelake.operators.publishing import publish_tables
from modulelake.operators.validation import validate_modules
from modulelake.scratch import materialize
from modulelake.sources import sqlite
from modulelake.sources.files import metadata_columns
from modulelake.sources.tables import read_with_locations, read_staging, read_table
from modulelake.staging import Staging
from modulelake.store import Store, Transaction

MODULE_LEDGER = "ledger.modules"

# Store tables for the columns discovered on attach, and the per-file results of a full re-attach.
CATALOG = "catalog.columns"
ATTACHMENTS = "catalog.attachments"


@dataclass(frozen=True)
class Corpus:
    """Staged data together with its per-module validation results."""

    staging: Staging
    modules: DataFrame

    @property
    def valid(self) -> DataFrame:
        return self.modules.filter("valid")

    def within(self, other: Corpus) -> Corpus:
        """Return a corpus of the modules that are valid in both this corpus and ``other``."""
        common_df = self.valid.join(other.valid.select("module"), "module", "left_semi")
        return Corpus(self.staging, materialize(common_df, "shared"))

    def _left_out(self, reason_expr: str) -> DataFrame:
        if "attach_error" in self.modules.columns:
            reason_expr = f"coalesce(attach_error, {reason_expr})"
        return self.modules.selectExpr("module", f"{reason_expr} AS reason").filter(
            "reason IS NOT NULL"
        )

    def _accepted(self, layout: Layout) -> DataFrame:
        return self.valid.filter(
            f"NOT array_contains(findings.table_name, '{layout.table}')"
        )

    def table(self, layout: Layout) -> DataFrame:
        """Consolidate a table from valid modules with no duplicate keys in it. Does not publish."""
        return consolidate(self.staging, self._accepted(layout), layout)

    def publish(self, layout: Layout, store: Store) -> DataFrame:
        """Publish the result of ``table``, returning its rows even if a key conflict blocks that.

        Excluded modules are recorded with their reasons in ``<table>.left_out``.
        """
        with store.transaction() as txn:
            txn.replace(
                f"{layout.name}.left_out", self._left_out(exclusion_reason(layout))
            )
            staging = self.staging.only([layout])
            result = publish_tables(txn, staging, self._accepted(layout), layout.name)[
                layout
            ]
        return (
            txn.written(layout.name)
            if result.status == "published"
            else self.table(layout)
        )

    def publish_all(
        self,
        txn: Transaction,
        label: str,
        in_turn: bool = False,
        row_counts: DataFrame | None = None,
    ) -> DataFrame:
        """Publish all tables from the valid modules and report each table's size and status."""
        txn.replace(f"{label}.left_out", self._left_out("validation_error"))
        txn.replace(f"{label}.sizes", table_sizes(self.staging, self.valid, row_counts))
        results = publish_tables(txn, self.staging, self.valid, label, in_turn)
        duplicate_counts = {
            layout.name: f"{result.repeated_keys}L"
            for layout, result in results.items()
        }
        statuses = {
            layout.name: f"'{result.status}'" for layout, result in results.items()
        }
        return txn.written(f"{label}.sizes").selectExpr(
            "*",
            f"{case_when(LAYOUT_NAME_EXPR, duplicate_counts)} AS repeated_keys",
            f"{case_when(LAYOUT_NAME_EXPR, statuses)} AS status",
        )


def read_module_ledger(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Read the module ledger from the store, falling back to the data directory."""
    if store is not None and MODULE_LEDGER in store:
        return store.read(MODULE_LEDGER)
    return read_table(spark, data_dir, "modules_status")


def read_module_catalog(spark: SparkSession, data_dir: str, store: Store) -> DataFrame:
    """Read the data directory's catalog, extended or replaced by the one in ``store``, if any."""
    base_df = read_table(spark, data_dir, "module_columns")
    if CATALOG not in store:
        return base_df
    discovered_df = store.read(CATALOG)
    if ATTACHMENTS in store:
        return discovered_df
    return base_df.join(
        discovered_df.select("module").distinct(), "module", "left_anti"
    ).unionByName(discovered_df)


def _stage_module_files(
    data_dir: str, modules_df: DataFrame, layouts: Sequence[Layout]
) -> Staging:
    """Stage the given (module, mtype) pairs from their files in the data directory."""
    files_df = catalog.list_modules(
        read_with_locations(modules_df.sparkSession, data_dir, "module_files")
    )
    files_df = files_df.select("module", "location").join(modules_df, "module")
    scanned_df = materialize(
        sqlite.scan_layouts(files_df, layouts, ["module", "mtype"]), "staged"
    )
    return catalog.staging_from_scan(scanned_df, layouts)


def attached(
    spark: SparkSession,
    data_dir: str,
    layouts: Sequence[Layout],
    store: Store | None = None,
) -> tuple[Staging, DataFrame]:
    """Return the staged data and attached modules for the module types in ``layouts``.

    Modules newly attached in ``store`` are not in the row tables, so they are read from files.
    """
    staging = read_staging(spark, data_dir, layouts)
    mtypes = sorted({layout.mtype for layout in layouts})
    modules_df = ledgers.attached_modules(
        read_module_ledger(spark, data_dir, store), *mtypes
    )
    if store is not None and MODULE_LEDGER in store:
        existing_df = read_module_ledger(spark, data_dir).filter("attached")
        added_df = materialize(
            modules_df.join(existing_df, "module", "left_anti"), "added"
        )
        staging = catalog.overlay_staging(
            staging, _stage_module_files(data_dir, added_df, layouts), added_df
        )
    return staging, modules_df


def validate_corpus(
    staging: Staging, modules_df: DataFrame, all_keys: bool = False
) -> Corpus:
    """Validate staged modules and materialize the results."""
    return Corpus(
        staging,
        materialize(validate_modules(staging, modules_df, all_keys), "verdicts"),
    )


def translations(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> Corpus:
    """Load and validate the attached translations, ignoring previous results and the denylist."""
    return validate_corpus(*attached(spark, data_dir, BIBLE_LAYOUTS, store))


def dictionaries(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> Corpus:
    """Load and validate the attached dictionaries that are not denylisted."""
    staging, modules_df = attached(spark, data_dir, DICTIONARY_LAYOUTS, store)
    allowed_df = catalog.apply_denylist(
        modules_df, read_table(spark, data_dir, "denylist")
    )
    return validate_corpus(staging, allowed_df)


def load_from_catalog(spark: SparkSession, data_dir: str, store: Store) -> Corpus:
    """Load the catalog's non-denylisted modules, ignoring the ledger and enforcing all keys.

    Modules catalogued in ``store`` are read from their files.
    """
    denylist_df = read_table(spark, data_dir, "denylist")

    def get_allowed_modules(catalog_df: DataFrame) -> DataFrame:
        modules_df = catalog_df.select("module").distinct()
        return catalog.with_name_tags(catalog.apply_denylist(modules_df, denylist_df))

    staging = read_staging(spark, data_dir, ALL_LAYOUTS)
    if CATALOG in store:
        added_df = materialize(get_allowed_modules(store.read(CATALOG)), "added")
        added_staging = _stage_module_files(data_dir, added_df, ALL_LAYOUTS)
        staging = (
            added_staging
            if ATTACHMENTS in store
            else catalog.overlay_staging(staging, added_staging, added_df)
        )
    return validate_corpus(
        staging,
        get_allowed_modules(read_module_catalog(spark, data_dir, store)),
        all_keys=True,
    )


def load_from_files(
    files_df: DataFrame, layouts: Sequence[Layout], all_keys: bool = False
) -> Corpus:
    """Scan each listed module file once, then stage and validate its rows.

    The modules keep the files' metadata columns, plus ``attached`` and ``attach_error``. A module
    can be valid only if it is attached and its type is covered by ``layouts``.
    """
    scanned_df = materialize(
        sqlite.scan_layouts(files_df, layouts, metadata_columns(files_df)), "staged"
    )
    error_expr = "IF(mtype IS NULL, 'unknown module type', error)"
    modules_df = catalog.get_file_scan_status(scanned_df).selectExpr(
        *metadata_columns(files_df),
        f"{error_expr} IS NULL AS attached",
        f"{error_expr} AS attach_error",
    )
    staging = catalog.staging_from_scan(scanned_df, layouts)
    supported_mtypes = string_literal_list(sorted({layout.mtype for layout in layouts}))
    validated_df = validate_modules(staging, modules_df, all_keys).selectExpr(
        "* EXCEPT (valid, validation_error)",
        f"attached AND valid AND mtype IN ({supported_mtypes}) AS valid",
        "IF(attached, validation_error, NULL) AS validation_error",
    )
    return Corpus(staging, materialize(validated_df, "verdicts"))


def build_concurrently(
    spark: SparkSession, data_dir: str, *builders: Callable[[SparkSession, str], Corpus]
) -> list[Corpus]:
    """Build several corpora concurrently so that small stages don't leave the cluster idle."""
    with ThreadPoolExecutor(len(builders)) as pool:
        targets = [inheritable_thread_target(spark)(builder) for builder in builders]
        futures = [pool.submit(target, spark, data_dir) for target in targets]
        return [future.result() for future in futures]


def list_modules_by_type(files_df: DataFrame, *mtypes: str) -> DataFrame:
    """List the module files of the given types, in the format ``load_from_files`` expects."""
    module_files_df = catalog.list_modules(files_df).filter(
        f"mtype IN ({string_literal_list(mtypes)})"
    )
    return module_files_df.select(
        "module", "abr", "mtype", *{"content", "location"} & {*module_files_df.columns}
    )


def folder_translations(spark: SparkSession, data_dir: str) -> Corpus:
    """Load and validate the translation files in the module directory."""
    files_df = list_modules_by_type(
        read_table(spark, data_dir, "module_files"), "bible"
    )
    return load_from_files(files_df, BIBLE_LAYOUTS)
