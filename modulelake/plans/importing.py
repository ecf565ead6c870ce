"""End-to-end import of one or all registry versions: load, download, attach, validate, publish.

Every stage reads its input from the store and commits its output there, so an interrupted import
resumes when rerun. The import maintains its own ledgers and folders, independent of other jobs that
use the same store. Most files are shared between versions, so they are deduplicated by *edition*
(content hash and module type): each edition is opened and validated once across all versions.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat_ws, expr, lit

from modulelake.functions.text import string_array_literal
from modulelake.layouts import ALL_LAYOUTS, IMPORTED_LAYOUTS, VERSES, Layout
from modulelake.operators import catalog, downloads, ledgers, registry
from modulelake.operators.consolidation import TAG_COLUMNS, split_skewed_sources
from modulelake.operators.ledgers import DOWNLOAD_KEY
from modulelake.operators.publishing import publish_versions, write_version
from modulelake.operators.skew import skew_join, union_all
from modulelake.operators.validation import validate_modules
from modulelake.plans.downloads import MirrorFetcher, download_batches, recorded_mirrors
from modulelake.plans.registry import MANIFEST, SNAPSHOTS, load_documents
from modulelake.scratch import materialize, materialize_with_metrics
from modulelake.sources import sqlite
from modulelake.sources.tables import read_table
from modulelake.staging import Staging
from modulelake.store import Store

log = logging.getLogger(__name__)

# Tables shared by the imports of all module types.
DOWNLOADS = "versions.downloads"
DELIVERIES = "versions.deliveries"
VERSION_LEDGER = "versions.modules"

# Default number of files per core in the first staging batch.
EDITIONS_PER_CORE = 200

_MODULE_COLUMNS = [
    "version",
    "module",
    "abr",
    "mtype",
    "entry_abr",
    "sha256",
    "edition",
]

# Order of the layout columns for jobs that return a union of several tables.
_UNION_COLUMNS = {
    "bible": """name value book_number book_color short_name title long_name is_present
        sorting_order chapter verse text introduction order_if_several indication applicable_to
        language meaning""",
    "dictionary": """name value id fragment topic definition short_definition lexeme transliteration
        pronunciation indication applicable_to meaning group_id strong_number variation
        standard_form book_number chapter_number verse_number type input output""",
}


@dataclass(frozen=True)
class ModuleImport:
    """Resumable import of the modules of type ``mtype``, for one ``version`` or all versions.

    Output tables are named ``versions.<mtype>.<table>``. ``mirrors`` defaults to the responses
    recorded in the data folder. The denylist applies only to dictionaries. Progress is committed
    about every ``batch_size`` transfers or staged files. If ``batch_size`` is not set, batches are
    sized adaptively by elapsed time.
    """

    store: Store
    data_dir: str
    mtype: str = "bible"
    version: int | None = None
    mirrors: MirrorFetcher | None = None
    batch_size: int | None = None

    @property
    def layouts(self) -> tuple[Layout, ...]:
        return tuple(layout for layout in ALL_LAYOUTS if layout.mtype == self.mtype)

    @property
    def label(self) -> str:
        return f"versions.{self.mtype}"

    def read(self, name: str) -> DataFrame:
        """Read a stored table, filtered to this import's version if one is set."""
        df = self.store.read(name)
        return df if self.version is None else df.filter(df.version == self.version)

    def run(self, stop_after: str | None = None) -> ModuleImport:
        """Run or resume the import, optionally only through the first step named ``stop_after``."""
        for step in self.steps():
            log.info("committed the step %s to %s", step, self.store.root)
            if step == stop_after:
                break
        return self

    def steps(self) -> Iterator[str]:
        """Run the five stages in order, yielding the name of each step once it is committed."""
        fetches, snapshots = map(
            self._given, ("registry_fetches", "registry_snapshots")
        )
        load_documents(self.store, fetches, snapshots, version=self.version)
        yield "load"
        yield from ("download" for _ in self._download())
        modules = self._modules()
        yield from ("stage" for _ in self._stage(modules))
        self._attach(modules)
        yield "attach"
        self._validate()
        yield "validate"
        self._publish()
        yield "publish"

    def published(self, layout: Layout) -> DataFrame:
        """Return a table's rows from the latest run, excluding stale rows of withheld versions."""
        withheld = self.read(f"{self.label}.withheld").filter(
            f"table_name = '{layout.table}'"
        )
        df = self.read(f"{self.label}.{layout.table}")
        return skew_join(df, withheld.select("version"), ["version"], "left_anti")

    def all_published(self) -> DataFrame:
        """Return the union of all tables' published rows, tagged with ``table_name``."""
        unioned = union_all(
            self.read(f"{self.label}.{layout.table}").withColumn(
                "table_name", lit(layout.table)
            )
            for layout in self.layouts
        )
        key = ["version", "table_name"]
        df = skew_join(unioned, self.read(f"{self.label}.withheld"), key, "left_anti")
        return df.select(*key, *TAG_COLUMNS, *_UNION_COLUMNS[self.mtype].split())

    def _given(self, name: str) -> DataFrame:
        return read_table(self.store.spark, self.data_dir, name)

    def _staging(self) -> Staging:
        staged = self.store.read(f"{self.label}.staged")
        return catalog.staging_from_scan(staged, self.layouts, "edition")

    def _download(self) -> Iterator[int]:
        """Download the pending entries. Each batch writes only its own rows."""
        store, pending = self.store, self.read(MANIFEST)
        if DOWNLOADS in store:
            downloaded = self.read(DOWNLOADS).filter("downloaded")
            pending = pending.join(downloaded, DOWNLOAD_KEY, "left_anti")

        def commit(outcomes: DataFrame, extracted_files: DataFrame) -> None:
            with store.transaction() as txn:
                txn.merge(DOWNLOADS, outcomes, outcomes.select(*DOWNLOAD_KEY))
                txn.append(DELIVERIES, extracted_files)

        mirrors = self.mirrors or recorded_mirrors(store.spark, self.data_dir)
        return download_batches(store, pending, mirrors, commit, self.batch_size)

    def _modules(self) -> DataFrame:
        """List the module files in each version's folder, with their edition key."""
        folders = downloads.resolve_name_collisions(self.read(DELIVERIES))
        files = catalog.list_modules(
            folders.withColumnRenamed("abr", "entry_abr"), "file_name"
        )
        files = files.withColumn("edition", concat_ws(":", "sha256", "mtype"))
        return materialize(files.select(*_MODULE_COLUMNS), "modules")

    def _opened(self) -> DataFrame | None:
        """Return one row per attempted edition, with a null ``error`` if any attempt succeeded."""
        store = self.store
        staged_table = f"{self.label}.staged"
        attempts = []
        if staged_table in store:
            attempts.append(
                catalog.get_file_scan_status(store.read(staged_table)).select(
                    "edition", "error"
                )
            )
        if VERSION_LEDGER in store:
            other_types = store.read(VERSION_LEDGER).filter(
                f"attached AND mtype <> '{self.mtype}'"
            )
            attempts.append(other_types.selectExpr("edition", "attach_error AS error"))
        error = expr("IF(bool_or(error IS NULL), NULL, max(error)) AS error")
        return union_all(attempts).groupBy("edition").agg(error) if attempts else None

    def _stage(self, modules: DataFrame) -> Iterator[None]:
        """Stage one copy of each edition not yet opened, yielding after each committed batch.

        Attached modules are skipped unless a later download has overwritten their file.
        """
        store, key = self.store, ["edition", "mtype"]
        pending = modules.filter("mtype IS NOT NULL").select(*key, "sha256").distinct()
        if (scan_status := self._opened()) is not None:
            pending = pending.join(
                scan_status.filter("error IS NULL"), "edition", "left_anti"
            )
        pending, metrics = materialize_with_metrics(pending, "unread", files="count(*)")
        size = (
            self.batch_size
            or EDITIONS_PER_CORE * store.spark.sparkContext.defaultParallelism
        )
        adaptive = not self.batch_size
        for predicate in ledgers.batch_predicates(
            "edition", metrics["files"], size, adaptive
        ):
            files = store.area.located(pending.filter(predicate))
            with store.transaction() as txn:
                txn.append(
                    f"{self.label}.staged",
                    sqlite.scan_layouts(files, self.layouts, key),
                )
            yield

    def _attach(self, modules: DataFrame) -> None:
        """Write a ledger row for every module file, with the attach status of its edition."""
        statuses = ledgers.with_attach_status(modules, self._opened(), "edition")
        with self.store.transaction() as txn:
            write_version(
                txn, VERSION_LEDGER, self._with_saved_verdicts(statuses), self.version
            )

    def _with_saved_verdicts(self, modules: DataFrame) -> DataFrame:
        if VERSION_LEDGER not in self.store:
            return modules.selectExpr(
                "*", "false AS valid", "STRING(NULL) AS validation_error"
            )
        join_keys = ["version", "module", "edition"]
        result_columns = ["valid", "validation_error"]
        saved_results = self.read(VERSION_LEDGER).select(*join_keys, *result_columns)
        joined = modules.join(saved_results, join_keys, "left")
        return joined.fillna(False, ["valid"]).select(*modules.columns, *result_columns)

    def _validate(self) -> None:
        """Revalidate every attached module of this type and record the results in the ledger."""
        ledger = self.read(VERSION_LEDGER)
        editions_table = f"{self.label}.editions"
        in_scope = f"attached AND mtype = '{self.mtype}'"
        editions = ledger.filter(in_scope).select("edition", "mtype").distinct()
        with self.store.transaction() as txn:
            if self.version is None:
                txn.drop(editions_table)
            results = validate_modules(self._staging(), editions)
            txn.merge(editions_table, results, editions.select("edition"))
            errors = txn.written(editions_table).selectExpr(
                "edition", "validation_error AS fault"
            )
            updated = skew_join(ledger, errors, ["edition"], "left")
            if self.mtype == "dictionary":
                denylist = self._given("denylist").withColumn(
                    "denial", lit("denylisted")
                )
                updated = skew_join(updated, denylist.distinct(), ["module"], "left")
                updated = updated.withColumn("fault", coalesce("denial", "fault"))
            updated = updated.withColumns(
                {
                    "valid": expr(f"IF({in_scope}, fault IS NULL, valid)"),
                    "validation_error": expr(
                        f"IF({in_scope}, fault, validation_error)"
                    ),
                }
            )
            write_version(
                txn, VERSION_LEDGER, updated.select(*ledger.columns), self.version
            )

    def _publish(self) -> None:
        valid = self.read(VERSION_LEDGER).filter(f"valid AND mtype = '{self.mtype}'")
        editions = self.store.read(f"{self.label}.editions").drop("mtype")
        accepted = skew_join(valid.select(*_MODULE_COLUMNS), editions, ["edition"])
        staging, accepted = split_skewed_sources(self._staging(), accepted)
        publish_versions(
            self.store, staging, accepted, self.label, IMPORTED_LAYOUTS, self.version
        )


def _with_verse_counts(job: ModuleImport) -> DataFrame:
    key = ["version", "module"]
    verse_counts = (
        job.published(VERSES).groupBy(*key).count().toDF(*key, "published_verses")
    )
    return (
        job.read(VERSION_LEDGER)
        .join(verse_counts, key, "left")
        .fillna(0, ["published_verses"])
    )


def summarize_modules(job: ModuleImport) -> DataFrame:
    """Return one row per version and module, with its status and published verse count."""
    columns = (
        "version",
        "module",
        "mtype",
        "attached",
        "valid AND mtype = 'bible' AS valid",
    )
    return _with_verse_counts(job).selectExpr(*columns, "published_verses")


def summarize_versions(job: ModuleImport) -> DataFrame:
    """Return one row per version, with per-stage counts and the first table with a key conflict."""
    table_order = string_array_literal(layout.table for layout in IMPORTED_LAYOUTS)
    conflicts = job.read(f"{job.label}.key_conflicts")
    stage_dfs = [
        job.read(SNAPSHOTS).select("version"),
        job.read(DOWNLOADS).select("version", "downloaded"),
        summarize_modules(job).select(
            "version", "attached", "valid", "published_verses"
        ),
        conflicts.filter(f"array_contains({table_order}, table_name)").select(
            "version", "table_name"
        ),
    ]
    return (
        union_all(stage_dfs)
        .groupBy("version")
        .agg(
            expr("count(downloaded) AS entries"),
            expr("count_if(downloaded) AS downloaded"),
            expr("count(attached) AS modules"),
            expr("count_if(attached) AS attached"),
            expr("count_if(valid) AS valid"),
            expr("coalesce(sum(published_verses), 0) AS published_verses"),
            expr(
                f"min_by(table_name, array_position({table_order}, table_name)) AS refused_table"
            ),
        )
    )


def build_lineage(job: ModuleImport) -> DataFrame:
    """Return one row per entry and extracted module, with the stage that dropped it, if any."""
    deliveries = job.read(DELIVERIES).withColumnRenamed("abr", "entry_abr")
    entry_key = ["version", "entry_abr"]
    extracted = (
        catalog.list_modules(deliveries, "file_name")
        .select(*entry_key, "module")
        .distinct()
    )
    modules = _with_verse_counts(job).withColumnRenamed("entry_abr", "winner")
    errors = job.store.read(f"{job.label}.editions").select("edition", "faulty_tables")
    withheld = job.read(f"{job.label}.withheld").filter(
        f"table_name = '{VERSES.table}'"
    )
    modules = skew_join(modules, errors, ["edition"], "left")
    modules = skew_join(modules, withheld, ["version"], "left")
    entries = job.read(DOWNLOADS).withColumnRenamed("abr", "entry_abr")
    entries = entries.join(extracted, entry_key, "left")
    outcome_expr = """
        CASE WHEN attempts = 0 THEN 'no_mirrors'
             WHEN NOT downloaded THEN 'download_failed'
             WHEN module IS NULL THEN 'no_module'
             WHEN winner <> entry_abr THEN 'overwritten'
             WHEN NOT attached THEN 'not_attached'
             WHEN mtype <> 'bible' THEN 'other_type'
             WHEN NOT valid THEN 'invalid'
             WHEN table_name IS NOT NULL THEN 'not_published'
             ELSE 'published' END
    """
    return skew_join(entries, modules, ["version", "module"], "left").selectExpr(
        *entry_key,
        "module",
        "url",
        f"{outcome_expr} AS outcome",
        "IF(outcome = 'invalid', faulty_tables, NULL) AS faulty_tables",
        "IF(outcome = 'published', published_verses, 0) AS verses",
    )


def import_all_versions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    mirrors: MirrorFetcher | None = None,
) -> DataFrame:
    """Run the full import for every registry version and return the published verses."""
    return (
        ModuleImport(Store(spark, store_dir), data_dir, mirrors=mirrors)
        .run()
        .published(VERSES)
    )


def import_one_version(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    version: int | None = None,
    mirrors: MirrorFetcher | None = None,
) -> DataFrame:
    """Import one version's translations and return the union of its seven tables.

    Other versions are not modified. ``version`` defaults to the highest in ``registry_snapshots``;
    if that table is empty, the result is empty. Raises ``LookupError`` if the selected version has
    no valid registry document.
    """
    if version is None:
        version = registry.current_version(
            read_table(spark, data_dir, "registry_snapshots")
        )
    job = ModuleImport(
        Store(spark, store_dir), data_dir, version=version, mirrors=mirrors
    )
    if version is not None:
        return job.run().all_published()
    column_types = {
        field.name: field.type for layout in job.layouts for field in layout.fields
    }
    column_names = ["table_name", *TAG_COLUMNS, *_UNION_COLUMNS["bible"].split()]
    fields_ddl = ", ".join(
        f"{name} {column_types.get(name, 'string')}" for name in column_names
    )
    return spark.createDataFrame([], f"version BIGINT, {fields_ddl}")


def import_all_dictionaries(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    mirrors: MirrorFetcher | None = None,
) -> DataFrame:
    """Import every registry version's dictionaries and return the union of their eight tables."""
    job = ModuleImport(Store(spark, store_dir), data_dir, "dictionary", mirrors=mirrors)
    return job.run().all_published()


def import_version_report(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run or resume the full import and report each version's entry and module counts by stage."""
    return summarize_versions(ModuleImport(Store(spark, store_dir), data_dir).run())


def import_lineage(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run or resume the full import and trace every entry to its modules and verses."""
    return build_lineage(ModuleImport(Store(spark, store_dir), data_dir).run())


def import_restart(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Simulate crash recovery: stop the import mid-download and after attaching, then finish it.

    Each run reopens the store, so it sees only committed state.
    """
    job = ModuleImport(Store(spark, store_dir), data_dir).run(stop_after="load")
    root = job.store.root
    num_transfers = job.read(MANIFEST).select("urls").distinct().count()
    ModuleImport(Store(spark, root), data_dir, batch_size=num_transfers // 2).run(
        stop_after="download"
    )
    ModuleImport(Store(spark, root), data_dir).run(stop_after="attach")
    return summarize_modules(ModuleImport(Store(spark, root), data_dir).run())
