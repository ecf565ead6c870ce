"""Registry jobs: load documents and build manifests, mirror URLs and version history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modulelake.operators import downloads, history, ledgers, registry
from modulelake.operators.keys import require_unique
from modulelake.operators.ledgers import DOWNLOAD_KEY
from modulelake.scratch import materialize
from modulelake.sources.tables import read_table
from modulelake.store import Store, Transaction

SNAPSHOTS = "registry.snapshots"
UNCHECKED_SNAPSHOTS = "registry.unchecked_snapshots"
MANIFEST = "registry.manifest"
MIRROR_URLS = "registry.mirror_urls"
DOWNLOAD_LEDGER = "ledger.downloads"
CURRENT_VERSION = "current_version"


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "registry_snapshots")


def _filter_new_snapshots(
    store: Store, table_name: str, snapshots: DataFrame
) -> DataFrame:
    """Return the snapshots whose version is not yet stored. Stored versions are immutable."""
    if table_name not in store:
        return snapshots
    return snapshots.join(
        store.read(table_name).select("version"), "version", "left_anti"
    )


def _union_with_stored(store: Store, table_name: str, df: DataFrame) -> DataFrame:
    return store.read(table_name).unionByName(df) if table_name in store else df


def read_known_snapshots(store: Store, data_dir: str) -> DataFrame:
    """Return the stored snapshots plus any new versions from the data directory."""
    source_df = _read_snapshots(store.spark, data_dir)
    return _union_with_stored(
        store, SNAPSHOTS, _filter_new_snapshots(store, SNAPSHOTS, source_df)
    )


def _set_current_version(store: Store, txn: Transaction, snapshots: DataFrame) -> None:
    """Set the current version to the highest version ever stored."""
    versions = {registry.current_version(snapshots), store.mark(CURRENT_VERSION)} - {
        None
    }
    txn.mark(CURRENT_VERSION, max(versions, default=None))


def load_documents(
    store: Store,
    fetches: DataFrame,
    snapshots: DataFrame,
    ledger: DataFrame | None = None,
    version: int | None = None,
) -> DataFrame:
    """Store new versions with their manifest, and return the load outcome of each fetch.

    ``snapshots`` are assumed to be validated already. New entries are inserted into the store's
    download ledger, which is initialized from ``ledger`` if it does not exist. If ``version`` is
    given, only that version is loaded; if it can't be, ``LookupError`` is raised and the store is
    left unchanged.
    """
    if version is not None:
        fetches = fetches.filter(fetches.requested_version == version)
        snapshots = snapshots.filter(snapshots.version == version)
    imported = _filter_new_snapshots(store, SNAPSHOTS, snapshots)
    new_fetches = registry.filter_new_fetches(
        fetches, _union_with_stored(store, SNAPSHOTS, imported)
    )
    checked_fetches = registry.validate_fetches(new_fetches)
    valid_fetches = checked_fetches.filter("problem IS NULL")
    new_snapshots = imported.unionByName(
        registry.get_earliest_documents(valid_fetches).select("version", "doc")
    )
    if version is not None:
        if (
            _union_with_stored(store, SNAPSHOTS, new_snapshots)
            .filter(f"version = {version:d}")
            .isEmpty()
        ):
            raise LookupError(
                f"version {version} is not stored and has no sound document"
            )
    should_init_ledger = ledger is not None and DOWNLOAD_LEDGER not in store
    if SNAPSHOTS not in store or should_init_ledger or not new_snapshots.isEmpty():
        with store.transaction() as txn:
            txn.append(SNAPSHOTS, new_snapshots)
            appended = txn.written(SNAPSHOTS)
            txn.merge(MANIFEST, registry.manifest(appended), appended.select("version"))
            _set_current_version(store, txn, appended)
            if should_init_ledger or DOWNLOAD_LEDGER in store:
                entries = _union_with_stored(store, MANIFEST, txn.written(MANIFEST))
                old_ledger = store.read(DOWNLOAD_LEDGER, ledger)
                seed_rows = ledgers.init_download_rows(entries)
                txn.replace(
                    DOWNLOAD_LEDGER,
                    ledgers.insert_missing(
                        old_ledger, seed_rows.distinct(), DOWNLOAD_KEY
                    ),
                )
    return registry.compute_load_outcomes(fetches, checked_fetches)


def write_versions(store: Store, snapshots: DataFrame) -> None:
    """Upsert the manifests of the given versions, leaving all other versions untouched.

    Files are range-partitioned and sorted by version, so reading one version benefits from data
    skipping without the overhead of a partition directory per version.
    """
    manifest = materialize(registry.manifest(snapshots), "manifest")
    sorted_manifest = manifest.repartitionByRange(*DOWNLOAD_KEY).sortWithinPartitions(
        *DOWNLOAD_KEY
    )
    with store.transaction() as txn:
        txn.merge(MANIFEST, sorted_manifest, snapshots.select("version"))
        _set_current_version(store, txn, snapshots)


def read_version(
    store: Store, table_name: str = MANIFEST, version: int | None = None
) -> DataFrame:
    """Read one version of a stored table that has a version column (default: current version)."""
    df = store.read(table_name)
    return df.filter(
        df.version == (store.mark(CURRENT_VERSION) if version is None else version)
    )


def load_registry(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load fetched documents: skip stored versions, reject invalid documents and store the rest."""
    return load_documents(
        Store(spark, store_dir),
        read_table(spark, data_dir, "registry_fetches"),
        _read_snapshots(spark, data_dir),
        read_table(spark, data_dir, "downloads_status"),
    )


def refresh_mirror_urls(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store each new document under its declared version, and rebuild the mirror URL table.

    No other validation is applied, so these snapshots are stored separately from those of
    ``load_registry``.
    """
    store = Store(spark, store_dir)
    imported = _filter_new_snapshots(
        store, UNCHECKED_SNAPSHOTS, _read_snapshots(spark, data_dir)
    )
    known = _union_with_stored(store, UNCHECKED_SNAPSHOTS, imported)
    new_fetches = registry.filter_new_fetches(
        read_table(spark, data_dir, "registry_fetches"), known
    )
    documents = registry.get_earliest_documents(registry.validate_fetches(new_fetches))
    new_documents = documents.select("version", "doc").join(
        known.select("version"), "version", "left_anti"
    )
    urls = registry.mirror_urls(known.unionByName(new_documents))
    with store.transaction() as txn:
        txn.append(UNCHECKED_SNAPSHOTS, imported.unionByName(new_documents))
        txn.replace(
            MIRROR_URLS,
            urls.select("version", "abr", "fil", "url", "priority", "weight", "fname"),
        )
    return store.read(MIRROR_URLS)


def download_manifest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Flatten every snapshot into one row per download, with its mirror URLs in order."""
    store = Store(spark, store_dir)
    with store.transaction() as txn:
        txn.replace(MANIFEST, registry.manifest(read_known_snapshots(store, data_dir)))
        require_unique(txn.written(MANIFEST), DOWNLOAD_KEY)
    return store.read(MANIFEST)


def current_manifest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store the manifests for efficient per-version reads, and return the latest version."""
    store = Store(spark, store_dir)
    write_versions(store, read_known_snapshots(store, data_dir))
    return read_version(store).select(
        "version", "abr", "fil", "upd", "siz", "hid", "urls"
    )


def registry_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the mirror hosts of every snapshot."""
    return registry.hosts(_read_snapshots(spark, data_dir))


def registry_url_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each entry's URL masks, including those that match no host."""
    return registry.explode_url_masks(_read_snapshots(spark, data_dir))


def fetch_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each download's attempts as a single string for an external downloader."""
    return registry.build_fetch_lists(
        registry.manifest(_read_snapshots(spark, data_dir))
    )


def seed_download_ledger(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Insert a ledger row for every entry that lacks one; ``is_new`` flags the inserted rows."""
    store = Store(spark, store_dir)
    old_ledger = store.read(
        DOWNLOAD_LEDGER, read_table(spark, data_dir, "downloads_status")
    )
    seed_rows = ledgers.init_download_rows(
        registry.entries(read_known_snapshots(store, data_dir))
    )
    new_ledger = store.replace(
        DOWNLOAD_LEDGER, ledgers.insert_missing(old_ledger, seed_rows, DOWNLOAD_KEY)
    )
    existing_keys = old_ledger.selectExpr(*DOWNLOAD_KEY, "false AS is_new")
    return new_ledger.join(existing_keys, DOWNLOAD_KEY, "left").fillna(True, ["is_new"])


def pending_fetch_plan(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List, in order, the URLs that the next download run would try."""
    store = Store(spark, store_dir)
    manifest = registry.manifest(read_known_snapshots(store, data_dir))
    ledger = store.read(
        DOWNLOAD_LEDGER, read_table(spark, data_dir, "downloads_status")
    )
    return downloads.build_fetch_plan(ledgers.pending_downloads(manifest, ledger))


def registry_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the entries each version added, removed or changed, to support incremental fetching."""
    snapshots = _read_snapshots(spark, data_dir)
    return history.diff_versions(registry.entries(snapshots), snapshots)


def download_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each download's history as version ranges in which it was unchanged (SCD Type 2)."""
    snapshots = _read_snapshots(spark, data_dir)
    return history.entry_history(registry.entries(snapshots), snapshots)


def registry_module_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find downloads that produced no module, and modules that no registry version lists."""
    entries = registry.entries(_read_snapshots(spark, data_dir))
    return history.reconcile_modules(
        entries, read_table(spark, data_dir, "modules_status")
    )
