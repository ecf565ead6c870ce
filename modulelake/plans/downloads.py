"""Jobs that download and extract archives and report on mirror health."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from modulelake.operators import downloads, ledgers, registry
from modulelake.operators.ledgers import DOWNLOAD_KEY
from modulelake.operators.skew import skew_join
from modulelake.plans.registry import (
    CURRENT_VERSION,
    DOWNLOAD_LEDGER,
    read_known_snapshots,
    read_version,
)
from modulelake.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_path,
    short_lived,
)
from modulelake.sources import archives
from modulelake.sources.mirrors import fetch_live
from modulelake.sources.tables import read_with_locations, read_table
from modulelake.store import Store

# DELIVERIES holds every extracted file; FOLDERS holds each version's files after deduplication.
DELIVERIES = "downloads.deliveries"
FOLDERS = "downloads.folders"
ARCHIVES = "downloads.archives"
TRANSFERS = "downloads.transfers"
FAILED_TRANSFERS = "downloads.failed_transfers"
MEMBERS = "archives.members"
BROKEN_ARCHIVES = "archives.broken"

# Takes entries with a ``urls`` column and returns mirror responses as (url, status, location).
MirrorFetcher = Callable[[DataFrame], DataFrame]

# Default number of transfers per core in the first batch.
TRANSFERS_PER_CORE = 500


def recorded_mirrors(spark: SparkSession, data_dir: str) -> MirrorFetcher:
    """Return a fetcher that replays the responses recorded in the ``mirror_files`` table."""
    responses = read_with_locations(spark, data_dir, "mirror_files")
    return lambda entries: responses


def download_batches(
    store: Store,
    pending: DataFrame,
    mirrors: MirrorFetcher,
    commit: Callable[[DataFrame, DataFrame], None],
    batch_size: int | None = None,
) -> Iterator[int]:
    """Download and extract entries in batches of about ``batch_size`` transfers.

    Yields the batch index after passing the batch's outcomes and extracted files to ``commit``, so
    at most one batch is reprocessed after a crash. Entries with the same URLs share a batch and a
    single transfer. If ``batch_size`` is not set, batches are sized adaptively by elapsed time.
    """
    pending, metrics = materialize_with_metrics(
        pending.select(*DOWNLOAD_KEY, "fil", "urls"),
        "pending",
        transfers="approx_count_distinct(xxhash64(urls))",
    )
    size = (
        batch_size or TRANSFERS_PER_CORE * store.spark.sparkContext.defaultParallelism
    )
    predicates = ledgers.batch_predicates(
        "urls", metrics["transfers"], size, paced=not batch_size
    )
    for batch_index, predicate in enumerate(predicates):
        entries = pending.filter(predicate)
        with short_lived(store.spark):
            outcomes, members = downloads.extract_with_failover(
                entries, mirrors(entries), store.area
            )
            commit(outcomes, downloads.assign_member_names(outcomes, members))
        yield batch_index


def read_version_files(store: Store, version: int | None = None) -> DataFrame:
    """Return a version's files as (path, location), defaulting to the current version."""
    files = store.area.located(read_version(store, FOLDERS, version))
    return files.selectExpr("file_name AS path", "location")


def _run_downloads(
    store: Store, data_dir: str, mirrors: MirrorFetcher, batch_size: int | None
) -> DataFrame:
    manifest = registry.manifest(read_known_snapshots(store, data_dir))
    ledger = store.read(
        DOWNLOAD_LEDGER, read_table(store.spark, data_dir, "downloads_status")
    )
    log_path = scratch_path(store.spark, "tried")

    def commit(outcomes: DataFrame, extracted_files: DataFrame) -> None:
        updates = outcomes.select(*ledger.columns)
        with store.transaction() as txn:
            txn.append(DELIVERIES, extracted_files)
            if DOWNLOAD_LEDGER in store:
                txn.merge(DOWNLOAD_LEDGER, updates, updates.select(*DOWNLOAD_KEY))
            else:
                txn.replace(
                    DOWNLOAD_LEDGER, ledgers.record(ledger, updates, DOWNLOAD_KEY)
                )
            outcomes.select(*DOWNLOAD_KEY, "attempts", "url").write.parquet(
                log_path, mode="append"
            )

    pending = ledgers.pending_downloads(manifest, ledger)
    list(download_batches(store, pending, mirrors, commit, batch_size))
    store.replace(FOLDERS, downloads.resolve_name_collisions(store.read(DELIVERIES)))
    attempts = store.spark.read.parquet(log_path)
    return (
        store.read(DOWNLOAD_LEDGER)
        .join(attempts, DOWNLOAD_KEY, "left")
        .fillna(0, ["attempts"])
    )


def download_modules(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Download and extract each pending archive from the first recorded mirror that succeeds.

    Returns the ledger with this run's ``attempts`` and the successful ``url``.
    """
    mirrors = recorded_mirrors(spark, data_dir)
    return _run_downloads(Store(spark, store_dir), data_dir, mirrors, batch_size)


def download_from_live_mirrors(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    mirrors: MirrorFetcher = fetch_live,
    batch_size: int | None = None,
) -> DataFrame:
    """Download each pending archive over HTTP with mirror failover, and extract it."""
    return _run_downloads(Store(spark, store_dir), data_dir, mirrors, batch_size)


def version_folder_files(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild every version's folder from all of its archives, ignoring the download ledger."""
    store = Store(spark, store_dir)
    manifest = registry.manifest(read_known_snapshots(store, data_dir))
    responses = read_with_locations(spark, data_dir, "mirror_files")
    outcomes, members = downloads.extract_with_failover(manifest, responses, store.area)
    with store.transaction() as txn:
        txn.replace(DELIVERIES, downloads.assign_member_names(outcomes, members))
        txn.replace(FOLDERS, downloads.resolve_name_collisions(txn.written(DELIVERIES)))
    return store.read(FOLDERS).select(
        "version", "file_name", "abr", "size", "sha256", "writes"
    )


def download_current_version(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    mirrors: MirrorFetcher | None = None,
) -> DataFrame:
    """Download the latest version, one archive per file name, and log failed transfers.

    Raw archives are stored even if they are corrupt, and reruns skip any archive already stored.
    ``mirrors`` defaults to the recorded responses.
    """
    store = Store(spark, store_dir)
    snapshots = read_known_snapshots(store, data_dir)
    version = registry.current_version(snapshots)
    entries = registry.manifest(snapshots.filter(snapshots.version == version))
    key = ["version", "fil"]
    if ARCHIVES in store:
        entries = skew_join(
            entries, store.read(ARCHIVES).select(*key), key, "left_anti"
        )
    responses = (mirrors or recorded_mirrors(spark, data_dir))(entries)
    attempts = materialize(
        downloads.transfers_by_file_name(entries, responses), "transfers"
    )
    fetched = attempts.filter("error IS NULL")
    stored = materialize(
        store.area.copy_in(
            downloads.get_successful_responses(responses, fetched), ["url"]
        ),
        "archives",
    )
    members = archives.unpack(
        store.area.located(stored).select("url", "location"), store.area
    )
    members = materialize(members, "members")
    existing_files = store.get(DELIVERIES)
    with store.transaction() as txn:
        txn.mark(CURRENT_VERSION, version)
        txn.append(FAILED_TRANSFERS, attempts.filter("error IS NOT NULL"))
        txn.append(
            ARCHIVES, skew_join(fetched, stored, ["url"]).select(*key, *stored.columns)
        )
        report = downloads.transfer_report(attempts, members)
        txn.merge(TRANSFERS, report, attempts.select(*key).distinct())
        txn.append(DELIVERIES, downloads.assign_member_names(fetched, members))
        files = txn.written(DELIVERIES)
        files = files if existing_files is None else existing_files.unionByName(files)
        txn.replace(FOLDERS, downloads.resolve_name_collisions(files))
    return read_version(store, TRANSFERS)


def unpack_archives(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Extract every HTTP 200 archive into a table of members, and quarantine corrupt archives."""
    store = Store(spark, store_dir)
    responses = (
        read_table(spark, data_dir, "mirror_files")
        .filter("status = 200")
        .drop("status")
    )
    with store.transaction() as txn:
        txn.replace(MEMBERS, archives.unpack(responses, store.area))
        corrupt = txn.written(MEMBERS).filter("error IS NOT NULL")
        txn.replace(BROKEN_ARCHIVES, corrupt.select("url", "error"))
    return store.read(MEMBERS).selectExpr(
        "url", "position", "error IS NULL AS readable", "member", "size", "sha256"
    )


def mirror_host_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each mirror's health from its responses, and count the downloads that depend on it."""
    urls = registry.mirror_urls(read_table(spark, data_dir, "registry_snapshots"))
    return downloads.host_health(
        urls, read_with_locations(spark, data_dir, "mirror_files")
    )


def mirror_copy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find downloads whose content differs depending on which mirror serves them."""
    manifest = registry.manifest(read_table(spark, data_dir, "registry_snapshots"))
    return downloads.find_mirror_conflicts(
        manifest, read_with_locations(spark, data_dir, "mirror_files")
    )
