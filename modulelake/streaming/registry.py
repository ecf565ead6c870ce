"""Incrementally update the manifest of new registry versions as documents arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from modulelake.operators import registry
from modulelake.scratch import materialize
from modulelake.sources.tables import read_table
from modulelake.store import Store, Transaction
from modulelake.streaming.runner import start_stream, read_table_stream

MANIFEST = "stream.manifest"
DOCUMENTS = "stream.documents"
REJECTED = "stream.rejected_documents"


def start_fetch_stream(
    store: Store,
    fetches_df: DataFrame,
    snapshots_df: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Load the earliest valid fetch of each version that is not in ``snapshots_df``.

    There is no watermark: an earlier fetch replaces a later one's entries however late it arrives.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        new_fetches_df = registry.filter_new_fetches(batch_df, snapshots_df)
        validated_df = registry.validate_fetches(new_fetches_df, store.spark)
        rejected_df = validated_df.filter("problem IS NOT NULL")
        txn.append(
            REJECTED,
            rejected_df.select("fetch_id", "requested_version", "problem", "doc"),
        )
        earliest_df = registry.get_earliest_documents(
            validated_df.filter("problem IS NULL")
        )
        if DOCUMENTS in store:
            existing_df = store.read(DOCUMENTS).selectExpr(
                "version", "(fetched_at, fetch_id) AS held"
            )
            earliest_df = earliest_df.join(existing_df, "version", "left")
            earliest_df = earliest_df.filter(
                "held IS NULL OR (fetched_at, fetch_id) < held"
            ).drop("held")
            earliest_df = materialize(earliest_df, "winners")
        versions_df = earliest_df.select("version")
        txn.merge(DOCUMENTS, earliest_df, versions_df)
        txn.merge(
            MANIFEST, registry.manifest(earliest_df.drop("fetched_at")), versions_df
        )

    return start_stream(store, "registry", fetches_df, process_batch, interval)


def stream_registry_manifest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load registry documents as they arrive, and return the manifest of the new versions."""
    store = Store(spark, store_dir)
    fetches_df = read_table_stream(store, data_dir, "registry_fetches")
    snapshots_df = read_table(spark, data_dir, "registry_snapshots")
    start_fetch_stream(store, fetches_df, snapshots_df).awaitTermination()
    return store.read(MANIFEST).select("version", "abr", "fetch_id", "fil", "urls")
