"""Unpack archives as they arrive, deduplicating the stored files by content."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from modulelake.scratch import materialize
from modulelake.sources import archives
from modulelake.store import Store, Transaction
from modulelake.streaming.runner import start_stream, read_table_stream

MEMBERS = "stream.archive_members"
BROKEN = "stream.broken_archives"


def start_archive_stream(
    store: Store, responses_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Index the members of each downloaded archive, and save their content in ``store.area``."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        downloaded_df = batch_df.filter("status = 200").select("url", "content")
        unpacked_df = materialize(
            archives.unpack(downloaded_df, store.area), "members", store.spark
        )
        txn.append(
            BROKEN, unpacked_df.filter("error IS NOT NULL").select("url", "error")
        )
        txn.append(MEMBERS, unpacked_df.filter("error IS NULL").drop("error"))

    return start_stream(store, "archives", responses_df, process_batch, interval)


def summarize_distinct_files(store: Store) -> DataFrame:
    """Return one row per distinct file, with its number of copies and of source archives."""
    return (
        store.read(MEMBERS)
        .groupBy("sha256", "size")
        .agg(
            expr("count(*) AS copies"),
            expr("count(DISTINCT url) AS archives"),
            expr("min(url) AS first_url"),
        )
    )


def stream_archive_unpack(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Unpack archives as they arrive, deduplicating files across mirrors."""
    store = Store(spark, store_dir)
    start_archive_stream(
        store, read_table_stream(store, data_dir, "mirror_files")
    ).awaitTermination()
    return summarize_distinct_files(store)
