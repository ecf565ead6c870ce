"""Attach, validate and consolidate module files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from modulelake.layouts import BIBLE_LAYOUTS, VERSES
from modulelake.operators import catalog
from modulelake.operators.publishing import sort_by_key
from modulelake.plans.corpora import load_from_files
from modulelake.sources.files import locate
from modulelake.store import Store, Transaction
from modulelake.streaming.runner import start_stream, read_table_stream

LEDGER = "stream.modules"
STREAMED_VERSES = "stream.verses"


def start_module_stream(
    store: Store, files_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain the module ledger and the verses of the valid translations.

    ``files_df`` is a stream of (path, modified_at, location), so deduplication does not shuffle
    file content. If a module is redelivered, the most recently modified file is used, regardless of
    arrival order.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        latest_df = (
            catalog.list_modules(batch_df)
            .groupBy("module", "abr", "mtype")
            .agg(expr("max(struct(modified_at, location)) AS file"))
            .select("module", "abr", "mtype", "file.*")
        )
        if LEDGER in store:
            existing_df = store.read(LEDGER).selectExpr(
                "module", "modified_at AS held_at"
            )
            latest_df = latest_df.join(existing_df, "module", "left")
            latest_df = latest_df.filter(
                "held_at IS NULL OR modified_at > held_at"
            ).drop("held_at")
        loaded = load_from_files(latest_df, BIBLE_LAYOUTS)
        keys_df = loaded.modules.select("module")
        txn.merge(LEDGER, loaded.modules.drop("tables", "columns"), keys_df)
        txn.merge(STREAMED_VERSES, sort_by_key(loaded.table(VERSES), VERSES), keys_df)

    return start_stream(store, "modules", files_df, process_batch, interval)


def module_verdicts(store: Store) -> DataFrame:
    """Return the current ledger, with each translation's invalid tables and verse count."""
    verse_counts_df = (
        store.read(STREAMED_VERSES).groupBy("module").agg(expr("count(*) AS verses"))
    )
    return (
        store.read(LEDGER)
        .join(verse_counts_df, "module", "left")
        .selectExpr(
            "module",
            "abr",
            "mtype",
            "attached",
            "valid",
            "IF(attached AND mtype = 'bible', faulty_tables, NULL) AS faulty_tables",
            "coalesce(verses, 0) AS verses",
        )
    )


def stream_module_verdicts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Attach, validate and consolidate module files as they arrive, and return their status."""
    store = Store(spark, store_dir)
    files_df = locate(read_table_stream(store, data_dir, "module_files"))
    start_module_stream(store, files_df).awaitTermination()
    return module_verdicts(store)
