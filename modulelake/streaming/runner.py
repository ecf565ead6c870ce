"""Exactly-once delivery of micro-batches to a store."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from modulelake.scratch import short_lived, write_parquet
from modulelake.sources.tables import read_table, table_path
from modulelake.store import Store, Transaction

# Cap the micro-batch size per core, and split even small inputs into several batches.
BYTES_PER_CORE = 256 << 20
MIN_BATCHES = 3

BatchHandler = Callable[[Transaction, DataFrame], None]


def start_stream(
    store: Store,
    name: str,
    stream_df: DataFrame,
    batch_handler: BatchHandler,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that processes all available data, or triggers every ``interval`` until stopped.

    Each batch ID is committed atomically with the batch's writes. If Spark replays a batch after a
    crash, its writes are skipped, so processing is idempotent.
    """
    batch_id_key = f"{name}.batch"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.mark(batch_id_key, -1):
            # A replayed batch must still run, or a stateful query would not checkpoint its state.
            batch_df.write.format("noop").mode("append").save()
            return
        with short_lived(store.spark), store.transaction() as txn:
            batch_handler(txn, batch_df)
            txn.mark(batch_id_key, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(commit_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )


def _land_new_rows(
    store: Store, name: str, df: DataFrame, unused: Sequence[str]
) -> str:
    """Copy a single-file table's new rows to the landing directory, as several files per task.

    The source file is assumed to be append-only. Returns a glob pattern for all landed rows.
    """
    spark = store.spark
    hadoop_path = store.spark._jvm.org.apache.hadoop.fs.Path
    landing_dir = hadoop_path(f"{store.root}/_landing/{name}")
    fs = landing_dir.getFileSystem(spark._jsc.hadoopConfiguration())
    pattern = f"{landing_dir}/from-*"
    has_landed_files = bool(fs.globStatus(hadoop_path(pattern)))
    offset = (
        spark.read.schema(df.schema).parquet(pattern).count() if has_landed_files else 0
    )
    new_df = df.filter(f"_metadata.row_index >= {offset}").drop(*unused)
    if (row_count := new_df.count()) or not has_landed_files:
        temp_path = hadoop_path(landing_dir, f"draft-{uuid.uuid4().hex}")
        rows_per_file = math.ceil(
            row_count / MIN_BATCHES / max(df.rdd.getNumPartitions(), 1)
        )
        write_parquet(new_df, str(temp_path), maxRecordsPerFile=rows_per_file)
        if not fs.rename(temp_path, hadoop_path(landing_dir, f"from-{offset}")):
            raise OSError(f"could not rename {temp_path}")
    return pattern


def read_table_stream(
    store: Store,
    data_dir: str,
    name: str,
    unused: Sequence[str] = (),
    batch_bytes: int | None = None,
) -> DataFrame:
    """Read an input table as a stream of size-limited micro-batches, dropping ``unused`` columns.

    A directory is streamed in place, so a later run picks up newly added files. A micro-batch reads
    whole files, so a single-file table is first split into the store's landing directory.
    """
    spark, source_path = store.spark, table_path(data_dir, name)
    df = read_table(spark, data_dir, name)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    if (
        hadoop_path(source_path)
        .getFileSystem(spark._jsc.hadoopConfiguration())
        .isFile(hadoop_path(source_path))
    ):
        source_path = _land_new_rows(store, name, df, unused)
    fs = hadoop_path(source_path).getFileSystem(spark._jsc.hadoopConfiguration())
    paths = (status.getPath() for status in fs.globStatus(hadoop_path(source_path)))
    split_bytes = sum(fs.getContentSummary(path).getLength() for path in paths) // (
        MIN_BATCHES - 1
    )
    max_bytes = batch_bytes or BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return (
        spark.readStream.schema(df.drop(*unused).schema)
        .option(
            "maxBytesPerTrigger",
            min(split_bytes - 1, max_bytes) if split_bytes > 1 else max_bytes,
        )
        # Process every new file, regardless of its modification time.
        .option("maxFileAge", "36500d")
        .parquet(source_path)
    )
