"""Incrementally check each module for cast failures and duplicate keys as its rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from modulelake.layouts import VERSES, Layout
from modulelake.operators.keys import lane_base, lane_counters
from modulelake.operators.skew import union_all
from modulelake.operators.validation import cast_keys
from modulelake.scratch import materialize
from modulelake.store import Store, Transaction
from modulelake.streaming.runner import start_stream, read_table_stream


def verdict_table_name(layout: Layout) -> str:
    """Return the name of the table where ``start_validation_stream`` writes its results."""
    return f"stream.{layout.name}.verdicts"


def _running_counts(df: DataFrame, layout: Layout) -> DataFrame:
    """Compute running totals per module and per duplicate key.

    Spark's state store counts every key, partitioned by module and key. There is no watermark,
    because a duplicate must be detected however late it arrives.
    """
    *key_prefix, last_key = layout.key
    if layout.key_fields[-1].type == "int":
        base_expr = lane_base(last_key)
        counters_expr = lane_counters(last_key)
        key_expr = "base + lane"
    else:
        base_expr = last_key
        counters_expr = f"array(count({last_key}))"
        key_expr = "base"
    group_cols = ["module", *key_prefix, "base"]
    key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in group_cols)
    return (
        cast_keys(df, layout, "module")
        .selectExpr("*", f"{base_expr} AS base")
        .groupingSets([group_cols, ["module"]], *group_cols)
        .agg(
            expr("grouping_id() > 0 AS is_total"),
            expr("count(*) AS row_count"),
            expr("count_if(unreadable) AS unreadable_rows"),
            expr(f"{counters_expr} AS counters"),
        )
        .selectExpr("* EXCEPT (counters)", "posexplode(counters) AS (lane, copies)")
        .filter(f"IF(is_total, lane = 0, copies > 1 AND {key_not_null})")
        .selectExpr("* EXCEPT (base, lane, copies)", f"{key_expr} AS {last_key}")
    )


def start_validation_stream(
    store: Store, rows_df: DataFrame, layout: Layout, interval: str | None = None
) -> StreamingQuery:
    """Maintain one validation result per module for a stream of raw rows of a keyed layout."""
    results_table = verdict_table_name(layout)
    duplicates_table = f"stream.{layout.name}.repeated_keys"
    key_cols = ["module", *layout.key]

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        counts_df = materialize(batch_df, "counts", store.spark)
        totals_df = counts_df.filter("is_total").select(
            "module", "row_count", "unreadable_rows"
        )
        duplicates_df = counts_df.filter("NOT is_total").select(*key_cols)
        previous_dfs = []
        if results_table in store:
            duplicates_df = duplicates_df.join(
                store.read(duplicates_table), key_cols, "left_anti"
            )
            existing_df = store.read(results_table).join(
                totals_df, "module", "left_semi"
            )
            previous_dfs = [existing_df.select("module", "repeated_keys")]
        txn.append(duplicates_table, duplicates_df)
        updated_df = (
            union_all(
                [
                    totals_df,
                    duplicates_df.selectExpr("module", "1L AS repeated_keys"),
                    *previous_dfs,
                ]
            )
            .groupBy("module")
            .agg(
                expr("max(row_count) AS row_count"),
                expr("max(unreadable_rows) AS unreadable_rows"),
                expr("coalesce(sum(repeated_keys), 0) AS repeated_keys"),
            )
            .selectExpr("*", "unreadable_rows = 0 AND repeated_keys = 0 AS sound")
        )
        txn.merge(results_table, updated_df, totals_df.select("module"))

    return start_stream(
        store,
        layout.name,
        _running_counts(rows_df, layout),
        process_batch,
        interval,
        "update",
    )


def stream_verse_checks(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Check each module's verse rows for invalid integers and duplicate keys as they arrive."""
    store = Store(spark, store_dir)
    rows_df = read_table_stream(store, data_dir, "verse_rows", unused=["text"])
    start_validation_stream(store, rows_df, VERSES).awaitTermination()
    return store.read(verdict_table_name(VERSES))
