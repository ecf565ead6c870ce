"""Status ledgers that track each download and module, so that a rerun can resume.

Every write operator returns a new ledger. Rows are inserted and updated, but never deleted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from time import monotonic

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from modulelake.functions.text import string_literal_list
from modulelake.operators.skew import skew_join, union_all

DOWNLOAD_KEY = ["version", "abr"]

# Adaptive batches target BATCH_SECONDS, or TARGET_BATCH_SECONDS (a multiplier) times the duration
# of the fastest batch if that is longer.
BATCH_SECONDS = 120
TARGET_BATCH_SECONDS = 4


def insert_missing(
    ledger: DataFrame, new_rows: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Insert the ``new_rows`` whose key is not in the ledger. Existing rows are unchanged."""
    inserts = new_rows.join(ledger.select(*key), list(key), "left_anti")
    return ledger.unionByName(inserts, allowMissingColumns=True)


def record(ledger: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Update the ledger rows that match on ``key`` with the non-key columns of ``updates``.

    Nulls overwrite existing values too, which lets a success clear a previous error.
    """
    update_cols = [name for name in updates.columns if name not in key]
    packed_updates = updates.selectExpr(
        *key, f"struct({', '.join(update_cols)}) AS _new"
    )
    return ledger.join(packed_updates, list(key), "left").selectExpr(
        *(
            (
                f"IF(_new IS NULL, {name}, _new.{name}) AS {name}"
                if name in update_cols
                else name
            )
            for name in ledger.columns
        )
    )


def batch_predicates(
    key: str, count: int, size: int, paced: bool = False
) -> Iterator[str]:
    """Yield predicates that hash ``count`` values of ``key`` into batches of about ``size``.

    At least one predicate is yielded, so a job with no work still commits its empty tables.

    Every batch scans the job's tables regardless of its size, so fixed-size batches make the total
    cost quadratic in the input. If ``paced``, only the first batch uses ``size``, and each later
    one is sized adaptively from the time the caller spent on the previous one. This keeps scans a
    small fraction of the work and bounds the processing time lost in a crash.
    """
    num_buckets = max(math.ceil(count / size), 1)
    start_bucket = 0
    batch_buckets = 1
    min_elapsed = math.inf
    while start_bucket < num_buckets:
        start_time = monotonic()
        yield f"pmod(xxhash64({key}), {num_buckets}) BETWEEN {start_bucket} AND {start_bucket + batch_buckets - 1}"
        start_bucket += batch_buckets
        if paced:
            elapsed = max(monotonic() - start_time, 0.001)
            min_elapsed = min(min_elapsed, elapsed)
            target_seconds = max(BATCH_SECONDS, TARGET_BATCH_SECONDS * min_elapsed)
            # Cap the estimated fixed overhead at half the elapsed time, so that a bad estimate
            # still keeps the next batch below twice the target.
            overhead = min(min_elapsed, elapsed / 2)
            batch_buckets = math.ceil(
                batch_buckets * (target_seconds - overhead) / (elapsed - overhead)
            )


def init_download_rows(entries: DataFrame) -> DataFrame:
    """Build the initial ledger rows for entries with no download attempts yet."""
    return entries.selectExpr(
        *DOWNLOAD_KEY, "false AS downloaded", "CAST(NULL AS STRING) AS errors"
    )


def init_module_rows(modules: DataFrame) -> DataFrame:
    """Build the initial ledger rows for classified modules that have not been opened yet."""
    return modules.selectExpr(
        "*",
        "false AS attached",
        "CAST(NULL AS STRING) AS attach_error",
        "false AS valid",
        "CAST(NULL AS STRING) AS validation_error",
    )


def pending_downloads(manifest: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the entries marked as not downloaded. Entries without a ledger row are excluded."""
    return manifest.join(ledger.filter("NOT downloaded"), DOWNLOAD_KEY, "left_semi")


def attached_modules(ledger: DataFrame, *mtypes: str) -> DataFrame:
    """Return (module, abr, mtype) for the attached modules of the given types."""
    return ledger.filter(
        f"attached AND mtype IN ({string_literal_list(mtypes)})"
    ).select("module", "abr", "mtype")


def with_attach_status(
    modules: DataFrame, open_results: DataFrame, source: str = "module"
) -> DataFrame:
    """Add ``attached`` and ``attach_error`` to modules, given (source, error) for their files."""
    error_expr = """
        CASE WHEN mtype IS NULL THEN 'unknown module type'
             WHEN has_file IS NULL THEN 'file not found'
             ELSE error END
    """
    files = open_results.selectExpr(source, "error", "true AS has_file")
    return skew_join(modules, files, [source], "left").selectExpr(
        *modules.columns,
        f"{error_expr} IS NULL AS attached",
        f"{error_expr} AS attach_error",
    )


def find_validation_changes(ledger: DataFrame, inspected: DataFrame) -> DataFrame:
    """Return the modules whose new validation status or error differs from the ledger."""
    previous_results = ledger.selectExpr(
        "module", "valid AS was_valid", "validation_error AS saved_error"
    )
    change_expr = "IF(valid = was_valid, 'reworded', IF(valid, 'admitted', 'rejected'))"
    return (
        inspected.join(previous_results, "module")
        .filter("valid <> was_valid OR NOT validation_error <=> saved_error")
        .selectExpr(
            "module",
            "mtype",
            f"{change_expr} AS change",
            "saved_error",
            "validation_error",
        )
    )


def select_validation_batch(ledger: DataFrame, size: int) -> DataFrame:
    """Return the first ``size`` attached translations by name, with their positions.

    The limit is applied first, so only those rows reach the single-partition window.
    """
    return (
        attached_modules(ledger, "bible")
        .orderBy("module")
        .limit(size)
        .selectExpr("module", "abr", "row_number() OVER (ORDER BY module) AS position")
    )


def stage_counts(ledger: DataFrame) -> DataFrame:
    """Count the modules eligible for each stage, per module type and in total."""
    conditions = {
        "modules": "true",
        "attached_modules": "attached",
        "to_attach": "NOT attached",
        "attach_failed": "NOT attached AND attach_error IS NOT NULL",
        "to_validate": "attached AND mtype = 'bible'",
        "to_consolidate": "valid AND mtype = 'bible'",
    }
    counts = [
        expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    ]
    # Aggregate the total separately, because a rollup omits it for an empty ledger.
    total = ledger.agg(expr("'(all)' AS mtype"), *counts)
    return union_all([ledger.groupBy("mtype").agg(*counts), total])
