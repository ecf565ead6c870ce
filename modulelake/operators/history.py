"""Registry change history across versions, and reconciliation with the module ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from modulelake.functions.names import abbreviation
from modulelake.operators.skew import (
    find_consecutive_runs,
    add_global_row_number,
    skew_join,
)
from modulelake.scratch import materialize

# An archive must be fetched again when one of these fields of its entry changes.
EDITION_FIELDS = ("fil", "upd", "siz")


def _index_versions(versions: DataFrame) -> tuple[DataFrame, int]:
    """Number the versions consecutively. Return the (version, step) rows and their count."""
    timeline, num_versions = add_global_row_number(
        versions.select("version"), ["version"], "step"
    )
    return materialize(timeline, "timeline"), num_versions


def diff_versions(entries: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the entries each version added, removed or changed relative to the previous one."""
    timeline, _ = _index_versions(versions)
    edition_expr = f"struct({', '.join(EDITION_FIELDS)})"
    indexed_entries = skew_join(entries, timeline, ["version"])
    stacked = indexed_entries.selectExpr(
        "abr",
        f"stack(2, step, {edition_expr}, NULL, step + 1, NULL, {edition_expr}) AS (step, new, old)",
    )
    changes = (
        stacked.groupBy("step", "abr")
        .agg(expr("max(new) AS new"), expr("max(old) AS old"))
        .filter("NOT new <=> old")
    )
    previous_versions = timeline.selectExpr(
        "step + 1 AS step", "version AS previous_version"
    )
    return skew_join(
        changes, timeline.join(previous_versions, "step"), ["step"]
    ).selectExpr(
        "version",
        "abr",
        "previous_version",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END "
        "AS change",
        "old.upd AS old_upd",
        "new.upd AS new_upd",
    )


def entry_history(entries: DataFrame, versions: DataFrame) -> DataFrame:
    """Return one row per entry and maximal run of consecutive versions with the same edition."""
    timeline, num_versions = _index_versions(versions)
    indexed_entries = skew_join(entries, timeline, ["version"])
    runs = find_consecutive_runs(indexed_entries, ["abr", *EDITION_FIELDS], "step")
    runs = skew_join(runs, timeline.toDF("first_version", "run_start"), ["run_start"])
    runs = skew_join(runs, timeline.toDF("last_version", "run_end"), ["run_end"])
    return runs.selectExpr(
        "abr",
        "first_version",
        "last_version",
        "run_end - run_start + 1 AS versions",
        *EDITION_FIELDS,
        f"run_end = {num_versions} AS is_current",
    )


def reconcile_modules(entries: DataFrame, ledger: DataFrame) -> DataFrame:
    """Match registry entries to ledger modules on file name stem, and count both sides."""
    entry_counts = (
        entries.filter("fil IS NOT NULL")
        .selectExpr(f"{abbreviation('fil')} AS stem", "abr", "version")
        .groupBy("stem")
        .agg(
            expr("count(DISTINCT abr) AS entries"), expr("max(version) AS last_version")
        )
    )
    module_counts = ledger.groupBy(expr("abr AS stem")).agg(
        expr("count(*) AS modules"), expr("count_if(attached) AS attached_modules")
    )
    return entry_counts.join(module_counts, "stem", "full").selectExpr(
        "stem",
        "coalesce(entries, 0) AS entries",
        "last_version",
        "coalesce(modules, 0) AS modules",
        "coalesce(attached_modules, 0) AS attached_modules",
        "CASE WHEN modules IS NULL THEN 'no_module' WHEN entries IS NULL THEN 'no_entry' "
        "ELSE 'matched' END AS state",
    )
