"""Publish consolidated tables to a store, rejecting writes that would violate a unique key."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_except, coalesce, collect_list, expr

from modulelake.functions.text import case_when, string_array_literal
from modulelake.layouts import Layout
from modulelake.operators.consolidation import (
    TAG_COLUMNS,
    consolidate,
    consolidate_stacked,
)
from modulelake.operators.keys import key_conflicts, repeated_keys
from modulelake.operators.skew import skew_join
from modulelake.scratch import materialize
from modulelake.staging import Staging
from modulelake.store import Store, Transaction

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishResult:
    """A table's publish outcome: 'published', 'refused', or 'skipped' after an earlier refusal."""

    status: str
    repeated_keys: int


def sort_by_key(df: DataFrame, layout: Layout, *scope_columns: str) -> DataFrame:
    """Sort each partition by key so that lookups can skip data using Parquet statistics.

    A module's rows are already co-located, so the text does not need another shuffle.
    """
    return df.sortWithinPartitions(*scope_columns, "abr", *layout.key)


def _audit_duplicate_keys(
    txn: Transaction, table_name: str, conflicts_df: DataFrame
) -> dict[tuple[str, str], int]:
    """Count duplicate keys per layout and write them to ``table_name``, or drop it if none exist."""
    layout_counts = conflicts_df.groupBy("mtype", "table_name").count().collect()
    if layout_counts:
        txn.replace(table_name, conflicts_df)
    else:
        txn.drop(table_name)
    return {(mtype, table): count for mtype, table, count in layout_counts}


def _withhold_if_unpublished(
    txn: Transaction, layout: Layout, result: PublishResult
) -> None:
    txn.mark(f"{layout.name}.status", result.status)
    if result.status != "published":
        txn.withhold(layout.name)
        log.warning(
            "%s is %s; %d keys repeat", layout.name, result.status, result.repeated_keys
        )


def _append_tables(
    txn: Transaction,
    staging: Staging,
    accepted_df: DataFrame,
    namespace: str = "",
    *scope_columns: str,
) -> None:
    """Write all staged layouts, scanning each row table once for all layouts stacked in it.

    Table names are prefixed with ``namespace``, or with the module type if it is empty.
    """
    tag_columns = [*scope_columns, *TAG_COLUMNS]
    for table in staging.row_tables:
        prefix = namespace or table.mtype
        column_types = {
            (field.name, field.type)
            for layout in table.layouts
            for field in layout.fields
        }
        if len(table.layouts) == 1 or len(column_types) > len(dict(column_types)):
            for layout in table.layouts:
                consolidated_df = consolidate(staging, accepted_df, layout, tag_columns)
                txn.replace(
                    f"{prefix}.{layout.table}",
                    sort_by_key(consolidated_df, layout, *scope_columns),
                )
            continue
        # Order the sort columns by the highest position each one has in any layout's key.
        key_positions = sorted(
            pair for layout in table.layouts for pair in enumerate(layout.key)
        )
        max_positions = {name: position for position, name in key_positions}
        consolidated_df = consolidate_stacked(
            table, staging.source, accepted_df, tag_columns
        )
        txn.append_stacked(
            prefix,
            consolidated_df.sortWithinPartitions(
                "table_name",
                *scope_columns,
                "abr",
                *sorted(max_positions, key=max_positions.get),
            ),
            {layout.table: [*tag_columns, *layout.columns] for layout in table.layouts},
        )


def publish_tables(
    txn: Transaction,
    staging: Staging,
    accepted_df: DataFrame,
    namespace: str,
    fail_fast: bool = False,
) -> dict[Layout, PublishResult]:
    """Consolidate each layout from the accepted modules and publish it if its key is unique.

    Keys are validated first. A table with duplicate keys is not written and keeps its previous
    contents. With ``fail_fast``, all subsequent tables are skipped too. Each status is saved as the
    store marker ``<table>.status``, and the duplicate keys in ``<namespace>.key_conflicts``.
    """
    duplicate_counts = {}
    if any(layout.key for layout in staging.layouts):
        duplicate_counts = _audit_duplicate_keys(
            txn, f"{namespace}.key_conflicts", key_conflicts(staging, accepted_df)
        )
    results, skip_remaining = {}, False
    for layout in staging.layouts:
        duplicate_count = duplicate_counts.get((layout.mtype, layout.table), 0)
        status = (
            "skipped"
            if skip_remaining
            else "refused" if duplicate_count else "published"
        )
        skip_remaining = fail_fast and status != "published"
        results[layout] = PublishResult(status, duplicate_count)
        _withhold_if_unpublished(txn, layout, results[layout])
    published_layouts = [
        layout for layout, result in results.items() if result.status == "published"
    ]
    for layout in published_layouts:
        txn.drop(layout.name)
    _append_tables(txn, staging.only(published_layouts), accepted_df)
    return results


def upsert_modules(
    store: Store,
    layout: Layout,
    current_df: DataFrame,
    updates_df: DataFrame,
    delivered_df: DataFrame,
) -> DataFrame:
    """Replace the rows of the delivered modules with ``updates_df`` and return the merged table.

    Other modules are not rewritten, and only abbreviations that receive rows are checked for
    duplicate keys. If any are found, the stored table is left unchanged. ``current_df`` is the table
    before the upsert. If it was never published, the merged table is checked and published in full.
    """
    table_name = layout.name
    unchanged_df = skew_join(current_df, delivered_df, ["module"], "left_anti")
    if table_name not in store:
        unchanged_df, updates_df = unchanged_df.filter(
            "false"
        ), unchanged_df.unionByName(updates_df)
    with store.transaction() as txn:
        txn.merge(table_name, sort_by_key(updates_df, layout), delivered_df)
        updates_df = txn.written(table_name)
        same_abr_df = skew_join(
            unchanged_df, updates_df.select("abr").distinct(), ["abr"], "left_semi"
        )
        duplicate_counts = {}
        if layout.key:
            conflicts_df = repeated_keys(
                same_abr_df.unionByName(updates_df), ["abr", *layout.key]
            ).selectExpr(
                f"'{layout.mtype}' AS mtype", f"'{layout.table}' AS table_name", "*"
            )
            duplicate_counts = _audit_duplicate_keys(
                txn, f"{table_name}.key_conflicts", conflicts_df
            )
        status = "refused" if duplicate_counts else "published"
        _withhold_if_unpublished(
            txn, layout, PublishResult(status, sum(duplicate_counts.values()))
        )
    return (
        unchanged_df.unionByName(updates_df)
        if duplicate_counts
        else store.read(table_name)
    )


def _exclude_modules_with_duplicates(
    accepted_df: DataFrame, layout: Layout
) -> DataFrame:
    """Treat modules with duplicate keys in the layout's table as if they lacked that table."""
    has_duplicates = f"array_contains(findings.table_name, '{layout.table}')"
    keep_predicate = f"it -> NOT ({has_duplicates} AND substring_index(it, '.', 1) = '{layout.table}')"
    filtered_columns = {
        name: expr(f"filter({name}, {keep_predicate})")
        for name in ("tables", "columns")
    }
    return accepted_df.withColumns(filtered_columns)


def _build_version_row(df: DataFrame, version: int) -> DataFrame:
    return df.sparkSession.sql(f"SELECT {version:d}L AS version")


def write_version(
    txn: Transaction, table_name: str, df: DataFrame, version: int | None
) -> None:
    """Overwrite only the rows of ``version``, or the whole table if ``version`` is None."""
    if version is None:
        txn.replace(table_name, df)
    else:
        txn.merge(table_name, df, _build_version_row(df, version))


def publish_versions(
    store: Store,
    staging: Staging,
    accepted_df: DataFrame,
    namespace: str,
    fail_fast_layouts: Sequence[Layout] = (),
    version: int | None = None,
) -> None:
    """Publish the staged layouts as ``<namespace>.<table>``, for one ``version`` or for all.

    A table is withheld for a version if it has duplicate keys, or if a table before it in
    ``fail_fast_layouts`` does. It then keeps its previous rows and is listed in
    ``<namespace>.withheld``, with the duplicate keys in ``<namespace>.key_conflicts``. Versions never
    block each other. Tables that are not in ``fail_fast_layouts`` and have no strict key exclude
    modules that contain duplicate keys of their own.
    """
    blocked_by_table = {}
    for layout in staging.layouts:
        blocked = (
            fail_fast_layouts[fail_fast_layouts.index(layout) :]
            if layout in fail_fast_layouts
            else [layout]
        )
        blocked_by_table[layout.table] = string_array_literal(
            blocked_layout.table for blocked_layout in blocked
        )
        if layout not in fail_fast_layouts and not layout.strict_key:
            accepted_df = _exclude_modules_with_duplicates(accepted_df, layout)
    with store.transaction() as txn:
        conflicts_df = key_conflicts(staging, accepted_df, ["version"])
        write_version(txn, f"{namespace}.key_conflicts", conflicts_df, version)
        withheld_df = txn.written(f"{namespace}.key_conflicts").selectExpr(
            "version",
            f"explode({case_when('table_name', blocked_by_table)}) AS table_name",
        )
        write_version(txn, f"{namespace}.withheld", withheld_df.distinct(), version)
        withheld_tables = {
            row.table_name
            for row in withheld_df.select("table_name").distinct().collect()
        }
        withheld_df = (
            txn.written(f"{namespace}.withheld") if withheld_tables else withheld_df
        )
        for layout in (
            staged
            for staged in staging.layouts
            if f"{namespace}.{staged.table}" in store
        ):
            table_name = f"{namespace}.{layout.table}"
            if version is None and layout.table not in withheld_tables:
                txn.drop(table_name)
                continue
            target_df = (
                store.read(table_name)
                if version is None
                else _build_version_row(accepted_df, version)
            )
            blocked = withheld_df.filter(f"table_name = '{layout.table}'")
            replaced_versions_df = (
                target_df.select("version")
                .distinct()
                .join(blocked, "version", "left_anti")
            )
            txn.delete(table_name, replaced_versions_df)
        if withheld_tables:
            withheld_by_version_df = withheld_df.groupBy("version").agg(
                collect_list("table_name").alias("withheld")
            )
            accepted_df = skew_join(
                accepted_df, withheld_by_version_df, ["version"], "left"
            ).withColumn(
                "tables", coalesce(array_except("tables", "withheld"), "tables")
            )
            accepted_df = materialize(accepted_df, "accepted")
        _append_tables(txn, staging, accepted_df, namespace, "version")
