"""Validate the tables, columns, casts and keys of all modules at once.

Rows are aggregated into error counts before the join with the catalog or the ledger. Validation
therefore reads only key and numeric columns, shuffles each key at most once, and needs no
row-level joins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modulelake.functions.casts import is_uncastable, cast_value
from modulelake.functions.text import string_array_literal
from modulelake.layouts import Layout
from modulelake.operators.catalog import CatalogMasks
from modulelake.operators.keys import KeySlotMapping, lane_base, lane_counters
from modulelake.operators.skew import skew_join, union_all
from modulelake.staging import RowTable, Staging

# One section of ``validation_error``: a header and a message for each invalid table.
_ERROR_SECTION_EXPR = r"""concat(
    '\n----- ', it.table_name, ' ------\n',
    IF(it.kind = 'duplicate_key', 'Not unique ' || it.table_name, it.kind), ': ', it.detail)"""


@dataclass(frozen=True)
class _Check:
    """A validation rule, as SQL over one module's catalog masks and aggregate ``measures``."""

    kind: str
    condition: str
    detail: str
    occurrences: str = "1L"
    measures: tuple[str, ...] = ()


def _build_checks(
    layout: Layout, masks: CatalogMasks, slots: KeySlotMapping
) -> Iterator[_Check]:
    """Yield all checks for one table. ``validation_error`` reports only the first that fails."""
    has_table = masks.has_table(layout.table)
    has_column = partial(masks.has_column, layout.table)
    table_literal = f"'{layout.table}'"
    table_filter = f"mtype = '{layout.mtype}' AND table_name = {table_literal}"
    if layout.required:
        yield _Check("missing_table", f"NOT {has_table}", table_literal)
    for field in layout.fields:
        if field.required:
            is_missing = f"{has_table} AND NOT {has_column(field.name)}"
            yield _Check("missing_column", is_missing, f"'{field.name}'")
    # Skip row-level checks on partially read tables, since their results are unreliable.
    fully_read = (
        f"NOT {masks.is_unread(layout.table)}" if masks.tracks_reads else "true"
    )
    if masks.tracks_reads:
        yield _Check("read_error", masks.is_unread(layout.table), table_literal)
    for field in layout.fields:
        if not field.is_text:
            bad_cast_count = f"`{layout.name} unreadable {field.name}`"
            measure = f"sum(IF({table_filter}, {slots.unreadable_flag(layout, field)}, 0)) AS {bad_cast_count}"
            condition = (
                f"{bad_cast_count} > 0 AND {fully_read} AND {has_column(field.name)}"
            )
            yield _Check(
                "bad_cast", condition, f"'{field.name}'", bad_cast_count, (measure,)
            )
    if layout.key:
        duplicate_count = f"`{layout.name} repeats`"
        min_key = f"`{layout.name} smallest`"
        measures = (
            f"count(IF(repeated AND {table_filter}, 1, NULL)) AS {duplicate_count}",
            f"min(IF(repeated AND {table_filter}, key, NULL)).text AS {min_key}",
        )
        condition = " AND ".join(
            [f"{duplicate_count} > 0", fully_read, *map(has_column, layout.key)]
        )
        yield _Check("duplicate_key", condition, min_key, duplicate_count, measures)


def _count_keys(table: RowTable, source: str, slots: KeySlotMapping) -> DataFrame:
    """Count rows (``copies``) and cast failures per key. Valid keys may be omitted."""
    projected_df = slots.project(table, source)
    group_cols = [source, "mtype", "table_name", *slots.key]
    bad_cast_aggs = [
        F.expr(f"count(IF({name}, 1, NULL)) AS {name}") for name in slots.unreadable
    ]
    key_fields = table.layouts[0].key_fields
    if len(table.layouts) > 1 or not key_fields or key_fields[-1].type != "int":
        return projected_df.groupBy(*group_cols).agg(
            F.expr("count(*) AS copies"), *bad_cast_aggs
        )
    last_key_col = f"key_{len(key_fields) - 1}_int"
    group_cols.remove(last_key_col)
    return (
        projected_df.groupBy(*group_cols, F.expr(f"{lane_base(last_key_col)} AS base"))
        .agg(F.expr(f"{lane_counters(last_key_col)} AS counters"), *bad_cast_aggs)
        .filter(f"array_max(counters) > 1 OR {' + '.join(slots.unreadable)} > 0")
        .selectExpr("*", "posexplode_outer(counters) AS (lane, copies)")
        .selectExpr(
            *group_cols,
            f"base + lane AS {last_key_col}",
            "copies",
            *(f"IF(lane = 0, {name}, 0) AS {name}" for name in slots.unreadable),
        )
    )


def _find_invalid_keys(staging: Staging, slots: KeySlotMapping) -> DataFrame:
    """Return the keys that are duplicated (``repeated``) or have rows with cast failures."""
    key_counts_df = union_all(
        _count_keys(table, staging.source, slots) for table in staging.row_tables
    )
    return key_counts_df.filter(
        f"copies > 1 OR {' + '.join(slots.unreadable)} > 0"
    ).selectExpr(
        staging.source,
        "mtype",
        "table_name",
        *slots.unreadable,
        f"{slots.repeated} AS repeated",
        f"struct({', '.join(slots.key)}, {slots.text} AS text) AS key",
    )


def validate_modules(
    staging: Staging, modules_df: DataFrame, all_keys: bool = False
) -> DataFrame:
    """Validate each module against the layouts for its type.

    ``modules_df`` has one row per source, with its ``mtype``. Adds the layout ``tables`` and
    ``columns`` present in each module, all its ``findings``, and the validation result:
    ``faulty_tables``, ``valid`` and ``validation_error``. A duplicate key in a table without a
    strict key is reported as a finding, but invalidates the module only if ``all_keys`` is set.
    """
    source = staging.source
    masks = CatalogMasks(staging)
    slots = KeySlotMapping(staging.layouts)
    measures = ["count(*) AS faulty_keys"]
    check_exprs = []
    for layout in staging.layouts:
        for check in _build_checks(layout, masks, slots):
            measures.extend(check.measures)
            check_exprs.append(
                f"IF(mtype = '{layout.mtype}' AND {check.condition}, "
                f"struct('{layout.table}' AS table_name, '{check.kind}' AS kind, "
                f"{check.detail} AS detail, {check.occurrences} AS occurrences), NULL)"
            )
    findings_expr = f"array_compact(array({', '.join(check_exprs)}))"
    non_strict_tables = string_array_literal(
        layout.name for layout in staging.layouts if not (all_keys or layout.strict_key)
    )
    errors_expr = f"""filter(findings, (it, i) ->
        NOT get(findings, i - 1).table_name <=> it.table_name
        AND NOT (it.kind = 'duplicate_key'
            AND array_contains({non_strict_tables}, concat(mtype, '.', it.table_name))))"""
    message_expr = f"array_join(transform(faults, it -> {_ERROR_SECTION_EXPR}), '')"

    measures_df = (
        _find_invalid_keys(staging, slots).groupBy(source).agg(*map(F.expr, measures))
    )
    # Both aggregates are already partitioned by module, so a sort-merge join won't reshuffle them.
    return (
        modules_df.join(masks.per_module.hint("merge"), source, "left")
        .join(measures_df.hint("merge"), source, "left")
        .selectExpr(
            *modules_df.columns, *masks.as_arrays(), f"{findings_expr} AS findings"
        )
        .selectExpr("*", f"{errors_expr} AS faults")
        .selectExpr(
            "* EXCEPT (faults)",
            "faults.table_name AS faulty_tables",
            "size(faults) = 0 AS valid",
            f"IF(size(faults) > 0, {message_expr}, NULL) AS validation_error",
        )
    )


def explode_findings(validated_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per finding in the validated modules."""
    return validated_df.selectExpr("module", "mtype", *extra_cols, "inline(findings)")


def cast_keys(df: DataFrame, layout: Layout, source: str) -> DataFrame:
    """Select each row's source, its typed key columns and a flag for any cast failure."""
    column_types = {field.name: field.dataType for field in df.schema}
    typed_fields = [field for field in layout.fields if not field.is_text]
    bad_cast_exprs = [
        is_uncastable(field.name, field.type, column_types[field.name])
        for field in typed_fields
    ]
    key_exprs = [
        cast_value(field.name, field.type, column_types[field.name])
        for field in layout.key_fields
    ]
    return df.selectExpr(
        source,
        *(f"{expr} AS {name}" for expr, name in zip(key_exprs, layout.key)),
        f"{' OR '.join(bad_cast_exprs) or 'false'} AS unreadable",
    )


def validate_table(df: DataFrame, layout: Layout, source: str) -> DataFrame:
    """Validate a single table against a layout, returning one result per ``source`` value.

    Columns may be strings or already typed. ``bad_casts`` counts the rows with a cast failure,
    and the ``first_key`` struct is the smallest duplicate key.
    """
    missing_fields = [field for field in layout.fields if field.name not in df.columns]
    if missing_required := [field.name for field in missing_fields if field.required]:
        raise ValueError(
            f"{layout.name} lacks required columns: {', '.join(missing_required)}"
        )
    df = df.selectExpr(
        "*", *(f"STRING(NULL) AS {field.name}" for field in missing_fields)
    )
    not_null_exprs = [f"{name} IS NOT NULL" for name in layout.key] or ["false"]
    is_duplicate = f"copies > 1 AND {' AND '.join(not_null_exprs)}"
    return (
        cast_keys(df.filter(f"{source} IS NOT NULL"), layout, source)
        .groupBy(source, *layout.key)
        .agg(F.expr("count(*) AS copies"), F.expr("count_if(unreadable) AS unreadable"))
        .groupBy(source)
        .agg(
            F.expr("sum(copies) AS row_count"),
            F.expr("sum(unreadable) AS bad_casts"),
            F.expr(f"count_if({is_duplicate}) AS repeated_keys"),
            F.expr(
                f"min(struct({', '.join(layout.key)})) FILTER (WHERE {is_duplicate}) AS first_key"
            ),
        )
        .selectExpr("*", "bad_casts = 0 AND repeated_keys = 0 AS valid")
    )


def summarize_faults(validated_df: DataFrame) -> DataFrame:
    """Count findings and modules by type, table and kind, with subtotals labelled '(all)'.

    ``only_here`` counts the modules whose findings would all be resolved by fixing this group.
    """
    rollup_cols = ["mtype", "table_name", "kind"]
    findings_df = explode_findings(validated_df, "size(findings) AS total")
    per_module_df = findings_df.groupingSets(
        [
            ["module", "total", *rollup_cols[:depth]]
            for depth in range(len(rollup_cols) + 1)
        ],
        "module",
        "total",
        *rollup_cols,
    ).agg(F.expr("count(*) AS findings"))
    zero_total_df = validated_df.sparkSession.sql("SELECT 0L AS findings")
    return (
        union_all([per_module_df, zero_total_df])
        .groupBy(
            *(F.expr(f"coalesce({name}, '(all)') AS {name}") for name in rollup_cols)
        )
        .agg(
            F.expr("sum(findings) AS findings"),
            F.expr("count(module) AS modules"),
            F.expr("count_if(findings = total) AS only_here"),
        )
    )


def audit_denylist(denylist_df: DataFrame, validated_df: DataFrame) -> DataFrame:
    """Reconcile a manually maintained denylist with the findings for all attached modules.

    For an entry that names no attached module, ``near_match`` suggests an attached name that
    differs only in case or surrounding spaces.
    """
    entry_counts_df = denylist_df.groupBy("module").agg(F.expr("count(*) AS listings"))
    attached_df = validated_df.selectExpr("module", "size(findings) > 0 AS faulty")
    verdict_expr = """
        CASE WHEN listings IS NULL THEN 'missing' WHEN faulty THEN 'needed'
             WHEN NOT faulty THEN 'needless' ELSE 'unknown' END
    """
    normalized_name = "lower(trim(module)) AS folded"
    audit_df = (
        entry_counts_df.join(attached_df, "module", "full")
        .filter("listings IS NOT NULL OR faulty")
        .selectExpr(
            "module",
            "coalesce(listings, 0) AS listings",
            f"{verdict_expr} AS verdict",
            normalized_name,
        )
    )
    name_lookup_df = attached_df.groupBy(F.expr(normalized_name)).agg(
        F.expr("min(module) AS spelling")
    )
    return skew_join(audit_df, name_lookup_df, ["folded"], "left").selectExpr(
        "module",
        "listings",
        "verdict",
        "IF(verdict = 'unknown', spelling, NULL) AS near_match",
    )
