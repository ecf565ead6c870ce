"""Duplicate key detection, within a module and across the modules of a consolidated table.

Keys are compared after casting, and a key containing a null is never a duplicate. Rows are always
grouped by the key itself, so a large module is spread across all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from modulelake.functions.casts import cast_value
from modulelake.functions.text import LAYOUT_NAME_EXPR, case_when, string_array_literal
from modulelake.layouts import Field, Layout
from modulelake.operators.skew import add_group_row_number, skew_join, union_all
from modulelake.scratch import materialize
from modulelake.staging import RowTable, Staging

NUM_LANES = 16


class DuplicateKeyError(ValueError):
    """Raised when a table violates a unique key constraint."""


def repeated_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the duplicated values of ``key``, with their row counts as ``copies``."""
    non_null_df = df.filter(" AND ".join(f"{name} IS NOT NULL" for name in key))
    return (
        non_null_df.groupBy(*key).agg(expr("count(*) AS copies")).filter("copies > 1")
    )


def require_unique(df: DataFrame, key: Sequence[str]) -> None:
    """Raise ``DuplicateKeyError`` if ``key`` has duplicate values."""
    if duplicate := repeated_keys(df, key).first():
        raise DuplicateKeyError(f"repeated key: {duplicate.asDict()}")


def lane_base(value_expr: str) -> str:
    """Return SQL that rounds an integer down to the start of its ``lane_counters`` bucket."""
    return f"({value_expr} & {-NUM_LANES})"


def lane_counters(value_expr: str) -> str:
    """Return a SQL aggregate that counts each integer in a bucket, indexed by offset from its base.

    When a key ends in an integer, as a verse key does, this packs adjacent keys into one row. The
    counts are exact, and a shuffle or state store holds about a tenth as many rows.
    """
    counters = (
        f"count(IF(({value_expr} & {NUM_LANES - 1}) = {lane}, 1, NULL))"
        for lane in range(NUM_LANES)
    )
    return f"array({', '.join(counters)})"


def checked_fields(layout: Layout) -> list[Field]:
    """Return the fields to validate: the key fields, then any others that need a cast."""
    cast_fields = [
        field
        for field in layout.fields
        if not field.is_text and field.name not in layout.key
    ]
    return layout.key_fields + cast_fields


class KeySlotMapping:
    """Map the keys of several layouts to shared columns, so one pass can validate all of them.

    Each checked field maps to the slot for its position and type. A layout leaves the other slots
    null, so the slots sort and format the same way as its own key.
    """

    def __init__(self, layouts: Sequence[Layout]) -> None:
        self.layouts = layouts
        used_slots = {
            (position, field.type)
            for layout in layouts
            for position, field in enumerate(checked_fields(layout))
        }
        # Always include one int slot, so layouts without keys or casts need no special handling.
        self.slots = sorted(used_slots | {(0, "int")})
        self.key = [f"key_{position}_{dtype}" for position, dtype in self.slots]
        self.unreadable = [
            f"unreadable_{position}_{dtype}"
            for position, dtype in self.slots
            if dtype != "string"
        ]

    @staticmethod
    def unreadable_flag(layout: Layout, field: Field) -> str:
        """Return the name of the cast-failure flag column for one of the layout's typed fields."""
        return f"unreadable_{checked_fields(layout).index(field)}_{field.type}"

    @staticmethod
    def column(layout: Layout, slot: tuple[int, str]) -> str | None:
        """Return the name of the layout's column mapped to ``slot``, or None if there is none."""
        position, dtype = slot
        fields = checked_fields(layout)[position : position + 1]
        return fields[0].name if fields and fields[0].type == dtype else None

    def project(self, table: RowTable, *passthrough_cols: str) -> DataFrame:
        """Project rows to key slots and ``unreadable`` flags, casting each value only once."""
        raw_exprs = []
        typed_exprs = []
        key_exprs = []
        flag_exprs = []
        for position, dtype in self.slots:
            slot = f"{position}_{dtype}"
            column_by_table = {
                layout.table: name
                for layout in table.layouts
                if (name := self.column(layout, (position, dtype)))
            }
            raw_exprs.append(
                f"{case_when('table_name', column_by_table, 'CAST(NULL AS STRING)')} AS raw_{slot}"
            )
            cast_expr = (
                cast_value(f"raw_{slot}", dtype)
                if column_by_table
                else f"CAST(NULL AS {dtype})"
            )
            typed_exprs.append(f"{cast_expr} AS typed_{slot}")
            key_exprs.append(
                f"IF({position} < key_length, typed_{slot}, NULL) AS key_{slot}"
            )
            if dtype != "string":
                flag_exprs.append(
                    f"raw_{slot} IS NOT NULL AND typed_{slot} IS NULL AS unreadable_{slot}"
                )
        key_length = case_when(
            "table_name", {layout.table: len(layout.key) for layout in table.layouts}
        )
        return (
            table.rows.selectExpr(
                *passthrough_cols,
                "table_name",
                f"{key_length} AS key_length",
                *raw_exprs,
            )
            .selectExpr("*", *typed_exprs)
            .selectExpr(
                *passthrough_cols,
                f"'{table.mtype}' AS mtype",
                "table_name",
                *key_exprs,
                *flag_exprs,
            )
        )

    def by_layout(self, expressions: dict[Layout, str]) -> str:
        """Build a CASE expression that dispatches on a projected row's layout."""
        branches = {
            layout.name: expression for layout, expression in expressions.items()
        }
        return case_when(LAYOUT_NAME_EXPR, branches)

    @property
    def repeated(self) -> str:
        """SQL predicate for whether a group of ``copies`` rows duplicates a fully non-null key."""
        non_null_count = " + ".join(f"INT({name} IS NOT NULL)" for name in self.key)
        key_length = self.by_layout(
            {layout: len(layout.key) for layout in self.layouts if layout.key}
        )
        return f"IF({non_null_count} = {key_length}, copies, 0) > 1"

    @property
    def key_columns(self) -> str:
        """SQL array of a row's ``table.column`` key names. Any not in the catalog read as null."""
        return self.by_layout(
            {
                layout: string_array_literal(
                    f"{layout.table}.{name}" for name in layout.key
                )
                for layout in self.layouts
            }
        )

    @property
    def text(self) -> str:
        """SQL expression that joins the key's values with spaces."""
        return f"concat_ws(' ', {', '.join(f'STRING({name})' for name in self.key)})"


def _filter_keyed_layouts(staging: Staging) -> Staging:
    return staging.only([layout for layout in staging.layouts if layout.key])


def duplicate_keys(staging: Staging, modules: DataFrame) -> DataFrame:
    """Return the duplicate keys within each of the inspected ``modules``, ranked per table.

    ``variants`` counts the distinct row contents for each key. Only modules already known to have
    duplicate keys are read in full.
    """
    staging, source_col = _filter_keyed_layouts(staging), staging.source
    slots = KeySlotMapping(staging.layouts)
    findings = modules.selectExpr(source_col, "mtype", "columns", "inline(findings)")
    duplicate_findings = materialize(
        findings.filter("kind = 'duplicate_key'"), "faulty"
    )

    def build_content_expr(layout: Layout) -> str:
        value_exprs = (
            f"IF(array_contains(columns, '{layout.table}.{name}'), {name}, NULL)"
            for name in layout.columns
            if name not in layout.key
        )
        return f"CAST(array({', '.join(value_exprs)}) AS ARRAY<STRING>)"

    def project_affected_rows(table: RowTable) -> DataFrame:
        affected = duplicate_findings.filter(f"mtype = '{table.mtype}'").select(
            source_col, "table_name", "columns"
        )
        content_expr = case_when(
            "table_name",
            {layout.table: build_content_expr(layout) for layout in table.layouts},
        )
        rows = skew_join(table.stacked, affected, [source_col, "table_name"])
        with_content = RowTable(
            rows.selectExpr("*", f"{content_expr} AS _content"), table.layouts
        )
        return slots.project(with_content, source_col, "_content")

    duplicates = (
        union_all(map(project_affected_rows, staging.row_tables))
        .groupBy(source_col, "mtype", "table_name", *slots.key)
        .agg(expr("count(*) AS copies"), expr("count(DISTINCT _content) AS variants"))
        .filter(slots.repeated)
    )
    return add_group_row_number(
        duplicates, [source_col, "table_name"], slots.key, "key_rank"
    ).selectExpr(
        source_col,
        "table_name",
        "key_rank",
        f"{slots.text} AS key_text",
        "copies",
        "variants",
    )


def key_conflicts(
    staging: Staging, modules: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the (abr, key) values that are duplicated when the inspected ``modules`` are unioned.

    Inspection has already flagged modules with duplicate keys of their own. Any other conflict
    needs two modules with the same abr, so only rows from these two kinds of candidate are grouped.
    Modules conflict only if they match on the ``scope`` columns, such as the version.
    """
    source_col = staging.source
    slots = KeySlotMapping(staging.layouts)
    group_cols = [*scope, "mtype", "abr"]
    may_conflict = (
        "count(*) > 1 OR bool_or(array_contains(findings.kind, 'duplicate_key'))"
    )
    candidate_groups = (
        modules.groupBy(*group_cols)
        .agg(expr(f"{may_conflict} AS suspect"))
        .filter("suspect")
    )
    passthrough_cols = [*scope, "abr", "module", "columns"]
    candidates = skew_join(modules, candidate_groups, group_cols, "left_semi")
    candidates = materialize(
        candidates.select(*dict.fromkeys([source_col, "mtype", *passthrough_cols])),
        "suspects",
    )

    def project_candidate_keys(table: RowTable) -> DataFrame:
        rows = skew_join(
            table.stacked, candidates.filter(f"mtype = '{table.mtype}'"), [source_col]
        )
        return slots.project(RowTable(rows, table.layouts), *passthrough_cols)

    return (
        union_all(map(project_candidate_keys, staging.row_tables))
        .filter(f"size(array_except({slots.key_columns}, columns)) = 0")
        .groupBy(*group_cols, "table_name", *slots.key)
        .agg(expr("count(*) AS copies"), expr("count(DISTINCT module) AS modules"))
        .filter(slots.repeated)
        .selectExpr(
            *scope,
            "mtype",
            "table_name",
            "abr",
            f"{slots.text} AS key_text",
            "copies",
            "modules",
        )
    )
