"""Recover valid rows from rejected modules and quarantine only the invalid ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from modulelake.functions.casts import is_uncastable, cast_value
from modulelake.functions.text import string_array_literal
from modulelake.layouts import Layout
from modulelake.operators.consolidation import TAG_COLUMNS, cast_to_layout
from modulelake.operators.skew import skew_join
from modulelake.scratch import materialize


def missing_columns_expr(layout: Layout) -> str:
    """Build SQL that lists the layout's required columns missing from an inspected module."""
    required_columns = (
        f"{layout.table}.{field.name}" for field in layout.fields if field.required
    )
    return f"array_except({string_array_literal(required_columns)}, columns)"


def salvage(raw_df: DataFrame, layout: Layout) -> tuple[DataFrame, DataFrame]:
    """Split the raw rows of a keyed layout into recovered and quarantined rows.

    Exact duplicates are collapsed into one typed row, with their count in ``copies``. Rows with a
    null in their key are never treated as duplicates. Quarantined rows keep their raw values, with
    ``reason`` set to 'bad_cast' for a failed cast or 'conflicting_rows' for rows that share a key
    but differ in other columns.
    """
    key_exprs = ", ".join(
        f"{cast_value(field.name, field.type)} AS {field.name}"
        for field in layout.key_fields
    )
    key_not_null = " AND ".join(f"_key.{name} IS NOT NULL" for name in layout.key)
    has_bad_cast = " OR ".join(
        is_uncastable(field.name, field.type) for field in layout.fields
    )
    raw_df = materialize(
        raw_df.selectExpr(
            "*", f"struct({key_exprs}) AS _key", f"{has_bad_cast} AS _bad"
        ),
        "raw",
    )
    typed_df = cast_to_layout(raw_df.filter("NOT _bad"), layout)
    grouped_rows = typed_df.filter(key_not_null).groupBy(
        *TAG_COLUMNS, "_key", *layout.columns
    )
    join_keys = ["module", "_key"]
    deduped_df = materialize(grouped_rows.agg(expr("count(*) AS copies")), "variants")
    conflicts_df = materialize(
        deduped_df.groupBy(*join_keys).count().filter("count > 1"), "disputed"
    )

    null_key_df = typed_df.filter(f"NOT ({key_not_null})").selectExpr(
        *deduped_df.columns[:-1], "1L AS copies"
    )
    recovered_df = skew_join(
        deduped_df, conflicts_df, join_keys, "left_anti"
    ).unionByName(null_key_df)
    quarantined_df = (
        skew_join(raw_df, conflicts_df, join_keys, "left")
        .filter("_bad OR count IS NOT NULL")
        .selectExpr(
            *TAG_COLUMNS,
            *layout.columns,
            "IF(_bad, 'bad_cast', 'conflicting_rows') AS reason",
        )
    )
    return recovered_df.select(*TAG_COLUMNS, *layout.columns, "copies"), quarantined_df
