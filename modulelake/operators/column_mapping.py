"""Suggest mappings from a table's unexpected columns to its missing required columns.

Each column is summarised by a small profile of its values. Modules with no missing columns provide
the training profiles for each layout column and for unrelated extra columns. A naive Bayes model
then compares an unexpected column's likelihood as the missing column against baseline classes.
Column names are not used as features, so the matching is language-independent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from modulelake.functions.casts import parse_int
from modulelake.functions.text import string_literal_list, string_array_literal
from modulelake.layouts import Layout
from modulelake.operators.catalog import (
    column_presence,
    build_column_catalog,
    get_file_scan_status,
)
from modulelake.operators.skew import skew_join, union_all
from modulelake.scratch import materialize
from modulelake.sources.sqlite import COLUMN_READABLE_EXPR

# Feature name -> (SQL aggregate over a column's cells, minimum standard deviation in the model).
FEATURES = {
    "numbers": ("avg(INT(number IS NOT NULL))", 0.05),
    "magnitude": ("coalesce(avg(ln(1 + abs(DOUBLE(number)))), 0)", 0.15),
    "log_length": ("avg(ln(1 + length(value)))", 0.15),
    "length_spread": ("stddev_pop(ln(1 + length(value)))", 0.15),
    "variety": ("least(approx_count_distinct(value, 0.1) / count(*), 1)", 0.1),
    "phrases": ("avg(INT(contains(trim(value), ' ')))", 0.1),
    "capitalised": (r"avg(INT(value RLIKE r'^\p{Lu}'))", 0.15),
    "symbols": (r"avg(INT(value RLIKE r'^[^\p{L}\p{N}]'))", 0.1),
    "digits": ("avg(INT(value RLIKE '[0-9]'))", 0.1),
    "sentences": ("avg(INT(right(trim(value), 1) IN ('.', '!', '?')))", 0.1),
}

# Extra columns are pooled into baseline classes by bucketing these features at the given values.
# This caps the number of pools at 768, however many kinds of extra column there are.
POOL_BOUNDARIES = {
    "numbers": (0.5,),
    "magnitude": (2, 8),
    "log_length": (1, 3, 5),
    "variety": (0.5,),
    "phrases": (0.5,),
    "capitalised": (0.5,),
    "symbols": (0.5,),
    "digits": (0.5,),
}

_TABLE_KEY = ["module", "mtype", "table_name"]
_QUALIFIED_NAME_EXPR = "concat_ws('.', mtype, table_name, column_name)"


def _profile_columns(cells: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Profile the non-empty columns of layout tables.

    Return one row per column and ``feature``, with its value (``trait``) and the column's ``pool``.
    """
    feature_structs = ", ".join(
        f"struct('{name}' AS feature, {aggregate} AS trait, {min_stddev}D AS least_spread)"
        for name, (aggregate, min_stddev) in FEATURES.items()
    )
    bucket_flags = ", ".join(
        f"STRING(INT(traits[{list(FEATURES).index(name)}].trait > {boundary}))"
        for name, boundaries in POOL_BOUNDARIES.items()
        for boundary in boundaries
    )
    # Check with a regex first: failed casts are slow, and most of these cells are free text.
    number_expr = rf"IF(value RLIKE r'^[-+.0-9\s]+$', {parse_int('value')}, NULL)"
    return (
        cells.filter("record = 'void' OR value IS NOT NULL")
        .filter(
            f"concat(mtype, '.', table_name) IN ({string_literal_list(layout.name for layout in layouts)})"
        )
        .selectExpr("*", f"{number_expr} AS number")
        .groupBy(*_TABLE_KEY, "column_name")
        .agg(
            expr(f"array({feature_structs}) AS traits"),
            expr(f"{COLUMN_READABLE_EXPR} AS sound"),
        )
        .filter("sound")
        .selectExpr(
            *_TABLE_KEY,
            "column_name",
            f"concat({bucket_flags}) AS pool",
            "inline_outer(traits)",
        )
    )


def _fit_feature_stats(examples: DataFrame, *label_columns: str) -> DataFrame:
    """Compute each feature's mean and standard deviation, grouped by ``label_columns``."""
    return examples.groupBy(*label_columns, "feature").agg(
        expr("count(*) AS examples"),
        expr("avg(trait) AS mean"),
        expr("greatest(stddev_pop(trait), max(least_spread)) AS spread"),
    )


def _score_candidates(
    candidates: DataFrame, model: DataFrame, join_keys: Sequence[str], label_column: str
) -> DataFrame:
    """Compute the log-likelihood of each candidate column under each class in ``label_column``.

    Features follow a Student's t-distribution with four degrees of freedom, whose heavy tails
    tolerate an outlying feature. The model's size is bounded by the layouts and by
    ``POOL_BOUNDARIES``, so it is safe to broadcast.
    """
    log_density = "-ln(spread) - 2.5 * ln(1 + pow((trait - mean) / spread, 2) / 4)"
    return (
        candidates.join(broadcast(model), [*join_keys, "feature"])
        .groupBy(*_TABLE_KEY, "column_name", label_column)
        .agg(expr(f"sum({log_density}) AS fit"), expr("max(examples) AS examples"))
    )


def _score_baselines(
    candidates: DataFrame, examples: DataFrame, extra_profiles: DataFrame
) -> DataFrame:
    """Return each candidate's best baseline log-likelihood.

    The baselines are all training columns and the extra columns in the candidate's pool.
    """
    baseline_model = _fit_feature_stats(
        union_all([extra_profiles, examples.withColumn("pool", lit("any"))]), "pool"
    )
    exploded_candidates = candidates.withColumn(
        "pool", expr("explode(array(pool, 'any'))")
    )
    scores = _score_candidates(exploded_candidates, baseline_model, ["pool"], "pool")
    return scores.groupBy(*_TABLE_KEY, "column_name").agg(expr("max(fit) AS rival_fit"))


def suggest_columns(
    schemas: DataFrame, cells: DataFrame, layouts: Sequence[Layout]
) -> DataFrame:
    """Return one row per missing required column, with a suggested replacement if there is one.

    ``schemas`` and ``cells`` are the outputs of ``scan_schemas`` and ``scan_cells``.

    ``suggested_column`` is null unless an unexpected column fits the missing column better than
    every baseline, and no column is suggested twice. ``confidence`` is its posterior probability
    against the best baseline with equal priors, and ``examples`` is the number of valid columns
    the model was trained on.
    """
    profiles = materialize(_profile_columns(cells, layouts), "profiles")
    presence = column_presence(
        build_column_catalog(schemas), get_file_scan_status(schemas), layouts
    )
    missing_required = presence.filter("required AND NOT present")
    missing = materialize(
        missing_required.selectExpr(*_TABLE_KEY, "column_name AS missing_column"),
        "missing",
    )

    fields = {
        f"{layout.name}.{field.name}": field
        for layout in layouts
        for field in layout.fields
    }
    is_unexpected = f"{_QUALIFIED_NAME_EXPR} NOT IN ({string_literal_list(fields)})"
    int_columns = string_array_literal(
        name for name, field in fields.items() if field.type == "int"
    )
    has_type_mismatch = f"array_contains({int_columns}, {_QUALIFIED_NAME_EXPR}) AND feature = 'numbers' AND trait < 1"
    invalid_modules = (
        missing.select("module")
        .union(profiles.filter(has_type_mismatch).select("module"))
        .distinct()
    )
    examples = skew_join(profiles, invalid_modules, ["module"], "left_anti")
    label_columns = ["mtype", "table_name", "missing_column"]
    labelled = examples.filter(f"NOT {is_unexpected}").selectExpr(
        "*", "column_name AS missing_column"
    )

    candidates = profiles.filter(is_unexpected)
    eligible_candidates = candidates.join(missing, _TABLE_KEY, "left_semi")
    baseline_scores = _score_baselines(
        eligible_candidates, examples, examples.filter(is_unexpected)
    )
    matches = (
        _score_candidates(
            candidates.join(missing, _TABLE_KEY),
            _fit_feature_stats(labelled, *label_columns),
            label_columns,
            "missing_column",
        )
        .join(baseline_scores, [*_TABLE_KEY, "column_name"])
        .filter("fit > rival_fit")
        .groupBy(*_TABLE_KEY, "column_name")
        .agg(
            expr(
                "max(struct(fit - rival_fit AS evidence, missing_column, examples)) AS claim"
            )
        )
        .select(*_TABLE_KEY, "column_name", "claim.*")
        .groupBy(*_TABLE_KEY, "missing_column", "examples")
        .agg(expr("max(struct(evidence, column_name)) AS best"))
    )
    return missing.join(matches, [*_TABLE_KEY, "missing_column"], "left").selectExpr(
        *missing.columns,
        "best.column_name AS suggested_column",
        "round(1 / (1 + exp(-best.evidence)), 6) AS confidence",
        "examples",
    )
