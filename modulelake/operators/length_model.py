"""Two-way fixed effects model of verse length: log length = translation effect + verse effect.

Given the translation effects, the optimal verse effect is a simple mean. That leaves one linear
system over the translations, solved by preconditioned conjugate gradients. Its matrix would pair
every two translations that share a verse, so it is never built: each matrix-vector product is two
joins and two aggregations. Both sets of effects stay distributed; only sums reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from modulelake.operators.skew import skew_join
from modulelake.operators.verses import VERSE_KEY, drop_null_verse_keys
from modulelake.scratch import IterationCheckpointer, materialize

# The squared error is guaranteed to exceed the optimum by less than this fraction.
TOLERANCE = 0.005

# A squared gradient norm below this fraction of the error is floating-point noise.
_PRECISION = 1e-24


def _with_verse_mean(df: DataFrame, value_expr: str) -> DataFrame:
    """Add the per-verse ``mean`` of ``value_expr`` and the per-verse row count as ``peers``."""
    means = df.groupBy(*VERSE_KEY).agg(
        expr(f"avg({value_expr}) AS mean"), expr("count(*) AS peers")
    )
    return skew_join(df, means, VERSE_KEY)


def _solve_module_effects(observations: DataFrame, tolerance: float) -> DataFrame:
    """Solve for (module, effect) until the error is provably within ``tolerance`` of the optimum.

    A small gradient alone does not imply convergence when groups of translations share few verses.
    The excess error is at most the squared gradient norm over the system's smallest positive
    eigenvalue, which stays above 1 / (2 * translations * rows) even for a chain of translations
    linked by single verses.
    """
    # A verse found in only one translation is fitted exactly and does not constrain the effects.
    shared_verses = materialize(
        _with_verse_mean(observations, "ln(chars)").filter("peers > 1"), "shared"
    )
    initial_state = shared_verses.groupBy("module").agg(
        expr("sum(1 - 1 / peers) AS diagonal"),
        expr("sum(ln(chars) - mean) AS gradient"),
        expr("sum(pow(ln(chars) - mean, 2)) AS error"),
    )
    shared_verses = shared_verses.select("module", *VERSE_KEY)
    checkpointer = IterationCheckpointer("fit")
    state, metrics = checkpointer.advance_measured(
        initial_state,
        error="sum(error)",
        steepness="sum(gradient * gradient / diagonal)",
        slack="2 * count(*) * sum(diagonal)",
    )
    convergence_threshold = max(tolerance / (metrics["slack"] or 1.0), _PRECISION)
    squared_error = metrics["error"] or 0.0
    grad_norm_sq = metrics["steepness"] or 0.0
    state = state.selectExpr(
        "module",
        "diagonal",
        "0D AS effect",
        "gradient",
        "gradient / diagonal AS direction",
    )
    while grad_norm_sq > convergence_threshold * (max(squared_error, 0.0) + 0.01):
        with_direction = skew_join(
            shared_verses, state.select("module", "direction"), ["module"]
        )
        matvec_product = (
            _with_verse_mean(with_direction, "direction")
            .groupBy("module")
            .agg(expr("sum(direction - mean) AS pull"))
        )
        state, metrics = checkpointer.advance_measured(
            state.join(matvec_product, "module"),
            steepness="sum(gradient * gradient / diagonal)",
            curvature="sum(direction * pull)",
            mixed="sum(gradient * pull / diagonal)",
            pulled="sum(pull * pull / diagonal)",
        )
        if metrics["curvature"] <= 0:
            break
        alpha = metrics["steepness"] / metrics["curvature"]
        squared_error -= alpha * metrics["steepness"]
        # Derive the next squared gradient norm from these sums to avoid a second pass.
        grad_norm_sq = (
            metrics["steepness"]
            - 2 * alpha * metrics["mixed"]
            + alpha * alpha * metrics["pulled"]
        )
        beta = grad_norm_sq / metrics["steepness"]
        gradient_expr = f"(gradient - {alpha!r}D * pull)"
        state = state.selectExpr(
            "module",
            "diagonal",
            f"effect + {alpha!r}D * direction AS effect",
            f"{gradient_expr} AS gradient",
            f"{gradient_expr} / diagonal + {beta!r}D * direction AS direction",
        )
    return state.select("module", "effect")


def fit_verse_lengths(verses: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Return each non-empty verse's least-squares ``expected_log`` length and its ``residual``."""
    observations = materialize(
        drop_null_verse_keys(verses)
        .filter("text <> ''")
        .selectExpr("module", *VERSE_KEY, "length(text) AS chars"),
        "lengths",
    )
    effects = _solve_module_effects(observations, tolerance)
    with_effects = skew_join(observations, effects, ["module"], "left").fillna(
        0.0, ["effect"]
    )
    return _with_verse_mean(with_effects, "ln(chars) - effect").selectExpr(
        *observations.columns,
        "effect + mean AS expected_log",
        "ln(chars) - expected_log AS residual",
    )
