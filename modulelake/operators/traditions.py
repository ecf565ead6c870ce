"""Cluster translations by verse numbering.

A tradition is a set of chapters whose last verse differs from the usual one; tradition 0 is the
usual numbering. Translations contain different books, so each is compared with a tradition only on
the chapters it contains. The algorithm is k-modes with adaptive k: deviations shared by several
translations seed a candidate tradition, which is kept if it explains more chapters than it costs to
encode its rules and members. This minimum description length test determines the number and size
of the clusters. Translations are never compared pairwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from modulelake.operators.skew import skew_join, union_all
from modulelake.operators.verses import CHAPTER_KEY, chapter_lengths
from modulelake.scratch import materialize, materialize_with_metrics

_RULE_COLUMNS = ["tradition", *CHAPTER_KEY, "last_verse"]


@dataclass(frozen=True)
class ClusteringSettings:
    """Parameters for clustering translations into traditions.

    ``slip_rate`` is the noise rate: the probability that a translation ends a chapter at a given
    other verse by accident. ``min_members`` is the minimum cluster size. Any deviation shared by that
    many translations seeds a candidate, however small their share of the total. Candidates are
    evaluated in batches of ``proposals_per_pass``, highest ranked first, until all have been tried.
    """

    slip_rate: float = 0.01
    min_members: int = 3
    proposals_per_pass: int = 64


@dataclass(frozen=True)
class TraditionClusters:
    """The result of clustering translations.

    ``chapters`` holds each translation's chapter lengths and assigned tradition. ``rules`` lists the
    (tradition, book_number, chapter, last_verse) where a tradition deviates from the usual numbering.
    """

    chapters: DataFrame
    rules: DataFrame

    def _compared(self) -> DataFrame:
        expected_df = self.rules.withColumnRenamed("last_verse", "expected")
        return skew_join(
            self.chapters, expected_df, ["tradition", *CHAPTER_KEY], "left"
        )

    def members(self) -> DataFrame:
        """Return one row per translation. ``exceptions`` counts chapters its tradition mispredicts."""
        predicted_expr = "coalesce(expected, usual_last_verse)"
        members_df = (
            self._compared()
            .groupBy("module", "tradition")
            .agg(
                expr("count(*) AS chapters"),
                expr("count_if(last_verse <> usual_last_verse) AS unusual_chapters"),
                expr(f"count_if(last_verse <> {predicted_expr}) AS exceptions"),
            )
        )
        sizes_df = members_df.groupBy("tradition").agg(
            expr("count(*) AS tradition_size")
        )
        return skew_join(members_df, sizes_df, ["tradition"]).select(
            "module", "tradition", "tradition_size", *members_df.columns[2:]
        )

    def mappings(self) -> DataFrame:
        """Return one row per rule, counting the members that have the chapter and those that match."""
        return (
            self._compared()
            .filter("expected IS NOT NULL")
            .groupBy("tradition", *CHAPTER_KEY, "usual_last_verse", "expected")
            .agg(
                expr("count(*) AS modules"),
                expr("count_if(last_verse = expected) AS agreeing"),
            )
            .withColumnRenamed("expected", "last_verse")
        )


def _count_chapter_votes(chapters_df: DataFrame) -> DataFrame:
    """Count the votes for each last verse per tradition and chapter, flagging the mode in ``wins``.

    In tradition 0, the usual last verse always wins.
    """
    chapter_window = "PARTITION BY tradition, book_number, chapter"
    sort_key = "(-votes, last_verse <> usual_last_verse, last_verse)"
    winner_expr = f"IF(tradition = 0, usual_last_verse, min_by(last_verse, {sort_key}) OVER ({chapter_window}))"
    return (
        chapters_df.groupBy(*_RULE_COLUMNS, "usual_last_verse")
        .agg(expr("count(*) AS votes"))
        .selectExpr(
            "*",
            f"sum(votes) OVER ({chapter_window}) AS voters",
            f"last_verse = {winner_expr} AS wins",
        )
    )


def _select_seed_translations(
    chapters_df: DataFrame,
    deviations_df: DataFrame,
    failed_seeds: list[DataFrame],
    settings: ClusteringSettings,
) -> DataFrame:
    """Select the next translations that best represent the shared deviations, numbered from 1.

    For each deviation, pick the translation that has it and deviates most overall. That may just be
    the noisiest one, so also pick a translation whose deviation count is typical of the others.
    """
    deviating_df = skew_join(
        chapters_df, deviations_df.select(*_RULE_COLUMNS, "voters"), _RULE_COLUMNS
    )
    weights_df = deviating_df.groupBy("module").agg(expr("count(*) AS weight"))
    excess_votes_expr = f"sum(holders) - {settings.slip_rate} * max(voters) AS votes"
    most_deviant_expr = "max_by(module, weight)"
    typical_expr = "max_by(module, ((holders - 1) * weight, weight))"
    seeds_df = (
        skew_join(deviating_df, weights_df, ["module"])
        .groupBy(*_RULE_COLUMNS, "voters", "weight")
        .agg(expr("min(module) AS module"), expr("count(*) AS holders"))
        .groupBy(*_RULE_COLUMNS)
        .agg(
            expr(f"array({most_deviant_expr}, {typical_expr}) AS named"),
            expr(excess_votes_expr),
        )
        .selectExpr("explode(array_distinct(named)) AS module", "votes")
        .groupBy("module")
        .agg(expr("-sum(votes) AS rank"))
    )
    if failed_seeds:
        seeds_df = seeds_df.join(union_all(failed_seeds), "module", "left_anti")
    return (
        seeds_df.orderBy("rank", "module")
        .limit(settings.proposals_per_pass)
        .selectExpr("module", "row_number() OVER (ORDER BY rank, module) AS number")
    )


def _propose_traditions(
    chapters_df: DataFrame, seeds_df: DataFrame, num_traditions: int
) -> DataFrame:
    """Build a candidate tradition from each seed's deviations, with IDs after ``num_traditions``."""
    deviations_df = chapters_df.filter("last_verse <> usual_last_verse").join(
        seeds_df, "module"
    )
    return deviations_df.withColumn("tradition", num_traditions + col("number")).select(
        *_RULE_COLUMNS
    )


def _compute_gains(chapters_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Compute how many more chapters of a translation match each tradition than the usual numbering."""
    gain_expr = (
        "sum(INT(last_verse = expected) - INT(last_verse = usual_last_verse)) AS gain"
    )
    return (
        skew_join(
            chapters_df,
            rules_df.withColumnRenamed("last_verse", "expected"),
            CHAPTER_KEY,
        )
        .groupBy("module", "tradition")
        .agg(expr(gain_expr))
    )


def _select_traditions(
    gains_df: DataFrame, rules_df: DataFrame, settings: ClusteringSettings
) -> list[int]:
    """Return the traditions whose marginal gain over all higher-ranked ones exceeds their cost.

    Traditions are ranked by chapters explained, so a near-duplicate that includes its seed's noise
    adds nothing. Costs are measured in chapters. A rule costs one, as does an accidental deviation,
    which takes ln(1 / slip_rate) nats to encode. Choosing m members out of n translations takes
    about 1 + ln(n / m) nats per member.
    """
    membership_cost_expr = (
        f"members * (1 + ln(eligible / members)) / -ln({settings.slip_rate})"
    )
    preceding_window = "ORDER BY reach DESC, tradition ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    best_prior_gain_expr = (
        f"greatest(max(gain) OVER (PARTITION BY module {preceding_window}), 0)"
    )
    total_gains_df = gains_df.groupBy("tradition").agg(
        expr("sum(greatest(gain, 0)) AS reach")
    )
    marginal_gains_df = skew_join(gains_df, total_gains_df, ["tradition"]).selectExpr(
        "tradition", f"gain - {best_prior_gain_expr} AS margin"
    )
    selected_df = (
        union_all([marginal_gains_df, rules_df])
        .groupBy("tradition")
        .agg(
            expr("sum(greatest(margin, 0)) - count(last_verse) AS net_gain"),
            expr("nullif(count_if(margin > 0), 0) AS members"),
            expr("count(margin) AS eligible"),
        )
        .filter(f"members >= {settings.min_members}")
        .selectExpr("tradition", f"net_gain - {membership_cost_expr} AS saving")
        .filter("saving > 0")
    )
    return [
        row.tradition
        for row in sorted(selected_df.collect(), key=lambda row: (-row.saving, row[0]))
    ]


def _assign_traditions(
    gains_df: DataFrame, selected_ids: list[int]
) -> tuple[DataFrame, int]:
    """Assign each translation to its best tradition, renumbered by position in ``selected_ids``.

    Return the assignments and the total gain in chapters.
    """
    new_id_expr = (
        f"INT(array_position(array({', '.join(map(str, selected_ids))}), tradition))"
    )
    best_match_df = (
        gains_df.selectExpr("module", "gain", f"{new_id_expr} AS tradition")
        .filter("tradition > 0 AND gain > 0")
        .groupBy("module")
        .agg(
            expr("min_by(tradition, (-gain, tradition)) AS tradition"),
            expr("max(gain) gain"),
        )
    )
    members_df, metrics = materialize_with_metrics(
        best_match_df, "members", explained="sum(gain)"
    )
    return members_df.drop("gain"), metrics["explained"]


def _with_tradition(chapters_df: DataFrame, members_df: DataFrame | None) -> DataFrame:
    if members_df is None:
        return chapters_df.selectExpr("*", "0 AS tradition")
    return skew_join(chapters_df, members_df, ["module"], "left").fillna(
        0, ["tradition"]
    )


def find_traditions(
    verses_df: DataFrame, settings: ClusteringSettings = ClusteringSettings()
) -> TraditionClusters:
    """Cluster the translations, iterating until no candidate or reassignment improves the total gain."""
    lengths_df = materialize(chapter_lengths(verses_df), "chapter_lengths")
    varying_chapters_df = lengths_df.filter("usual_modules < modules")
    is_shared_deviation = f"NOT wins AND votes >= {settings.min_members}"
    members_df = None
    num_traditions = 0
    best_gain = 0
    failed_seeds = []
    while True:
        chapters_df = _with_tradition(varying_chapters_df, members_df)
        votes_df, metrics = materialize_with_metrics(
            _count_chapter_votes(chapters_df),
            "votes",
            dissent=f"count_if({is_shared_deviation})",
        )
        rules_df = candidates_df = votes_df.filter(
            "wins AND last_verse <> usual_last_verse"
        ).select(*_RULE_COLUMNS)
        has_more_seeds = False
        if metrics["dissent"]:
            seeds_df = _select_seed_translations(
                chapters_df,
                votes_df.filter(is_shared_deviation),
                failed_seeds,
                settings,
            )
            seeds_df, metrics = materialize_with_metrics(
                seeds_df, "founders", count="count(*)"
            )
            has_more_seeds = metrics["count"] == settings.proposals_per_pass
            proposed_df = _propose_traditions(
                varying_chapters_df, seeds_df, num_traditions
            )
            candidates_df = materialize(rules_df.unionByName(proposed_df), "candidates")
        gains_df = materialize(
            _compute_gains(varying_chapters_df, candidates_df), "gains"
        )
        selected_ids = _select_traditions(gains_df, candidates_df, settings)
        new_members_df, total_gain = (
            _assign_traditions(gains_df, selected_ids) if selected_ids else (None, 0)
        )
        if total_gain > best_gain:
            members_df = new_members_df
            num_traditions = len(selected_ids)
            best_gain = total_gain
            failed_seeds = []
        elif has_more_seeds:
            failed_seeds.append(seeds_df)
        else:
            return TraditionClusters(_with_tradition(lengths_df, members_df), rules_df)
