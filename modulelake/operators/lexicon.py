"""Reports on consolidated dictionary tables, whether published or not."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from modulelake.operators.graphs import connected_components, resolve_chains
from modulelake.operators.skew import skew_join
from modulelake.operators.verses import VERSE_KEY, drop_null_verse_keys
from modulelake.scratch import materialize


def location_coverage(words: DataFrame, verses: DataFrame) -> DataFrame:
    """Count the translations that contain each verse location cited by a dictionary."""
    citations = (
        drop_null_verse_keys(
            words.withColumnsRenamed(
                {"chapter_number": "chapter", "verse_number": "verse"}
            )
        )
        .groupBy("module", *VERSE_KEY)
        .agg(
            expr("count(*) AS word_rows"),
            expr("count(DISTINCT variation) AS variations"),
        )
    )
    translation_counts = verses.groupBy(*VERSE_KEY).agg(
        expr("count(*) AS translations"), expr("min(module) AS first_translation")
    )
    return skew_join(citations, translation_counts, VERSE_KEY, "left").selectExpr(
        "module",
        "book_number",
        "chapter AS chapter_number",
        "verse AS verse_number",
        "word_rows",
        "variations",
        "coalesce(translations, 0) AS translations",
        "first_translation",
    )


def morphology_lookup(
    links: DataFrame, indications: DataFrame, entries: DataFrame
) -> DataFrame:
    """Enrich each (morphology code, topic) link with the code's meanings and the topic's entry."""
    meanings = indications.groupBy("module", "indication").agg(
        expr("sort_array(collect_set(meaning)) AS meanings")
    )
    definitions = entries.selectExpr(
        "module", "topic", "definition", "true AS has_entry"
    )
    links = links.filter("indication IS NOT NULL AND topic IS NOT NULL")
    with_meanings = skew_join(links, meanings, ["module", "indication"], "left")
    return skew_join(
        with_meanings, definitions, ["module", "topic"], "left"
    ).selectExpr(
        "module",
        "indication",
        "topic",
        "coalesce(meanings, array()) AS meanings",
        "has_entry IS NOT NULL AS has_entry",
        "definition",
    )


def topic_index(entries: DataFrame) -> DataFrame:
    """Return one row per headword across all dictionaries, referencing its longest definition."""
    return (
        entries.selectExpr(
            "lower(trim(topic)) AS headword",
            "module",
            "topic",
            "coalesce(length(definition), 0) AS size",
        )
        .filter("headword <> ''")
        .groupBy("headword")
        .agg(
            expr("count(*) AS entries"),
            expr("count(DISTINCT module) AS dictionaries"),
            expr("count(DISTINCT topic) AS spellings"),
            expr("min((-size, module, topic)).module AS best_module"),
            expr("min((-size, module, topic)).topic AS best_topic"),
            expr("max(size) AS best_length"),
        )
    )


def cognate_families(cognates: DataFrame) -> DataFrame:
    """Merge overlapping cognate groups into families, labelled by their smallest Strong's number.

    The graph is bipartite between groups and numbers, so a group adds only one edge per member.
    """
    members = cognates.filter(
        "group_id IS NOT NULL AND strong_number IS NOT NULL"
    ).selectExpr("*", "concat('number ', strong_number) AS node")
    components = connected_components(
        members.selectExpr(
            "node AS one", "concat('group ', group_id, ' ', module) AS other"
        )
    )
    strong_numbers = members.groupBy("node", "strong_number").agg(
        expr("count(DISTINCT module) AS dictionaries")
    )
    strong_numbers = materialize(
        strong_numbers.join(components, "node").drop("node"), "numbers"
    )
    families = strong_numbers.groupBy("component").agg(
        expr("min(strong_number) AS family"), expr("count(*) AS family_size")
    )
    return skew_join(strong_numbers, families, ["component"]).select(
        "strong_number", "family", "family_size", "dictionaries"
    )


def resolve_root_forms(words: DataFrame) -> DataFrame:
    """Resolve each variation to its root within its module, via its smallest standard form."""
    links = (
        words.filter("variation IS NOT NULL AND standard_form IS NOT NULL")
        .groupBy("module", expr("variation AS node"))
        .agg(expr("min(nullif(standard_form, variation)) AS next"))
    )
    return resolve_chains(links, ["module"]).withColumnRenamed("node", "variation")
