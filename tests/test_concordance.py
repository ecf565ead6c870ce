"""Tests for word counts, first occurrences and the aggregation plan, using synthetic verses."""

import itertools
import re

import pytest

from modulelake.operators.concordance import build_word_index, summarise_words
from tests.support import collect_sorted

VERSE_KEY_SCHEMA = "module STRING, book_number INT, chapter INT, verse INT"
VERSES_SCHEMA = f"{VERSE_KEY_SCHEMA}, text STRING"
OCCURRENCES_SCHEMA = f"{VERSE_KEY_SCHEMA}, word STRING, occurrences INT"


@pytest.fixture
def topics(spark):
    return spark.createDataFrame(
        [("light", 2), (None, 5)], "headword STRING, dictionaries BIGINT"
    )


def test_word_aggregation_uses_one_shuffle_without_sorting(spark, topics):
    occurrences_df = spark.createDataFrame(
        [("A", book, 1, 1, "light", 1) for book in (10, 20)], OCCURRENCES_SCHEMA
    )
    plan = (
        summarise_words(occurrences_df, topics)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    module_exchanges = re.findall(r"Exchange hashpartitioning\(.*\bmodule#.*", plan)
    assert len(module_exchanges) == 1 and "book_number" not in module_exchanges[0]
    assert not re.search("SortAggregate|ObjectHashAggregate|Broadcast", plan)


def test_first_verse_is_minimum_key_across_int_range(spark, topics):
    boundary_values = [-(2**31), -1, 0, 1, 2**31 - 1]
    pairs = list(
        itertools.combinations(itertools.product(boundary_values, repeat=3), 2)
    )
    rows = [
        ("A", *verse_key, str(pair), 1)
        for pair in pairs
        for verse_key in reversed(pair)
    ]
    expected = sorted(("A", str(pair), 2, 2, *min(pair), 0) for pair in pairs)
    assert (
        collect_sorted(
            summarise_words(spark.createDataFrame(rows, OCCURRENCES_SCHEMA), topics)
        )
        == expected
    )


def test_counts_duplicate_verses_and_skips_blank_text_and_null_references(
    spark, topics
):
    rows = [
        ("A", 20, 1, 1, "Light, <i>light</i>&nbsp;day"),
        ("A", 10, 9, 7, "light"),
        ("A", 10, 9, 7, "light"),
        ("A", 1, 1, 1, None),
        ("A", 1, 1, 2, ""),
        ("A", None, 1, 1, "light"),
        ("A", 1, None, 1, "light"),
        ("A", 1, 1, None, "light"),
        (None, 30, 2, 3, "light"),
    ]
    occurrences_df = build_word_index(spark.createDataFrame(rows, VERSES_SCHEMA))
    assert collect_sorted(summarise_words(occurrences_df, topics)) == [
        (None, "light", 1, 1, 30, 2, 3, 2),
        ("A", "day", 1, 1, 20, 1, 1, 0),
        ("A", "light", 4, 3, 10, 9, 7, 2),
    ]


def test_null_chapter_or_verse_sorts_last_within_book(spark, topics):
    max_int = 2**31 - 1
    rows = [
        ("A", 10, 1, 1, None, 1),
        ("A", 10, None, 1, "alone", 1),
        ("A", 11, -(2**31), 1, "alone", 1),
        ("A", 10, 1, None, "beside", 1),
        ("A", 10, max_int, max_int, "beside", 1),
        ("A", None, 1, 1, "beside", 1),
        ("A", None, 1, 1, "nowhere", None),
    ]
    assert collect_sorted(
        summarise_words(spark.createDataFrame(rows, OCCURRENCES_SCHEMA), topics)
    ) == [
        ("A", None, 1, 1, 10, 1, 1, 0),
        ("A", "alone", 2, 2, 10, None, None, 0),
        ("A", "beside", 3, 3, 10, max_int, max_int, 0),
        ("A", "nowhere", None, 1, None, None, None, 0),
    ]


def test_empty_input_returns_no_words(spark, topics):
    assert (
        collect_sorted(
            summarise_words(
                build_word_index(spark.createDataFrame([], VERSES_SCHEMA)), topics
            )
        )
        == []
    )
