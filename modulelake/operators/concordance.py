"""Build a concordance: an inverted index from each word of a translation to its verses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from modulelake.operators.skew import skew_join
from modulelake.operators.verses import VERSE_KEY, drop_null_verse_keys

_MARKUP_PATTERN = "<[^<>]*>|&#?[0-9A-Za-z]+;"
_WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"


def build_word_index(verses: DataFrame) -> DataFrame:
    """Return one row per module, verse and lower-cased word, with its ``occurrences`` count.

    Markup tags and entities are treated as spaces. Words are counted by run-length encoding each
    verse's sorted word array, which avoids a shuffle.
    """
    tokens = f"regexp_extract_all(regexp_replace(text, '{_MARKUP_PATTERN}', ' '), r'{_WORD_PATTERN}', 0)"
    sorted_words = f"sort_array(transform({tokens}, it -> lower(it)))"
    run_ends = (
        "filter(sequence(1, size(words)), n -> NOT words[n - 1] <=> get(words, n))"
    )
    word_count_struct = "struct(words[end - 1] AS word, end - coalesce(get(ends, n - 1), 0) AS occurrences)"
    return (
        drop_null_verse_keys(verses)
        .selectExpr("*", f"explode(array({sorted_words})) AS words")
        .filter("size(words) > 0")
        .selectExpr("*", f"{run_ends} AS ends")
        .selectExpr(
            "module",
            *VERSE_KEY,
            f"inline_outer(transform(ends, (end, n) -> {word_count_struct}))",
        )
    )


def summarise_words(word_index: DataFrame, topics: DataFrame) -> DataFrame:
    """Return the counts, first verse and number of defining dictionaries per module and word."""
    # Pack the verse key into one exact decimal, since min() of a struct would sort the whole index.
    # Chapter and verse fit in a long, which occupies the 20 digits after the book number and can be
    # rounded off to recover it. If either is null, a sentinel above any long sorts last in the book.
    packed_position = f"shiftleft(BIGINT(chapter), 32) | (verse + {2**31})"
    word_counts = word_index.groupBy("word", "module").agg(
        expr("sum(occurrences) AS occurrences"),
        expr("count(*) AS verses"),
        expr(
            f"min(book_number * {10**20} + coalesce({packed_position}, {2**63})) AS earliest"
        ),
    )
    word_stats = word_counts.selectExpr(
        "* EXCEPT (earliest)",
        "INT(round(earliest * 1E-20BD)) AS first_book",
        "try_cast(earliest - round(earliest, -20) AS BIGINT) AS place",
    )
    dictionary_counts = topics.selectExpr("headword AS word", "dictionaries")
    return skew_join(word_stats, dictionary_counts, ["word"], "left").selectExpr(
        "module",
        "word",
        "occurrences",
        "verses",
        "first_book",
        "INT(shiftright(place, 32)) AS first_chapter",
        f"INT((place & {2**32 - 1}) - {2**31}) AS first_verse",
        "coalesce(dictionaries, 0) AS dictionaries",
    )
