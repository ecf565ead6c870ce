"""Reports on consolidated translation tables, published or not.

They assume validated input: within a module, every key with no null columns is unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from modulelake.operators.skew import skew_join, union_all
from modulelake.scratch import materialize

CHAPTER_KEY = ["book_number", "chapter"]
VERSE_KEY = [*CHAPTER_KEY, "verse"]

CHAPTERS_PER_BLOCK = 256


def drop_null_verse_keys(df: DataFrame) -> DataFrame:
    """Drop rows with a null book, chapter or verse."""
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in VERSE_KEY))


def profiles(
    modules_df: DataFrame, info_df: DataFrame, verses_df: DataFrame
) -> DataFrame:
    """Return one row per translation with its description, language and content statistics."""
    chapter_stats_df = verses_df.groupBy("module", *CHAPTER_KEY).agg(
        expr("count(*) AS verses"),
        expr("count_if(coalesce(text, '') = '') AS blank_verses"),
        expr("sum(length(text)) AS characters"),
    )
    sum_cols = ["verses", "blank_verses", "characters"]
    module_stats_df = chapter_stats_df.groupBy("module").agg(
        expr("count(DISTINCT book_number) AS books"),
        expr("count(book_number, chapter) AS chapters"),
        *(expr(f"sum({name}) AS {name}") for name in sum_cols),
    )
    metadata_df = (
        info_df.filter("name IN ('description', 'language')")
        .groupBy("module")
        .pivot("name", ["description", "language"])
        .agg(F.max("value"))
    )
    return (
        modules_df.select("module", "abr")
        .join(metadata_df, "module", "left")
        .join(module_stats_df, "module", "left")
        .fillna(0)
    )


def audit_books(
    books_df: DataFrame, books_all_df: DataFrame, verses_df: DataFrame
) -> DataFrame:
    """Find inconsistencies between each translation's book list, presence flags and verses."""
    combined_df = union_all(
        [
            verses_df.selectExpr("module", "book_number", "true AS is_verse"),
            books_df.selectExpr("module", "book_number", "true AS is_listed"),
            books_all_df.selectExpr(
                "module", "book_number", "is_present <> 0 AS is_flagged"
            ),
        ]
    )
    problems_expr = """array_compact(array(
        IF(verses > 0 AND NOT listed, 'verses_without_book', NULL),
        IF(verses = 0 AND listed, 'book_without_verses', NULL),
        IF(flagged <> (verses > 0), 'wrong_flag', NULL)))"""
    return (
        combined_df.filter("book_number IS NOT NULL")
        .groupBy("module", "book_number")
        .agg(
            expr("count(is_verse) AS verses"),
            expr("count(is_listed) > 0 AS listed"),
            expr("max(is_flagged) AS flagged"),
        )
        .selectExpr(
            "module", "book_number", f"explode({problems_expr}) AS problem", "verses"
        )
    )


def find_numbering_gaps(verses_df: DataFrame) -> DataFrame:
    """Find the ranges of missing verse numbers between 1 and each chapter's last verse.

    Verse numbers are packed into 64-bit bitmaps, so only about one row per chapter is shuffled.
    """
    chapter_cols = ["module", *CHAPTER_KEY]
    numbers_expr = "transform(filter(sequence(0, 63), n -> getbit(bits, n) = 1), n -> word * 64 + n)"
    prev_max_expr = f"lag(array_max(numbers), 1, 0) OVER (PARTITION BY {', '.join(chapter_cols)} ORDER BY word)"
    gaps_expr = """filter(
        transform(numbers, (number, i) -> struct(
            IF(i = 0, before, numbers[i - 1]) + 1 AS first_missing, number - 1 AS last_missing)),
        gap -> gap.first_missing <= gap.last_missing)"""
    return (
        drop_null_verse_keys(verses_df)
        .filter("verse >= 1")
        .groupBy(*chapter_cols, expr("shiftright(verse, 6) AS word"))
        .agg(expr("bit_or(shiftleft(1L, verse & 63)) AS bits"))
        .selectExpr("*", f"{numbers_expr} AS numbers")
        .selectExpr("*", f"{prev_max_expr} AS before")
        .selectExpr(*chapter_cols, f"inline({gaps_expr})")
        .selectExpr("*", "last_missing - first_missing + 1 AS missing")
    )


def chapter_lengths(verses_df: DataFrame) -> DataFrame:
    """Return the last verse number per translation and chapter, with its mode across modules."""
    lengths_df = (
        drop_null_verse_keys(verses_df)
        .groupBy("module", *CHAPTER_KEY)
        .agg(expr("max(verse) AS last_verse"))
    )
    mode_df = (
        lengths_df.groupBy(*CHAPTER_KEY, "last_verse")
        .agg(expr("count(*) AS votes"))
        .groupBy(*CHAPTER_KEY)
        .agg(
            expr("min_by(last_verse, (-votes, last_verse)) AS usual_last_verse"),
            expr("max(votes) AS usual_modules"),
            expr("sum(votes) AS modules"),
        )
    )
    return skew_join(lengths_df, mode_df, CHAPTER_KEY).select(
        *lengths_df.columns, *mode_df.columns[2:]
    )


def align_parallel_verses(verses_df: DataFrame, info_df: DataFrame) -> DataFrame:
    """Join each verse to the same verse in its language's base translation (most verses)."""
    verses_df = drop_null_verse_keys(verses_df).select("module", *VERSE_KEY, "text")
    languages_df = (
        info_df.filter("name = 'language'")
        .selectExpr("module", "lower(trim(value)) AS language")
        .filter("language <> ''")
    )
    verse_counts_df = materialize(
        verses_df.groupBy("module")
        .agg(expr("count(*) AS size"))
        .join(languages_df, "module"),
        "sizes",
    )
    base_modules_df = verse_counts_df.groupBy("language").agg(
        expr("min_by(module, (-size, module)) AS base_module")
    )
    non_base_modules_df = skew_join(
        verse_counts_df, base_modules_df, ["language"]
    ).filter("module <> base_module")
    base_verses_df = skew_join(
        verses_df.selectExpr(
            "module AS base_module", *VERSE_KEY, "text AS base_text", "true AS in_base"
        ),
        base_modules_df,
        ["base_module"],
        "left_semi",
    )
    aligned_df = skew_join(
        skew_join(verses_df, materialize(non_base_modules_df, "followers"), ["module"]),
        materialize(base_verses_df, "base_verses"),
        ["base_module", *VERSE_KEY],
        "left",
    )
    return aligned_df.selectExpr(
        "module",
        *VERSE_KEY,
        "language",
        "text",
        "base_module",
        "in_base IS NOT NULL AS in_base",
        "base_text",
    )


def build_chapter_texts(verses_df: DataFrame) -> DataFrame:
    """Concatenate verses into one text per translation and chapter, one numbered verse per line."""
    lines_expr = (
        "transform(lines, line -> concat(line.verse, ' ', coalesce(line.text, '')))"
    )
    return (
        drop_null_verse_keys(verses_df)
        .groupBy("module", *CHAPTER_KEY)
        .agg(expr("sort_array(collect_list(struct(verse, text))) AS lines"))
        .selectExpr(
            "module",
            *CHAPTER_KEY,
            "BIGINT(size(lines)) AS verses",
            "element_at(lines, 1).verse AS first_verse",
            "element_at(lines, -1).verse AS last_verse",
            f"array_join({lines_expr}, '\\n') AS body",
        )
    )


def build_story_passages(
    stories_df: DataFrame,
    verses_df: DataFrame,
    chapters_per_block: int = CHAPTERS_PER_BLOCK,
) -> DataFrame:
    """Compute the verse range from each story heading up to the next heading in the same book.

    Headings are first forward-filled within blocks of chapters. Only the first and last segment of
    each block then enter a book-wide window, so a very large book is never sorted in one task.
    """
    book_cols = ["module", "book_number"]
    # Pack (chapter, verse) into one sort key that preserves order, even for negative values.
    position_expr = "shiftleft(BIGINT(chapter), 32) + (verse + 2147483648L) AS place"
    block_expr = f"floor(chapter / {chapters_per_block}) AS block"
    title_sort_key = (
        "(order_if_several IS NULL, order_if_several, title IS NULL, title)"
    )
    headings_df = (
        drop_null_verse_keys(stories_df)
        .groupBy("module", *VERSE_KEY)
        .agg(expr(f"min({title_sort_key}).title AS title"))
    )
    events_df = union_all(
        [
            drop_null_verse_keys(stories_df).selectExpr(
                *book_cols, block_expr, position_expr, "false AS is_verse"
            ),
            drop_null_verse_keys(verses_df).selectExpr(
                *book_cols, block_expr, position_expr, "true AS is_verse"
            ),
        ]
    )
    block_window = "PARTITION BY module, book_number, block"
    book_window = (
        "PARTITION BY module, book_number, inner_block ORDER BY block, heading"
    )
    is_inner_segment = f"heading < max(heading) OVER ({block_window})"
    segments_df = (
        events_df.selectExpr(
            "*",
            f"max(IF(is_verse, NULL, place)) OVER ({block_window} ORDER BY place) AS heading",
        )
        .groupBy(*book_cols, "block", "heading")
        .agg(
            expr("count_if(is_verse) AS verses"),
            expr("max(IF(is_verse, place, NULL)) AS end"),
        )
        .selectExpr("*", f"IF({is_inner_segment}, block, NULL) AS inner_block")
    )
    passages_df = (
        segments_df.selectExpr(
            *book_cols, "verses", "end", f"max(heading) OVER ({book_window}) AS place"
        )
        .groupBy(*book_cols, "place")
        .agg(expr("sum(verses) AS verses"), expr("max(end) AS end"))
    )
    return (
        headings_df.selectExpr("*", position_expr)
        .join(passages_df, [*book_cols, "place"])
        .selectExpr(
            *headings_df.columns,
            "verses",
            "INT(shiftright(end, 32)) AS end_chapter",
            "INT((end & 4294967295L) - 2147483648L) AS end_verse",
        )
    )


def diff_revisions(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the verses added, removed or changed between two revisions of the same modules."""
    join_keys = ["module", *VERSE_KEY]
    before_df = drop_null_verse_keys(old_df).selectExpr(
        *join_keys, "struct(text) AS old"
    )
    after_df = drop_null_verse_keys(new_df).selectExpr(
        *join_keys, "struct(text) AS new"
    )
    change_type_expr = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    return (
        before_df.join(after_df, join_keys, "full")
        .filter("NOT old <=> new")
        .selectExpr(
            *join_keys,
            f"{change_type_expr} AS change",
            "old.text AS old_text",
            "new.text AS new_text",
        )
    )
