"""Check that skew-handling operators return correct results and query plans stay parallel."""

import itertools
import random
import re

import pytest
from pyspark.sql import DataFrameWriter

from modulelake import RowTable, Staging, layouts
from modulelake.jobs import all_jobs
from modulelake.operators import verses
from modulelake.operators.consolidation import (
    consolidate,
    consolidate_stacked,
    split_skewed_sources,
)
from modulelake.operators.skew import (
    find_consecutive_runs,
    add_global_row_number,
    add_group_row_number,
    skew_join,
)
from modulelake.operators.validation import validate_modules
from modulelake.plans import corpora
from modulelake.plans.registry import fetch_lists
from tests.support import collect_sorted

# Settings that make Spark plan small tables as it would large ones.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.shuffle.partitions": "32",
}
VERSE_KEY_SCHEMA = "module STRING, book_number INT, chapter INT, verse INT"


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, configure):
    configure(LARGE_TABLE_CONF)
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "STRING(IF(id % 3 = 0, 0, id % 1000)) AS module",
        "sha2(STRING(id), 256) AS text",
    )
    counts_df = skewed_df.groupBy("module").count()
    result_df = (
        skew_join(skewed_df, counts_df, ["module"])
        .groupBy("module", "count")
        .agg({"text": "max"})
    )
    assert len(result_df.collect()) == 1000
    assert "skew=true" in get_executed_plan(result_df)


def test_row_numbers_are_consecutive_across_partitions(spark, configure):
    configure(LARGE_TABLE_CONF)
    rows = [
        ("hot" if number % 3 else f"m{number % 7}", number) for number in range(600)
    ]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "module STRING, number INT")
    expected = [
        (*row, rank)
        for _, group in itertools.groupby(sorted(rows), lambda row: row[0])
        for rank, row in enumerate(group, 1)
    ]
    assert (
        collect_sorted(add_group_row_number(df, ["module"], ["number"], "rank"))
        == expected
    )
    numbered_df, count = add_global_row_number(df, ["number"], "rank")
    assert collect_sorted(numbered_df, "number", "rank") == [
        (number, number + 1) for number in range(count)
    ]


def test_consecutive_runs_merge_across_blocks(spark):
    rng = random.Random(2)
    numbers_by_name = {
        name: {number for number in range(-40, 120) if rng.random() < density}
        for name, density in {None: 0.5, "dense": 0.93, "full": 1}.items()
    }
    rows = [
        (name, number)
        for name, numbers in numbers_by_name.items()
        for number in numbers
    ]
    expected = [
        (
            name,
            start,
            next(end for end in itertools.count(start) if end + 1 not in numbers),
        )
        for name, numbers in numbers_by_name.items()
        for start in sorted(numbers)
        if start - 1 not in numbers
    ]
    df = spark.createDataFrame(rows, "name STRING, number BIGINT")
    assert (
        collect_sorted(find_consecutive_runs(df, ["name"], "number", block=8))
        == expected
    )


def test_story_passages_span_chapter_blocks(spark):
    rng = random.Random(3)
    positions = list(itertools.product(range(-3, 25), [-(2**31), -1, 1, 2, 2**31 - 1]))
    verse_positions = sorted(rng.sample(positions, 90))
    story_starts = sorted(rng.sample(positions[9:], 12))
    stories_df = spark.createDataFrame(
        [("A", 1, *pos) for pos in story_starts], VERSE_KEY_SCHEMA
    ).selectExpr(
        "*", "stack(3, NULL, 'a', 1, NULL, 1, 'b') AS (order_if_several, title)"
    )
    expected = []
    for start, stop in zip(story_starts, [*story_starts[1:], (99, 0)]):
        passage = [pos for pos in verse_positions if start <= pos < stop]
        expected.append(
            (
                "A",
                1,
                *start,
                "b",
                len(passage),
                *(passage[-1] if passage else (None, None)),
            )
        )
    verses_df = spark.createDataFrame(
        [("A", 1, *pos) for pos in verse_positions], VERSE_KEY_SCHEMA
    )
    assert (
        collect_sorted(
            verses.build_story_passages(stories_df, verses_df, chapters_per_block=2)
        )
        == expected
    )


def test_numbering_gaps_span_bitmap_words(spark):
    numbers = [None, -5, 0, 3, 63, 64, 66, 500, 2**31 - 1]
    verses_df = spark.createDataFrame(
        [("A", 1, 1, number) for number in numbers], VERSE_KEY_SCHEMA
    )
    gaps = collect_sorted(
        verses.find_numbering_gaps(verses_df), "first_missing", "last_missing"
    )
    assert gaps == [(1, 2), (4, 62), (65, 65), (67, 499), (501, 2**31 - 2)]


def test_high_fan_out_edition_is_distributed_across_tasks(spark):
    layout = layouts.BIBLE_INFO
    rows_df = spark.range(0, 40, 1, 1).selectExpr(
        "IF(id < 30, 'hot', 'rare') AS edition",
        "'info' AS table_name",
        "STRING(id) AS name",
        "'' AS value",
    )
    modules_df = spark.range(402).selectExpr(
        "id AS version",
        "IF(id < 400, 'hot', 'rare') AS edition",
        "'bible' AS mtype",
        "array('info') AS tables",
        "array('info.name', 'info.value') AS columns",
    )
    staging = Staging(None, (RowTable(rows_df, (layout,)),), (layout,), "edition")
    balanced_df = consolidate(
        *split_skewed_sources(staging, modules_df, fan_out=10), layout, ["version"]
    )
    assert collect_sorted(balanced_df) == collect_sorted(
        consolidate(staging, modules_df, layout, ["version"])
    )
    rows_per_task = (
        balanced_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    ideal_rows_per_task = 400 * 30 / spark.sparkContext.defaultParallelism
    assert max(count for _, count in rows_per_task) < 3 * ideal_rows_per_task


def test_consolidate_stacked_avoids_per_row_column_lookups(spark):
    rows_df = spark.createDataFrame(
        [
            (name, table, "n", "v", "7", "i")
            for name in "AB"
            for table in ("info", "introductions")
        ],
        ["module", "table_name", "name", "value", "book_number", "introduction"],
    )
    modules_df = spark.createDataFrame(
        [
            (
                "A",
                "bible",
                ["info", "introductions"],
                ["info.name", "introductions.book_number"],
            ),
            ("B", "bible", ["info"], ["info.name", "info.value"]),
        ],
        "module STRING, mtype STRING, tables ARRAY<STRING>, columns ARRAY<STRING>",
    )
    layout_names = "bible.info", "bible.introductions"
    selected_layouts = tuple(
        layout for layout in layouts.ALL_LAYOUTS if layout.name in layout_names
    )
    stacked_df = consolidate_stacked(
        RowTable(rows_df, selected_layouts), "module", modules_df, ["module"]
    )
    assert collect_sorted(stacked_df) == [
        ("info", "A", "n", None, None, None),
        ("info", "B", "n", "v", None, None),
        ("introductions", "A", None, None, 7, None),
    ]
    assert "array_contains" not in get_executed_plan(stacked_df).partition("Join")[0]


@pytest.mark.parametrize(
    "job",
    [
        "download_modules",
        "attach_modules",
        "import_all_versions",
        "stream_module_verdicts",
    ],
)
def test_shuffle_plans_exclude_binary_file_content(
    spark, data_root, configure, monkeypatch, job
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(get_executed_plan(all_jobs()[job](spark, str(data_root / "sf0.001"))))
    shuffle_plans = [plan for plan in plans if "Exchange" in plan]
    assert shuffle_plans and not any(
        re.search(r"\bcontent#|:binary", plan) for plan in shuffle_plans
    )


def test_validation_prunes_text_columns_and_avoids_python_udfs(
    spark, data_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(
        validate_modules(*corpora.attached(spark, data_dir, layouts.ALL_LAYOUTS))
    )
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert len(read_schemas) == 6
    assert not re.search(
        r"\b(text|definition|introduction|fragment):", " ".join(read_schemas)
    )
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|Window", plan)


@pytest.mark.parametrize(
    "operator, count", [("Join", 0), ("Exchange", 1), ("FileScan", 1)]
)
def test_mirrors_are_resolved_in_single_scan_without_join(
    spark, data_dir, operator, count
):
    assert get_executed_plan(fetch_lists(spark, data_dir)).count(operator) == count
