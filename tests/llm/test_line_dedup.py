import math
import random
from collections import Counter

import pytest

from modulelake.llm import line_dedup
from modulelake.llm.line_dedup import LineIndex, choose_num_buckets, dedup_lines
from modulelake.llm.queries import deduplicated_lines
from tests.llm.support import (
    ascii_lower,
    assert_clashing_columns_kept,
    make_df,
    run_duckdb_query,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_sorted

FOOTER = "All rights reserved."
EDGE_CASE_ROWS = [
    (5, f"{FOOTER}\nown line of five\n{FOOTER}"),
    (5, f"another text with that id\n{FOOTER}"),
    (7, f" \t{FOOTER.upper()}\r\nnine char\nexactly 10\n\nÉCRIT EN GRAND"),
    (8, "nine char\nexactly 10\n\nécrit en grand\n😀😀😀😀😀😀"),
    (9, "😀😀😀😀😀😀\n exactly 10\n"),
    (10, FOOTER),
    (10, FOOTER),
    (11, None),
    (12, ""),
    (None, f"{FOOTER}\nonly without an id"),
    (-3, "\n".join(f"long document, line {number}" for number in range(30_000))),
    (
        13,
        "\n".join(f"long document, line {number}" for number in range(15_000, 45_000)),
    ),
]


def brute_force(rows):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    ranked = [
        (math.inf if doc_id is None else doc_id, doc_id, text or "")
        for doc_id, text in rows
    ]
    min_ranks = {}
    for rank, _, text in ranked:
        for line in text.split("\n"):
            min_ranks[normalize(line)] = min(rank, min_ranks.get(normalize(line), rank))
    for rank, doc_id, text in ranked:
        lines = text.split("\n")
        kept_lines = [
            line
            for line in lines
            if len(normalize(line)) < 10 or min_ranks[normalize(line)] == rank
        ]
        yield doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


@pytest.mark.parametrize("batches", [1, 5])
def test_edge_cases_match_reference_for_any_batch_count(spark, batches):
    rng = random.Random(1)
    rows = EDGE_CASE_ROWS + [
        (doc_id, "\n".join(f"shared line {rng.randrange(200)}" for _ in range(6)))
        for doc_id in rng.sample(range(100, 200), 100)
    ]
    result = dedup_lines(
        with_clashing_columns(make_df(spark, rows)), batches=batches
    ).collect()
    actual = Counter(
        (row.doc_id, row.text, row.n_lines, row.n_dropped) for row in result
    )
    assert actual == Counter(brute_force(rows))
    assert_clashing_columns_kept(result)


def test_bucket_count_scales_with_line_count_without_changing_result(
    spark, monkeypatch
):
    min_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert [
        choose_num_buckets(spark, num_lines) for num_lines in (0, 10**10, 10**13)
    ] == [min_buckets, 1250, 100_000]
    monkeypatch.setattr(line_dedup, "LINES_PER_BUCKET", 1)
    result = dedup_lines(make_df(spark, EDGE_CASE_ROWS[:-2]), batches=2).collect()
    assert Counter(map(tuple, result)) == Counter(brute_force(EDGE_CASE_ROWS[:-2]))


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(make_df(spark, [])).collect() == []


def test_index_persists_across_runs_compactions_and_replays(spark, tmp_path):
    index_path = str(tmp_path / "an index")

    def dedup_document(doc_id, *line_numbers):
        text = "\n".join(f"this is line {number}" for number in line_numbers)
        index = LineIndex(spark, index_path, fan_in=2, buckets=2)
        ((deduped_text,),) = collect_sorted(
            index.dedup(make_df(spark, [(doc_id, text)])), "text"
        )
        return [int(line[-1]) for line in deduped_text.splitlines()], sorted(
            index.runs.values()
        )

    assert dedup_document(9, 1, 2) == ([1, 2], [0])
    assert dedup_document(4, 2, 3) == ([3], [0, 0])
    assert dedup_document(4, 2, 3) == ([3], [0, 1])
    assert dedup_document(1, 1, 3, 4) == ([4], [0, 0, 1])
    assert dedup_document(2, 1, 2, 3, 4, 5) == ([5], [0, 2])
    assert all(
        len(list(run.glob("part-*"))) <= 2 for run in tmp_path.glob("an index/runs/*")
    )
    (compacted_run,) = (
        name for name, level in LineIndex(spark, index_path).runs.items() if level == 2
    )
    assert spark.read.parquet(f"{index_path}/runs/{compacted_run}").count() == 4
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_deduplicated_lines_matches_duckdb(spark, data_dir):
    expected = run_duckdb_query(data_dir, "deduplicated_lines")
    assert_same_rows(deduplicated_lines(spark, data_dir), expected)
