import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from modulelake.llm.decontamination import (
    BLOCK_BYTES,
    find_contamination,
    remove_contamination,
)
from modulelake.llm.queries import benchmark_overlap
from modulelake.llm.suffix_automaton import SuffixAutomaton
from modulelake.llm.words import lengths_to_offsets
from tests.llm.support import (
    ascii_lower,
    assert_clashing_columns_kept,
    make_df,
    run_duckdb_query,
    get_executed_plan,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows

ITEMS_SCHEMA = "item_id BIGINT, text STRING"
QUESTION = "Which of the two rivers is longer, and by how many miles?"


def occurrences(items, words, window_size):
    """Return (start, end, item_id) for every item n-gram in ``words``, using brute-force lookup."""
    ngram_index = defaultdict(set)
    for item_id, item in items:
        for start in range(max(len(item) - window_size + 1, bool(item))):
            ngram_index[tuple(item[start : start + window_size])].add(item_id)
    return {
        (start, start + width, item_id)
        for width in set(map(len, ngram_index))
        for start in range(len(words) - width + 1)
        for item_id in ngram_index.get(tuple(words[start : start + width]), ())
    }


def to_ragged_array(sequences):
    values = np.array([word for words in sequences for word in words], np.int64)
    return values, lengths_to_offsets(np.array(list(map(len, sequences)), np.int64))


@given(
    st.lists(st.lists(st.integers(0, 2), max_size=12), max_size=5),
    st.lists(st.lists(st.integers(-1, 2), max_size=30), min_size=1, max_size=3),
    st.integers(1, 6),
)
@settings(deadline=None, max_examples=150)
def test_automaton_finds_all_matching_ngrams_and_items(items, texts, window_size):
    texts.append([word for item in items for word in item] * 7)
    automaton, (words, offsets) = SuffixAutomaton(
        *to_ragged_array(items), window_size
    ), to_ragged_array(texts)
    matches = {
        (start, end, item)
        for start, end, state in zip(*automaton.find(words, offsets))
        for item in automaton.items_with(np.array([state]))
    }
    assert matches == {
        (offset + start, offset + end, item)
        for text, offset in zip(texts, offsets)
        for start, end, item in occurrences(enumerate(items), text, window_size)
    }


@pytest.mark.parametrize(
    "block_bytes, per_pass", [(BLOCK_BYTES, 1), (6000, 1), (4000, 2)]
)
def test_edge_cases_match_reference_for_any_block_count(spark, block_bytes, per_pass):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    rng = random.Random(12)
    long_item = random_text(rng, 2500)
    items = [
        (10, QUESTION),
        (9, QUESTION),
        (9, "two rivers"),
        (None, "nameless"),
        (1, None),
    ]
    items += [(2, "?!"), (3, long_item), (3, long_item), (4, "Ça va")]
    rows = [
        (1, None),
        (2, ""),
        (None, f"Quiz: {QUESTION.upper()} Two_rivers, ça va, Ça va"),
    ]
    rows += [(3, QUESTION[:37]), (3, QUESTION[:37]), (4, "a nameless one")]
    rows += [(5, "two"), (6, "rivers")]
    rows += [(7, f"{random_text(rng, 40_000)} {long_item[4000:7000]} {QUESTION}")]

    expected = Counter()
    for doc_id, text in rows:
        matches = occurrences(
            [(item_id, tokenize(item)) for item_id, item in items], tokenize(text), 10
        )
        matched_positions = {
            position for start, end, _ in matches for position in range(start, end)
        }
        item_ids = sorted(
            {str(item_id) for *_, item_id in matches if item_id is not None}
        )
        expected[doc_id, len(tokenize(text)), len(matched_positions), *item_ids] += 1
    docs_df = with_clashing_columns(make_df(spark, rows)).withColumn(
        "spans", lit("replaced")
    )
    limits = {"block_bytes": block_bytes, "blocks_per_pass": per_pass}
    result = find_contamination(
        docs_df, make_df(spark, items, ITEMS_SCHEMA), **limits
    ).collect()
    assert (
        Counter((row.doc_id, row.n_words, row.n_hit, *row.item_ids) for row in result)
        == expected
    )
    assert_clashing_columns_kept(result)


def test_blocks_in_same_pass_share_single_document_scan(spark):
    items_df = make_df(
        spark,
        [(1, "two rivers"), (2, "rivers is longer"), (3, "many miles")],
        ITEMS_SCHEMA,
    )
    result_df = find_contamination(
        make_df(spark, [(1, QUESTION)]), items_df, block_bytes=9
    )
    assert get_executed_plan(result_df).count(
        "EvalPython"
    ) == 1 and "Join" not in get_executed_plan(result_df)
    (row,) = result_df.collect()
    assert (row.item_ids, row.spans) == (
        ["1", "2", "3"],
        [(3, 7, 13, 33), (10, 12, 46, 56)],
    )


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 9])
def test_automata_are_built_on_executors(spark, monkeypatch, block_bytes):
    driver_pid = os.getpid()

    def build_on_executor(*args):
        if os.getpid() == driver_pid:
            raise RuntimeError("an automaton was built outside a task")
        return SuffixAutomaton(*args)

    monkeypatch.setattr(
        "modulelake.llm.decontamination.SuffixAutomaton", build_on_executor
    )
    items_df = make_df(
        spark,
        [(1, "two rivers"), (2, "rivers is longer"), (3, "many miles")],
        ITEMS_SCHEMA,
    )
    limits = {"block_bytes": block_bytes, "blocks_per_pass": 1}
    (row,) = find_contamination(
        make_df(spark, [(1, QUESTION)]), items_df, **limits
    ).collect()
    assert (row.item_ids, row.n_hit) == (["1", "2", "3"], 6)


def test_removes_matched_spans_and_drops_mostly_contaminated_documents(spark):
    prefix, suffix = "Déjà vu " * 9, " la fin" * 9
    texts = [
        None,
        "",
        "clean",
        f"{QUESTION} Yes.",
        f"{prefix}{QUESTION}{suffix} {QUESTION}",
    ]
    docs_df = with_clashing_columns(make_df(spark, list(enumerate(texts))))
    docs_df = docs_df.withColumn("n_hit", lit("own"))
    cleaned_df = remove_contamination(
        docs_df, make_df(spark, [(1, QUESTION)], ITEMS_SCHEMA)
    )
    assert cleaned_df.columns == docs_df.columns
    assert get_executed_plan(cleaned_df).count(
        "EvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(cleaned_df)
    assert [(row.doc_id, row.text, row.n_hit) for row in cleaned_df.collect()] == [
        (0, None, "own"),
        (1, "", "own"),
        (2, "clean", "own"),
        (4, f"{prefix}\n?{suffix} \n?", "own"),
    ]


def test_empty_inputs_produce_no_matches(spark):
    empty_items_df = make_df(spark, [], ITEMS_SCHEMA)
    row = find_contamination(make_df(spark, [(1, QUESTION)]), empty_items_df).first()
    assert (row.n_words, row.n_hit, row.item_ids, row.spans) == (12, 0, [], [])
    assert find_contamination(make_df(spark, []), empty_items_df).collect() == []


def test_benchmark_overlap_matches_duckdb(spark, data_dir):
    expected = run_duckdb_query(data_dir, "benchmark_overlap")
    assert_same_rows(benchmark_overlap(spark, data_dir), expected)
