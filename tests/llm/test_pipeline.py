"""End-to-end pipeline tests on a synthetic corpus with one targeted case per stage."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from modulelake.llm.tables import SCHEMAS, read_corpus
from modulelake.scratch import materialize
from tests.llm.support import (
    assert_clashing_columns_kept,
    make_df,
    library_ids,
    random_text,
    with_clashing_columns,
)

QUESTION = "which of the two rivers is longer and by how many miles"
FOOTER = "Subscribe to our newsletter today"


def write_corpus(spark, output_dir, **tables) -> str:
    for name in ("documents", "labels", "benchmark"):
        make_df(spark, tables.get(name, []), SCHEMAS[name]).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(14)
    texts = {doc_id: random_text(rng, 60) for doc_id in range(120)}
    texts |= {doc_id: f"{texts[doc_id]} blorg" for doc_id in range(90, 120)}
    long_text = random_text(rng, 30_000)
    texts |= {
        1: f"{texts[1]}\n{FOOTER}",
        2: f"{FOOTER}\n{texts[2]}",
        3: long_text,
        4: f"{long_text} more",
    }
    return texts | {
        5: f"{texts[5]} {QUESTION}",
        6: f"so {QUESTION}",
        7: None,
        8: "",
        None: "no id",
    }


@pytest.fixture(scope="module")
def stages(spark, texts, tmp_path_factory):
    """Return the input rows and each stage's output rows, keyed by stage name."""
    rows = [
        (doc_id, text, None, "site", text and len(text) or 0)
        for doc_id, text in texts.items()
    ]
    corpus_dir = write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        documents=[*rows, rows[0]],
        labels=[(doc_id, None, int(doc_id >= 90)) for doc_id in range(10, 115)],
        benchmark=[(1, QUESTION), (None, None)],
    )
    docs = with_clashing_columns(read_corpus(spark, corpus_dir, "documents"))
    docs = docs.withColumns(
        dict.fromkeys(["score", "n_lines", "fingerprint"], lit("own"))
    )
    results = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, corpus_dir), name)
        results[name] = docs.collect()
    return results


def get_stage_changes(stages, stage_name):
    """Return the document IDs a stage drops and the texts it modifies, keyed by ID."""
    previous_name = list(stages)[list(stages).index(stage_name) - 1]
    before, after = (
        {row.doc_id: row.text for row in stages[name]}
        for name in (previous_name, stage_name)
    )
    return before.keys() - after.keys(), dict(after.items() - before.items())


def test_each_stage_changes_only_targeted_documents(stages, texts):
    assert get_stage_changes(stages, "toxicity") == (set(range(90, 120)), {})
    assert get_stage_changes(stages, "line_dedup") == (
        set(),
        {2: texts[2].split("\n")[1], 7: ""},
    )
    assert get_stage_changes(stages, "simhash_near_dedup") == ({4, 8}, {})
    assert get_stage_changes(stages, "decontamination") == (
        {6},
        {5: texts[5].replace(QUESTION, "\n")},
    )
    assert [row.doc_id for row in stages["decontamination"]].count(0) == 1


def test_stages_preserve_columns_and_update_n_chars(stages):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert stages[name][0].__fields__ == stages["input"][0].__fields__
        assert all(row.n_chars == len(row.text or "") for row in stages[name])
        assert all(
            row.score == row.n_lines == row.fingerprint == "own" for row in stages[name]
        )
        assert_clashing_columns_kept(stages[name])


def test_packed_tokens_match_decontaminated_documents(stages):
    packed_ids = {}
    for piece in sorted(stages["packing"], key=lambda piece: piece.start):
        packed_ids.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.token_ids, "<u4")
        )
    assert packed_ids == {
        row.doc_id: [*library_ids(row.text), 1] for row in stages["decontamination"]
    }


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).collect() == []
