"""Tests for the toxicity and quality classifiers. All texts and insults are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from modulelake.llm import quality, queries, toxicity
from modulelake.llm.labelled import LinearModel, build_examples, fit_on_sample
from tests.llm.support import (
    assert_clashing_columns_kept,
    make_df,
    random_text,
    with_clashing_columns,
)
from tests.support import read_rows

LABELS_SCHEMA = "doc_id BIGINT, label INT"


def insulting(chance, text):
    return f"{text} blorg{chance.choice(['ish', 'ly', 'er', 'ful'])} {random_text(chance, 3)}"


def spoilt(chance, text):
    repeated_words = " ".join(word for word in text.split() for _ in range(4))
    return chance.choice([text.upper(), text.replace(" ", " | "), repeated_words])


CLASSIFIERS = {
    "toxicity": (toxicity.fit_toxicity, toxicity.score_toxicity, insulting, 1),
    "quality": (quality.fit_quality, quality.score_quality, spoilt, 0),
}


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_fit_and_score_handle_edge_case_rows(spark, name):
    fit, score, perturb, perturbed_label = CLASSIFIERS[name]
    rng = random.Random(9)
    texts = [random_text(rng, rng.randint(20, 80)) for _ in range(400)] + [
        random_text(rng, 50_000)
    ]
    rows = [(n, text if n % 4 else perturb(rng, text)) for n, text in enumerate(texts)]
    true_labels = {
        n: 1 - perturbed_label if n % 4 else perturbed_label for n, _ in rows
    }
    rows += [(500, None), (501, ""), (None, rows[300][1]), rows[300], rows[0]]
    labels = [(n, true_labels[n]) for n in range(300)]
    labels += [labels[0], (1, None), (2, 7), (None, 1), (999, 1), (500, 0)]

    docs_df = with_clashing_columns(make_df(spark, rows)).withColumn(
        "label", lit("own")
    )
    model = fit(docs_df, make_df(spark, labels, LABELS_SCHEMA))
    scored = score(docs_df.withColumn("score", lit("replaced")), model).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    held_out = [row for row in scored if row.doc_id in range(300, 401)]
    assert all((row.score > 0.5) == true_labels[row.doc_id] for row in held_out)
    assert len({row.score for row in scored if row.text == rows[300][1]}) == 1
    assert len({row.score for row in scored if not row.text}) == 1
    assert_clashing_columns_kept(scored)


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_empty_training_set_gives_neutral_score(spark, name):
    fit, score, *_ = CLASSIFIERS[name]
    model = fit(make_df(spark, []), make_df(spark, [], LABELS_SCHEMA))
    assert score(make_df(spark, [(1, "any text")]), model).first().score == 0.5
    assert score(make_df(spark, []), model).collect() == []


def test_training_sample_respects_size_limits(spark):
    docs_df = make_df(spark, [(n, "x" * (10 if n % 2 else 1)) for n in range(100)])
    labels_df = make_df(spark, [(n, n % 2) for n in range(100)], LABELS_SCHEMA)

    def count_classes(texts, classes):
        return LinearModel(np.bincount(classes).astype(np.int32), np.zeros(2), 0.0)

    assert fit_on_sample(
        docs_df, labels_df, count_classes, 8, 35
    ).features.tolist() == [8, 3]


def test_ftrl_learns_toxic_skip_gram_with_sparse_weights():
    rng = random.Random(10)

    def make_text(is_toxic):
        gap = random_text(rng, 1 if is_toxic else 6)
        return (
            f"{random_text(rng, 20)} you {gap} turnip {random_text(rng, 20)}".encode()
        )

    labels = np.arange(400) % 2
    texts = pa.array(list(map(make_text, labels)))
    examples = build_examples(texts[:300], labels[:300], toxicity.features, 2)
    model = toxicity.fit_ftrl(examples, toxicity.FtrlParams())
    (scores,) = model.scorer(toxicity.features)(texts[300:])
    assert np.array_equal(scores >= toxicity.THRESHOLD, labels[300:])
    assert len(model.features) < len(examples.features) / 50


def test_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(11)
    feature_mask = rng.random((60, 12)) < 0.4
    scales = rng.normal(size=12)
    labels = (feature_mask[:, 0] ^ (rng.random(60) < 0.15)).astype(int)
    rows = [np.flatnonzero(row) for row in feature_mask]
    weights, bias = quality.fit_linear_svm(rows, labels, scales, 1.0, 1e-7, 20_000)

    def loss(params):
        margins = (2 * labels - 1) * (
            (feature_mask * scales) @ params[:-1] + params[-1]
        )
        return params @ params / 2 + np.maximum(1 - margins, 0).sum()

    optimum = np.append(weights / scales, bias)
    assert all(
        loss(optimum + step) > loss(optimum) for step in rng.normal(0, 0.01, (500, 13))
    )


@pytest.mark.parametrize(
    "query, column, folds, fold, least_f1",
    [
        (queries.toxicity_scores, "toxic", 3, 1, 0.85),
        (queries.quality_scores, "quality", 5, 0, 0.97),
    ],
)
def test_held_out_f1_meets_threshold(
    spark, data_dir, query, column, folds, fold, least_f1
):
    labels = {row["doc_id"]: row[column] for row in read_rows(data_dir, "labels")}
    result = query(spark, data_dir).collect()
    assert len(result) == len(read_rows(data_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % folds == fold)
        for row in result
    )
    eval_rows = [
        row for row in result if row.held_out and labels.get(row.doc_id) is not None
    ]
    predicted, actual = np.array(
        [(row.predicted, labels[row.doc_id]) for row in eval_rows]
    ).T
    assert 2 * (predicted & actual).sum() / (predicted.sum() + actual.sum()) >= least_f1
