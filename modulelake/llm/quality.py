"""Score text quality with an SVM over naive Bayes features (NBSVM; Wang and Manning, 2012).

Each binary n-gram feature is scaled by its log-count ratio between the two classes, and a linear
model with hinge loss is fitted by dual coordinate descent (Hsieh et al., 2008). Features include
word n-grams and word-shape n-grams; the latter distinguish all-caps text, repeated words and symbol
noise from prose in any language. Platt scaling on held-out margins converts margins to scores.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from modulelake.llm.hashing import avalanche, hash_words
from modulelake.llm.labelled import (
    MAX_BYTES_PER_CLASS,
    MAX_ROWS_PER_CLASS,
    SparseExamples,
    LinearModel,
    build_examples,
    fit_on_sample,
    hash_ngrams,
    sigmoid,
    with_score,
)
from modulelake.llm.words import offsets_to_segment_ids, split_words
from modulelake.sources.records import register_pickle_by_value

THRESHOLD = 0.3
CALIBRATION_FOLDS = 3

# Map uppercase to "A", digits to "0", and lowercase or non-ASCII to "a". Other bytes are unchanged.
_BYTE_SHAPE_TABLE = np.frombuffer(
    bytes.maketrans(
        (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
        + bytes(range(128, 256)),
        b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
    ),
    np.uint8,
).astype(np.uint64)


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hashed word n-grams (n = 1 to 2) and word-shape n-grams (n = 1 to 3).

    A word's shape encodes the character class of its first, middle and last bytes, and whether it
    repeats the previous word.
    """
    words = split_words(texts, lower=False)
    row_ids = offsets_to_segment_ids(words.offsets)
    hashes = hash_words(words)
    shapes = np.zeros(len(row_ids), np.uint64)
    shapes[1:] = (hashes[1:] == hashes[:-1]) & (row_ids[1:] == row_ids[:-1])
    for positions in (words.starts, words.starts + words.ends >> 1, words.ends - 1):
        shapes = shapes << 8 | _BYTE_SHAPE_TABLE[words.data[positions]]
    shapes = avalanche(shapes)
    ngram_specs = (
        (hashes, ()),
        (hashes, (1,)),
        (shapes, ()),
        (shapes, (1,)),
        (shapes, (1, 2)),
    )
    for feature_type, (tokens, offsets) in enumerate(ngram_specs):
        yield hash_ngrams(row_ids, tokens, offsets, feature_type)


def log_count_ratios(
    rows: list[np.ndarray], labels: np.ndarray, num_features: int
) -> np.ndarray:
    """Return the log ratio of each feature's smoothed frequency in class 1 to that in class 0."""
    counts = np.ones((2, num_features))
    for row, label in zip(rows, labels):
        counts[label][row] += 1
    frequencies = counts / counts.sum(axis=1, keepdims=True)
    return np.log(frequencies[1] / frequencies[0])


def fit_linear_svm(
    rows: list[np.ndarray],
    labels: np.ndarray,
    scales: np.ndarray,
    cost: float,
    tolerance: float = 0.05,
    max_passes: int = 50,
) -> tuple[np.ndarray, float]:
    """Minimize regularized hinge loss over the scaled features and return the weights and bias.

    Each step solves exactly for one example's dual variable. Examples beyond the margin are removed
    from the active set (shrinking) and rechecked once the rest converge to within ``tolerance``.
    """
    signs = (2.0 * labels - 1).tolist()
    duals = [0.0] * len(rows)
    squared_norms = [float(np.square(scales[row]).sum()) + 1 for row in rows]
    # Scales are folded into the weights, so the weights apply directly to unscaled binary features.
    weights = np.zeros(len(scales))
    bias = 0.0
    squared_scales = scales * scales
    rng = np.random.default_rng(0)
    active_set = range(len(rows))
    for _ in range(max_passes):
        max_violation = 0.0
        for i in rng.permutation(active_set):
            row, sign, dual = rows[i], signs[i], duals[i]
            gradient = sign * (weights[row].sum() + bias) - 1
            duals[i] = min(max(dual - gradient / squared_norms[i], 0.0), cost)
            if step := sign * (duals[i] - dual):
                weights[row] += step * squared_scales[row]
                bias += step
                max_violation = max(max_violation, abs(gradient))
        if max_violation > tolerance:
            active_set = np.flatnonzero(duals)
        elif len(active_set) < len(rows):
            active_set = range(len(rows))
        else:
            break
    return weights, bias


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the positive slope and the intercept that map margins to log-odds (Platt, 1999)."""
    num_positive = labels.sum()
    targets = np.where(
        labels,
        (num_positive + 1) / (num_positive + 2),
        1 / (len(labels) - num_positive + 2),
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    params = np.zeros(2)
    for _ in range(30):
        probs = sigmoid(design @ params)
        hessian = design.T * (probs * (1 - probs)) @ design + np.eye(2)
        params -= np.linalg.solve(
            hessian, design.T @ (probs - targets) + params - [1, 0]
        )
    return (float(params[0]), float(params[1])) if params[0] > 0 else (1.0, 0.0)


def fit_naive_bayes_svm(examples: SparseExamples, cost: float) -> LinearModel:
    """Fit an NBSVM on all examples and calibrate it on out-of-fold margins."""
    rows, labels = examples.rows(), examples.labels

    def fit_subset(indices: np.ndarray) -> tuple[np.ndarray, float]:
        train_rows = [rows[i] for i in indices]
        ratios = log_count_ratios(train_rows, labels[indices], len(examples.features))
        return fit_linear_svm(train_rows, labels[indices], ratios, cost)

    all_indices = np.arange(len(rows))
    margins = np.zeros(len(rows))
    for fold in range(CALIBRATION_FOLDS):
        holdout_indices = np.argsort(labels, kind="stable")[fold::CALIBRATION_FOLDS]
        weights, bias = fit_subset(np.delete(all_indices, holdout_indices))
        margins[holdout_indices] = [
            weights[rows[i]].sum() + bias for i in holdout_indices
        ]
    slope, intercept = fit_platt_scaling(margins, labels)
    weights, bias = fit_subset(all_indices)
    nonzero = np.flatnonzero(weights)
    return LinearModel(
        examples.features[nonzero], slope * weights[nonzero], slope * bias + intercept
    )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = MAX_ROWS_PER_CLASS,
    bytes_per_class: int = MAX_BYTES_PER_CLASS,
    cost: float = 1.0,
) -> LinearModel:
    """Train a quality classifier on ``docs`` and (doc_id, label) ``labels``; 1 means high quality.

    Each class is capped at ``rows_per_class`` documents and ``bytes_per_class`` bytes of text. See
    ``labelled.fit_on_sample`` for sampling and the handling of null and duplicate labels. If there
    are no labeled documents, every score is 0.5.
    """

    def fit(texts: pa.Array, classes: np.ndarray) -> LinearModel:
        return fit_naive_bayes_svm(build_examples(texts, classes, features, 2), cost)

    return fit_on_sample(docs, labels, fit, rows_per_class, bytes_per_class)


def score_quality(docs: DataFrame, model: LinearModel) -> DataFrame:
    """Add a ``score`` column from 0 to 1, where higher means better quality, without a shuffle.

    The score depends only on the full text, so IDs and duplicate rows do not affect it. Null or
    empty text is scored from the bias alone. Empty input returns an empty result.
    """
    return with_score(docs, model, features)


register_pickle_by_value(__name__)
