"""Score toxicity with FTRL-Proximal logistic regression (McMahan et al., 2013).

The features are hashed indicators of unigrams, bigrams and skip-grams. Byte prefixes of longer
words are also features, so the model generalises to forms of an insult not seen in training.
Per-coordinate learning rates fit rare words quickly, and L1 regularisation leaves nearly all
weights at exactly zero, so the broadcast model has only a few hundred weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from modulelake.llm.hashing import uint64_windows, avalanche, hash_words
from modulelake.llm.labelled import (
    MAX_BYTES_PER_CLASS,
    MAX_ROWS_PER_CLASS,
    SparseExamples,
    LinearModel,
    build_examples,
    fit_on_sample,
    hash_ngrams,
    hash_features,
    sigmoid,
    with_score,
)
from modulelake.llm.words import (
    build_byte_mask_table,
    offsets_to_segment_ids,
    split_words,
)
from modulelake.sources.records import register_pickle_by_value

THRESHOLD = 0.7

_WORD_BYTES = build_byte_mask_table(rb"[0-9a-z\x80-\xff]")
_NGRAM_OFFSETS = ((), (1,), (2,), (3,))
_PREFIX_LENGTHS = range(4, 9)
_STEM = len(_NGRAM_OFFSETS)
_RECURRING_STEM = len(_NGRAM_OFFSETS) + 1

# Critical value of the G statistic at p = 0.0001 (one feature in 10,000 reaches it by chance).
_G_TEST_THRESHOLD = 15


class FtrlParams(NamedTuple):
    """FTRL hyperparameters.

    The per-coordinate learning rate is ``alpha / (beta + norm of past gradients)``. Toxic examples
    are the minority class, so each is weighted by ``toxic_importance``.
    """

    epochs: int = 6
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 0.1
    toxic_importance: float = 6.0


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hashed unigrams, bigrams, 1- and 2-skip bigrams, prefix stems and repeated stems."""
    words = split_words(texts, _WORD_BYTES)
    row_ids = offsets_to_segment_ids(words.offsets)
    word_hashes = hash_words(words)
    for feature_type, ngram_offsets in enumerate(_NGRAM_OFFSETS):
        yield hash_ngrams(row_ids, word_hashes, ngram_offsets, feature_type)
    prefixes = uint64_windows(words.data)[words.starts]
    lengths = words.ends - words.starts
    row_stem_keys = []
    for prefix_length in _PREFIX_LENGTHS:
        longer_indices = np.flatnonzero(lengths > prefix_length)
        row_ids = row_ids[longer_indices]
        prefixes = prefixes[longer_indices]
        lengths = lengths[longer_indices]
        stems = hash_features(avalanche(prefixes & 2 ** (8 * prefix_length) - 1), _STEM)
        row_stem_keys.append(row_ids << 32 | stems)
        yield row_ids, stems
    row_stem_keys = np.sort(np.concatenate(row_stem_keys))
    duplicate_keys = row_stem_keys[1:][row_stem_keys[1:] == row_stem_keys[:-1]]
    yield duplicate_keys >> 32, hash_features(
        (duplicate_keys & 0xFFFFFFFF).view(np.uint64), _RECURRING_STEM
    )


def g_test_feature_scales(examples: SparseExamples) -> np.ndarray:
    """Return a scale in [0, 1] per feature, from a G-test of its association with the label.

    A long text has thousands of features that occur almost nowhere else. Without scaling, the
    model would overfit to them before learning the few predictive words.
    """
    n_features = len(examples.features)
    n_examples = len(examples.labels)
    n_toxic = examples.labels.sum()
    toxic_mask = np.repeat(examples.labels == 1, np.diff(examples.offsets))
    doc_freq = np.bincount(examples.columns, minlength=n_features)
    toxic_doc_freq = np.bincount(examples.columns[toxic_mask], minlength=n_features)

    def sum_xlogx(*counts) -> np.ndarray:
        return sum(count * np.log(np.maximum(count, 1)) for count in counts)

    cell_terms = sum_xlogx(
        toxic_doc_freq,
        doc_freq - toxic_doc_freq,
        n_toxic - toxic_doc_freq,
        n_examples - n_toxic - doc_freq + toxic_doc_freq,
        n_examples,
    )
    marginal_terms = sum_xlogx(
        doc_freq, n_examples - doc_freq, n_toxic, n_examples - n_toxic
    )
    return np.clip(2 * (cell_terms - marginal_terms) / _G_TEST_THRESHOLD, 0, 1)


def fit_ftrl(examples: SparseExamples, settings: FtrlParams) -> LinearModel:
    """Fit a model with FTRL-Proximal, one example at a time. The bias has no L1 penalty."""
    bias_index = len(examples.features)
    scales = np.append(g_test_feature_scales(examples), 1)
    rows = [np.append(row, np.int32(bias_index)) for row in examples.rows()]
    sample_weights = np.where(examples.labels, settings.toxic_importance, 1)
    z = np.zeros(bias_index + 1)
    sqrt_n = np.zeros(bias_index + 1)

    def compute_weights(z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(z, -settings.l1, settings.l1) - z
        soft_thresholded[-1] = -z[-1]
        return soft_thresholded / (
            (settings.beta + sqrt_n) / settings.alpha + settings.l2
        )

    rng = np.random.default_rng(0)
    for _ in range(settings.epochs):
        for index in rng.permutation(len(rows)):
            row = rows[index].astype(np.intp)
            row_z = z[row]
            old_sqrt_n = sqrt_n[row]
            row_scales = scales[row]
            row_weights = compute_weights(row_z, old_sqrt_n)
            error = sigmoid((row_weights * row_scales).sum()) - examples.labels[index]
            gradient = sample_weights[index] * error * row_scales
            sqrt_n[row] = new_sqrt_n = np.sqrt(
                old_sqrt_n * old_sqrt_n + gradient * gradient
            )
            z[row] = (
                row_z
                + gradient
                - (new_sqrt_n - old_sqrt_n) / settings.alpha * row_weights
            )
    final_weights = compute_weights(z, sqrt_n) * scales
    nonzero_indices = np.flatnonzero(final_weights[:-1])
    return LinearModel(
        examples.features[nonzero_indices],
        final_weights[nonzero_indices],
        float(final_weights[-1]),
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = MAX_ROWS_PER_CLASS,
    bytes_per_class: int = MAX_BYTES_PER_CLASS,
    settings: FtrlParams = FtrlParams(),
) -> LinearModel:
    """Train a classifier on ``docs`` and the (doc_id, label) rows of ``labels``, where 1 is toxic.

    At most ``rows_per_class`` documents and ``bytes_per_class`` bytes of text are used per label.
    See ``labelled.fit_on_sample`` for the sampling and the handling of null and duplicate labels.
    If no document is labelled, every score is 0.5.
    """

    def fit(texts: pa.Array, classes: np.ndarray) -> LinearModel:
        return fit_ftrl(build_examples(texts, classes, features, 2), settings)

    return fit_on_sample(docs, labels, fit, rows_per_class, bytes_per_class)


def score_toxicity(docs: DataFrame, model: LinearModel) -> DataFrame:
    """Add a ``score`` column in [0, 1], higher for toxic texts, without a shuffle.

    The score depends only on the full text, so ids and duplicate rows do not affect it. A null or
    empty text is scored from the bias alone. Empty input produces empty output.
    """
    return with_score(docs, model, features)


register_pickle_by_value(__name__)
