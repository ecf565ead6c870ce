"""Shared utilities for the text classifiers: bounded training samples and feature hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from modulelake.llm.batches import (
    Broadcast,
    releasing_memory,
    slice_by_bytes,
    text_or_empty,
    with_computed_columns,
)
from modulelake.llm.hashing import PRIME64_1, PRIME64_2, PRIME64_3
from modulelake.llm.words import lengths_to_offsets, sorted_unique
from modulelake.operators.skew import skew_join, union_all
from modulelake.scratch import materialize
from modulelake.sources.records import register_pickle_by_value

FEATURE_BITS = 24
MAX_ROWS_PER_CLASS = 2_500
MAX_BYTES_PER_CLASS = 16 << 20

_FEATURE_MASK = (1 << FEATURE_BITS) - 1

# Maps an array of binary texts to pairs of parallel arrays: (row indices, feature ids).
type Featurizer = Callable[[pa.Array], Iterable[tuple[np.ndarray, np.ndarray]]]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def hash_features(symbols: np.ndarray, namespace: int) -> np.ndarray:
    """Hash uint64 symbols to feature ids, using a different salt for each ``namespace``."""
    return (
        (symbols + namespace * PRIME64_3 % 2**64) * PRIME64_1 >> 64 - FEATURE_BITS
    ).view(np.int64)


def hash_ngrams(
    rows: np.ndarray, symbols: np.ndarray, offsets: tuple[int, ...], namespace: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each symbol together with the symbols at the given ``offsets`` in the same text."""
    max_offset = max(offsets, default=0)
    count = max(len(symbols) - max_offset, 0)
    combined = symbols[:count]
    for offset in offsets:
        combined = combined * PRIME64_2 + symbols[offset : offset + count]
    same_text = rows[:count] == rows[max_offset:] if max_offset else slice(None)
    return rows[:count][same_text], hash_features(combined[same_text], namespace)


class SparseExamples(NamedTuple):
    """Labelled examples with binary features in compressed sparse row (CSR) layout.

    Example ``i`` has the features ``features[columns[offsets[i]:offsets[i + 1]]]``.
    """

    features: np.ndarray
    columns: np.ndarray
    offsets: np.ndarray
    labels: np.ndarray

    def rows(self) -> list[np.ndarray]:
        return np.split(self.columns, self.offsets[1:])[:-1]


class LinearModel(NamedTuple):
    """A linear model whose log-odds are the bias plus the weights of the features in a text.

    ``features`` holds the feature ids in sorted order.
    """

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scorer(self, featurize: Featurizer) -> Callable[[pa.Array], tuple[np.ndarray]]:
        # A small prefilter table rules out most features before the exact lookup.
        prefilter = np.zeros(1 << FEATURE_BITS - 5, bool)
        prefilter[self.features >> 5] = True
        column_by_feature = np.zeros(1 << FEATURE_BITS, np.int32)
        column_by_feature[self.features] = np.arange(1, len(self.features) + 1)
        weights = np.append(0, self.weights)

        def score(texts: pa.Array) -> tuple[np.ndarray]:
            packed_pairs = []
            for rows, features in featurize(texts):
                candidates = np.flatnonzero(prefilter[features >> 5])
                packed_pairs.append(
                    rows[candidates] << FEATURE_BITS
                    | column_by_feature[features[candidates]]
                )
            pairs = sorted_unique(np.concatenate(packed_pairs))
            weight_sums = np.bincount(
                pairs >> FEATURE_BITS, weights[pairs & _FEATURE_MASK], len(texts)
            )
            return (sigmoid(weight_sums + self.bias),)

        return score


def build_examples(
    texts: pa.Array, labels: np.ndarray, featurize: Featurizer, min_doc_freq: int
) -> SparseExamples:
    """Build sparse binary examples from the features found in at least ``min_doc_freq`` texts."""
    batches = []
    for batch_slice in slice_by_bytes(texts):
        pairs = [
            rows << FEATURE_BITS | features
            for rows, features in featurize(texts[batch_slice])
        ]
        pairs = sorted_unique(np.concatenate(pairs))
        sizes = np.bincount(
            pairs >> FEATURE_BITS, minlength=batch_slice.stop - batch_slice.start
        )
        batches.append(
            ((pairs & _FEATURE_MASK).astype(np.int32), lengths_to_offsets(sizes))
        )
    sorted_ids = np.sort(
        np.concatenate([np.empty(0, np.int32), *(ids for ids, _ in batches)])
    )
    shifted_ids = sorted_ids[min_doc_freq - 1 :]
    features = sorted_unique(shifted_ids[shifted_ids == sorted_ids[: len(shifted_ids)]])
    column_by_feature = np.zeros(1 << FEATURE_BITS, np.int32)
    column_by_feature[features] = np.arange(1, len(features) + 1)
    columns = [np.empty(0, np.int32)]
    sizes = [np.empty(0, np.int64)]
    for ids, offsets in batches:
        ids = column_by_feature[ids]
        in_vocabulary = np.flatnonzero(ids)
        columns.append(ids[in_vocabulary] - 1)
        sizes.append(np.diff(np.searchsorted(in_vocabulary, offsets)))
    return SparseExamples(
        features,
        np.concatenate(columns),
        lengths_to_offsets(np.concatenate(sizes)),
        labels,
    )


def fit_on_sample(
    docs: DataFrame,
    labels: DataFrame,
    fit: Callable[[pa.Array, np.ndarray], LinearModel],
    rows_per_class: int,
    bytes_per_class: int,
) -> LinearModel:
    """Run ``fit(texts, labels)`` in one task, on a bounded sample of the labelled documents.

    ``labels`` has the columns (doc_id, label). Labels other than 0 and 1, and labels without a
    matching document, are ignored. An id with both labels counts as 1, and an id with several
    texts uses the lexicographically smallest. The sample is the ``rows_per_class`` ids of each
    label with the lowest hashes, taken in hash order and skipping texts that would exceed
    ``bytes_per_class``, so it does not depend on the partitioning.
    """
    valid_labels_df = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    ranked_df = materialize(
        skew_join(
            valid_labels_df, docs.select("doc_id").distinct(), ["doc_id"], "left_semi"
        ).selectExpr("doc_id", "INT(label) AS label", "xxhash64(doc_id) AS rank"),
        "labels",
    )
    sampled_ids_df = union_all(
        ranked_df.filter(col("label") == label).orderBy("rank").limit(rows_per_class)
        for label in (0, 1)
    )
    sample_df = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(sampled_ids_df), "doc_id")
        .groupBy("rank", "label")
        .agg(F.min("text").cast("binary").alias("text"))
    )

    @releasing_memory
    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = []
        sample_labels = []
        remaining_bytes = [bytes_per_class] * 2
        for batch in batches:
            for text, label in zip(
                batch["text"].to_pylist(), batch["label"].to_pylist()
            ):
                if len(text) <= remaining_bytes[label]:
                    remaining_bytes[label] -= len(text)
                    texts.append(text)
                    sample_labels.append(label)
        model = fit(pa.array(texts, pa.binary()), np.array(sample_labels, np.int64))
        yield pa.record_batch(
            {name: [value] for name, value in model._asdict().items()}
        )

    schema = "features ARRAY<INT>, weights ARRAY<DOUBLE>, bias DOUBLE"
    sorted_df = sample_df.repartition(1).sortWithinPartitions("rank")
    features, weights, bias = sorted_df.mapInArrow(fit_partition, schema).first() or (
        [],
        [],
        0.0,
    )
    return LinearModel(
        np.array(features, np.int32), np.array(weights, np.float64), bias
    )


def with_score(docs: DataFrame, model: LinearModel, featurize: Featurizer) -> DataFrame:
    """Add a ``score`` column for each text. The hash space bounds the broadcast model's size."""
    broadcast_model = Broadcast(docs.sparkSession, model)
    return with_computed_columns(
        docs, "score DOUBLE", lambda: broadcast_model.load().scorer(featurize)
    )


register_pickle_by_value(__name__)
