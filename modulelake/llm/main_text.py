"""Extract the main text of web pages with boosted trees over DOM nodes.

The model predicts the log-odds that each node's subtree contains main text. Classifying nodes
independently could keep a paragraph inside a discarded sidebar, so each page is decoded jointly:
the result is the most likely labeling in which every kept node has a kept parent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from modulelake.llm.batches import text_or_empty, with_computed_columns
from modulelake.llm.boosting import BoostedTrees, fit_trees
from modulelake.llm.dom import DomForest, node_features
from modulelake.llm.practice_pages import generate_synthetic_pages
from modulelake.sources.records import register_pickle_by_value

MAX_TRAINING_PAGES = 1500
MAX_TRAINING_BYTES = 16 << 20


def fit_node_classifier(forest: DomForest) -> BoostedTrees:
    """Train a classifier for nodes that contain main text. Nodes without any text are excluded."""
    if not (has_text := forest.below(forest.chars) > 0).any():
        raise ValueError("the training pages hold no text")
    has_main_text = forest.below(forest.chars * forest.label) > 0
    return fit_trees(
        node_features(forest)[:, has_text].copy(order="C"), has_main_text[has_text]
    )


def fit_extractor(
    labeled_pages: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> BoostedTrees:
    """Train on pages whose ``html`` marks the main text with ``dom.LABEL_ATTRIBUTE``.

    Training runs in a single task on the ``max_pages`` pages with the lowest hashes, skipping any
    page that would exceed the ``max_bytes`` budget.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages, remaining_bytes = [], max_bytes
        for batch in batches:
            for html in batch["html"].to_pylist():
                if len(html) <= remaining_bytes:
                    pages.append(html)
                    remaining_bytes -= len(html)
        model = fit_node_classifier(DomForest(pages))
        yield pa.record_batch(
            {name: [value] for name, value in model._asdict().items()}
        )

    pages = labeled_pages.select(text_or_empty("html").alias("html"))
    sample = pages.withColumn("rank", xxhash64("html")).orderBy("rank").limit(max_pages)
    field_types = {"features": "BIGINT", "thresholds": "DOUBLE", "leaves": "DOUBLE"}
    schema = ", ".join(
        f"{name} ARRAY<ARRAY<{dtype}>>" for name, dtype in field_types.items()
    )
    model_rows = sample.mapInArrow(fit_partition, schema).collect()
    if not model_rows:
        raise ValueError("there are no training pages")
    return BoostedTrees(*model_rows[0])


def decode(parent: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
    """Return the node mask that maximizes total log-odds while keeping each kept node's parent.

    Parents must precede their children. A node's score is its own log-odds plus the positive
    scores of its children; a node that scores exactly zero is dropped.
    """
    parents = parent.tolist()
    scores = log_odds.tolist()
    for node in reversed(range(len(parents))):
        if scores[node] > 0 and parents[node] != node:
            scores[parents[node]] += scores[node]
    keep_mask = [score > 0 for score in scores]
    for node, parent_node in enumerate(parents):
        keep_mask[node] &= keep_mask[parent_node]
    return np.array(keep_mask, bool)


def predict_main_texts(pages: list[str], model: BoostedTrees) -> list[str]:
    """Return each page's main text, collapsing whitespace and block boundaries to single spaces."""
    forest = DomForest(pages)
    has_text = forest.below(forest.chars) > 0
    keep_mask = decode(forest.parent, model.log_odds(node_features(forest)) * has_text)
    nodes = np.flatnonzero(keep_mask & (forest.chars > 0))
    starts_block = np.diff(forest.block[nodes], prepend=-1) != 0
    fragments = [[] for _ in pages]
    for node, page, is_start in zip(
        nodes.tolist(), forest.page[nodes].tolist(), starts_block.tolist()
    ):
        fragments[page] += " " * is_start, forest.texts[node]
    return [" ".join("".join(texts).split()) for texts in fragments]


def extract_main_text(pages: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """Add a ``text`` column with the headline and article from ``html``, without a shuffle.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and reader comments are
    excluded. Character references are decoded, and blocks are joined with a single space. If
    ``model`` is omitted, one is trained on ``generate_synthetic_pages``, so a page's text never
    depends on other rows.

    Null or empty pages, and pages without an article, produce an empty string. Malformed HTML is
    parsed on a best-effort basis, with no length or depth limit. IDs and duplicate rows do not
    affect the result, and empty input returns an empty result.
    """
    model = model or fit_extractor(
        generate_synthetic_pages(pages.sparkSession, MAX_TRAINING_PAGES)
    )

    def extract(htmls: pa.Array) -> tuple[list[str]]:
        return (
            predict_main_texts(
                [html.decode(errors="replace") for html in htmls.to_pylist()], model
            ),
        )

    return with_computed_columns(
        pages, "text STRING", lambda: extract, text="html", slice_bytes=2 << 20
    )


register_pickle_by_value(__name__)
