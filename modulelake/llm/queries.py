"""Queries that run each operator on a full table in a data directory and return compact results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modulelake.llm import quality, toxicity
from modulelake.llm.decontamination import find_contamination
from modulelake.llm.line_dedup import dedup_lines
from modulelake.llm.main_text import extract_main_text
from modulelake.llm.packing import pack_documents, explode_pieces
from modulelake.llm.simhash import find_near_duplicate_groups
from modulelake.llm.tables import read_corpus
from modulelake.llm.tokens import count_tokens

CONTEXT_TOKENS = 2048

# Holdout sets: these documents are excluded from each classifier's training and used for evaluation.
TOXICITY_HOLDOUT_FILTER = "crc32(STRING(doc_id)) % 3 <=> 1"
QUALITY_HOLDOUT_FILTER = "crc32(STRING(doc_id)) % 5 <=> 0"


def read_training_labels(
    spark: SparkSession, data_dir: str, column: str, holdout_filter: str
) -> DataFrame:
    """Read one ``labels`` column as (doc_id, label), excluding rows matching ``holdout_filter``."""
    labels = read_corpus(spark, data_dir, "labels").selectExpr(
        "doc_id", f"{column} AS label"
    )
    return labels.filter(f"NOT ({holdout_filter})")


def _to_predictions(
    scored: DataFrame, holdout_filter: str, threshold: float
) -> DataFrame:
    return scored.selectExpr(
        "doc_id",
        f"{holdout_filter} AS held_out",
        "score",
        f"INT(score >= {threshold}D) AS predicted",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts and the SHA-256 of its remaining text."""
    return dedup_lines(read_corpus(spark, data_dir, "documents")).selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest ID in its near-duplicate group."""
    return find_near_duplicate_groups(
        read_corpus(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences and its checksum."""
    docs = read_corpus(spark, data_dir, "documents")
    return explode_pieces(pack_documents(docs, CONTEXT_TOKENS)).drop("token_ids")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on two thirds of the labels."""
    docs = read_corpus(spark, data_dir, "documents")
    labels = read_training_labels(spark, data_dir, "toxic", TOXICITY_HOLDOUT_FILTER)
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    return _to_predictions(scored, TOXICITY_HOLDOUT_FILTER, toxicity.THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on four fifths of the labels."""
    docs = read_corpus(spark, data_dir, "documents")
    labels = read_training_labels(spark, data_dir, "quality", QUALITY_HOLDOUT_FILTER)
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels))
    return _to_predictions(scored, QUALITY_HOLDOUT_FILTER, quality.THRESHOLD)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context length."""
    return count_tokens(read_corpus(spark, data_dir, "documents")).selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word overlap with benchmark items and a hash of the matched item IDs."""
    docs, benchmark = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "BIGINT(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page."""
    return extract_main_text(read_corpus(spark, data_dir, "pages")).selectExpr(
        "page_id", "url", "text", "BIGINT(length(text)) AS n_chars"
    )
