"""Turn a table of documents into packed training sequences.

Every stage takes (spark, docs, sf_dir) and processes the full output of the previous stage.
``sf_dir`` is the data directory, which also contains ``labels`` and ``benchmark``. All stages but
the last preserve the input schema and update ``n_chars`` when they modify a text. Null and empty
texts get no special handling, so all but one of them are dropped as near duplicates. An empty
input table produces no sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when, xxhash64

from modulelake import build_session
from modulelake.llm import toxicity
from modulelake.llm.decontamination import remove_contamination
from modulelake.llm.line_dedup import dedup_lines
from modulelake.llm.packing import pack_documents, explode_pieces
from modulelake.llm.queries import (
    CONTEXT_TOKENS,
    TOXICITY_HOLDOUT_FILTER,
    read_training_labels,
)
from modulelake.llm.simhash import drop_near_duplicates
from modulelake.llm.tables import read_corpus
from modulelake.scratch import IterationCheckpointer, short_lived


def _apply_text_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator that filters rows or edits text, isolating other columns in a struct."""
    nested_df = docs.select(
        "doc_id", "text", struct("*").withField("text", xxhash64("text"))
    )
    result_df = operator(nested_df.toDF("doc_id", "text", "row"))
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        is_unchanged = xxhash64("text") == col("row.text")
        row = row.withField(
            "n_chars", when(is_unchanged, col("row.n_chars")).otherwise(text_length)
        )
    return result_df.select(row.alias("row")).select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on labelled documents and drop any scoring at or above the threshold."""
    model = toxicity.fit_toxicity(
        docs, read_training_labels(spark, sf_dir, "toxic", TOXICITY_HOLDOUT_FILTER)
    )
    is_clean = col("score") < toxicity.THRESHOLD
    return _apply_text_operator(
        docs, lambda df: toxicity.score_toxicity(df, model).filter(is_clean)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each line only in the first document that contains it. No documents are dropped."""
    return _apply_text_operator(docs, dedup_lines)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that overlap the benchmark and drop mostly contaminated documents."""
    benchmark_df = read_corpus(spark, sf_dir, "benchmark")
    return _apply_text_operator(docs, lambda df: remove_contamination(df, benchmark_df))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its position in a sequence and its token ids."""
    return explode_pieces(pack_documents(docs, CONTEXT_TOKENS))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", keep_one_per_group),
    ("decontamination", cut_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to the shared directory.

    Once a stage is checkpointed, its temporary tables and the previous checkpoint are deleted.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer("stage")
    for _, stage in STAGES:
        with short_lived(spark):
            docs = checkpointer.advance(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir", help="a new Parquet folder")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output_dir)
