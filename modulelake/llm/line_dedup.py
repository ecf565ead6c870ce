"""Incrementally remove lines that already appear in an earlier document.

Previously seen lines are stored as 128-bit hashes in leveled, sorted runs. All runs share the same
bucketing, so only the incoming batch is shuffled for the sort-merge join with each run.
"""

from __future__ import annotations

import itertools
import math
import string
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    expr,
    left,
    length,
    lit,
    posexplode_outer,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from modulelake.llm.batches import doc_id_sort_key, text_or_empty, unique_column_name
from modulelake.operators.skew import union_all
from modulelake.scratch import materialize, materialize_with_metrics
from modulelake.store import Store

MIN_CHARS = 10
WHITE_SPACE = " \t\n\v\f\r"

# Each bucket is sorted and merged by a single task, so keep it under roughly 200 MB.
LINES_PER_BUCKET = 8_000_000

_HASH_COLUMNS = ["high", "low"]
_RUN_SCHEMA = "high BIGINT, low BIGINT, owner BIGINT"


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _text_hash() -> Column:
    """Hash the text to distinguish rows that share a document ID."""
    return xxhash64(text_or_empty())


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return (owner, text_hash, line_no, high, low) per trimmed line of at least ``min_chars``."""
    lines = docs.select(
        doc_id_sort_key().alias("owner"),
        _text_hash().alias("text_hash"),
        _split_lines().alias("lines"),
    ).select("owner", "text_hash", posexplode_outer("lines").alias("line_no", "line"))
    trimmed = btrim("line", lit(WHITE_SPACE))
    return (
        lines.filter(length(left(trimmed, lit(min_chars))) == min_chars)
        .withColumn(
            "key", translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
        )
        .selectExpr(
            "owner",
            "text_hash",
            "line_no",
            "xxhash64(key) AS high",
            "xxhash64(1, key) AS low",
        )
    )


def _remove_duplicate_lines(
    docs: DataFrame, lines: DataFrame, line_owners: DataFrame
) -> DataFrame:
    """Remove from each document the ``lines`` that ``line_owners`` does not assign to it.

    Both join keys include the document ID, so very common lines do not cause data skew.
    """
    temp_column = unique_column_name(docs, "_repeats")
    duplicates = (
        lines.join(line_owners, [*_HASH_COLUMNS, "owner"], "left_anti")
        .groupBy("owner", "text_hash")
        .agg(collect_set("line_no").alias("numbers"))
        .select(struct("*").alias(temp_column))
    )
    matched = col(temp_column)
    join_condition = (doc_id_sort_key() == matched["owner"]) & (
        _text_hash() == matched["text_hash"]
    )
    dropped_indices = coalesce(matched["numbers"], array().cast("array<int>"))

    def rebuild_text(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), size(lines) - 1), dropped_indices)
        return array_join(transform(kept_indices, lambda i: lines[i]), "\n")

    # Hash the small line-number arrays and stream the texts; a sort-merge join would sort the texts.
    joined = docs.join(duplicates.hint("shuffle_hash"), join_condition, "left")
    deduped_text = transform(array(_split_lines()), rebuild_text)[0]
    return joined.withColumns(
        {
            "n_lines": size(_split_lines()).cast("long"),
            "n_dropped": size(dropped_indices).cast("long"),
            "text": when(matched.isNull(), text_or_empty()).otherwise(deduped_text),
        }
    ).drop(temp_column)


def choose_num_buckets(spark: SparkSession, lines: int) -> int:
    """Return the bucket count for an index of ``lines`` lines, at least the shuffle partition count."""
    min_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return min(max(math.ceil(lines / LINES_PER_BUCKET), min_buckets), max_buckets)


class LineIndex:
    """Index mapping each line hash seen so far to the first document that contained it.

    Each batch adds a run at level 0, and ``fan_in`` runs at one level are compacted into a single
    run at the next, so the run count grows logarithmically with the batch count. If ``root`` is
    set, the index persists across applications. A run is visible only after it is committed.
    ``buckets`` is fixed at creation and defaults to the session's shuffle partition count; use
    ``choose_num_buckets`` to derive it from the expected final size of the index.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        fan_in: int = 3,
        buckets: int | None = None,
    ) -> None:
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self._spark = spark
        self._store = Store(spark, root)
        self._fan_in = fan_in
        self._buckets = self._store.mark(
            "buckets", buckets or choose_num_buckets(spark, 0)
        )

    @property
    def runs(self) -> dict[str, int]:
        """Mapping from each active run's name to its level."""
        return self._store.mark("runs", {})

    def dedup(self, docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
        """Deduplicate a new batch like ``dedup_lines``, also removing lines from earlier batches.

        A line remains owned by the document that introduced it, so retrying a batch after a
        failure is idempotent.
        """
        lines = materialize(_hash_lines(docs, min_chars), "lines")
        return _remove_duplicate_lines(docs, lines, self.add(lines))

    def add(self, lines: DataFrame) -> DataFrame:
        """Write the (high, low) hashes not indexed under another ``owner`` and return the new run."""
        self.compact()
        line_owners = lines.groupBy(*_HASH_COLUMNS).agg(F.min("owner").alias("owner"))
        with self._opened(list(self.runs)) as runs:
            for run in runs:
                seen = run.toDF("seen_high", "seen_low", "seen_owner").hint("merge")
                is_duplicate = expr(
                    "high = seen_high AND low = seen_low AND owner <> seen_owner"
                )
                line_owners = line_owners.join(seen, is_duplicate, "left_anti")
            name = self._write(line_owners.repartition(self._buckets, *_HASH_COLUMNS))
        self._commit(self.runs | {name: 0})
        return self._read(name)

    def compact(self) -> None:
        """Compact each full level into one run at the next level. Old run files are not deleted."""
        for level in itertools.count():
            if level > max(self.runs.values(), default=0):
                return
            level_runs = [
                name for name, run_level in self.runs.items() if run_level == level
            ]
            if len(level_runs) >= self._fan_in:
                hashes = self._read(*level_runs).repartition(
                    self._buckets, *_HASH_COLUMNS
                )
                merged_run = self._write(hashes.dropDuplicates(_HASH_COLUMNS))
                other_runs = {
                    name: self.runs[name]
                    for name in self.runs
                    if name not in level_runs
                }
                self._commit(other_runs | {merged_run: level + 1})

    def _path(self, name: str) -> str:
        return f"{self._store.root}/runs/{name}"

    def _read(self, *names: str) -> DataFrame:
        return self._spark.read.schema(_RUN_SCHEMA).parquet(*map(self._path, names))

    def _write(self, hashes: DataFrame) -> str:
        """Write a new run. Input with one partition per bucket yields one sorted file per bucket."""
        name = f"line_run_{uuid.uuid4().hex}"
        bucketed_writer = hashes.write.bucketBy(self._buckets, *_HASH_COLUMNS).sortBy(
            *_HASH_COLUMNS
        )
        bucketed_writer.saveAsTable(name, "parquet", path=self._path(name))
        self._spark.sql(f"DROP TABLE {name}")
        return name

    @contextmanager
    def _opened(self, names: list[str]) -> Iterator[list[DataFrame]]:
        """Temporarily register runs as tables, since Spark reads bucketing only from the catalog."""
        try:
            for name in names:
                self._spark.sql(
                    f"CREATE TABLE IF NOT EXISTS {name} ({_RUN_SCHEMA}) USING parquet "
                    f"CLUSTERED BY (high, low) SORTED BY (high, low) INTO {self._buckets} BUCKETS "
                    "LOCATION {path}",
                    path=self._path(name),
                )
            yield [self._spark.table(name) for name in names]
        finally:
            for name in names:
                self._spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _commit(self, runs: dict[str, int]) -> None:
        with self._store.transaction() as txn:
            txn.mark("runs", runs)
            txn.mark("buckets", self._buckets)


def dedup_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, batches: int = 4
) -> DataFrame:
    """Keep each line only in the document with the smallest ``doc_id`` that contains it.

    Text is split on line feeds. Comparison ignores surrounding ASCII whitespace and ASCII case,
    and lines shorter than ``min_chars`` code points are always kept. Every input row is returned
    with its deduplicated ``text``, ``n_lines`` (the original line count) and ``n_dropped``.

    Documents are added to a new ``LineIndex``, sized for their line count, in ``batches`` ascending
    ID ranges. The number of batches does not affect the result.

    Null text counts as one empty line and is returned as an empty string. Repeats of a line within
    its first document are all kept. Rows with the same ID count as one document, and rows with a
    null ID count as one document that sorts last. Text is never truncated. Empty input returns an
    empty result.
    """
    quantiles = ", ".join(f"{(i + 1) / batches}D" for i in range(batches))
    lines, metrics = materialize_with_metrics(
        _hash_lines(docs, min_chars),
        "lines",
        bounds=f"approx_percentile(owner, array({quantiles}), 100)",
        count="count(*)",
    )
    spark = docs.sparkSession
    index = LineIndex(spark, buckets=choose_num_buckets(spark, metrics["count"]))
    new_runs = []
    boundaries = [None, *sorted(set((metrics["bounds"] or [])[:-1])), None]
    for lower, upper in itertools.pairwise(boundaries):
        batch = lines if lower is None else lines.filter(col("owner") > lower)
        new_runs.append(
            index.add(batch if upper is None else batch.filter(col("owner") <= upper))
        )
    return _remove_duplicate_lines(docs, lines, union_all(new_runs))
