"""Fingerprint texts by their closed syncmers (Edgar, 2021), using only native Spark expressions.

A k-mer is a sequence of ``k`` consecutive words. It is a closed syncmer if its first or last s-mer
has the minimum hash of all its s-mers. Selection depends only on the k-mer itself, so a passage has
the same anchors wherever it occurs. About 2 in ``k - s + 1`` k-mers are selected, at most ``k - s``
positions apart, so texts that share ``2 * k - s`` consecutive words share an anchor.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_repeat,
    concat,
    expr,
    get,
    inline_outer,
    least,
    lit,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from modulelake.llm.batches import text_or_empty
from modulelake.operators.skew import skew_join

K, S = 5, 2

# Thai, Lao, Myanmar, Khmer, kana and ideographs are written without spaces.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u109F\u1780-\u17FF\u2E80-\u9FFF"
# In those scripts each character counts as a word. Other words are split every 24 code points.
WORD_PATTERN = rf"[^\x00-\x20{_UNSPACED_SCRIPT_RANGES}]{{1,24}}|[^\x20\x09-\x0D]"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    If inlined in a lambda, ``value`` would be re-evaluated for every array element.
    """
    return transform(array(value), body)[0]


def _run(values: Column, start: Column, length: int) -> list[Column]:
    return [
        get(values, start + offset if offset else start) for offset in range(length)
    ]


def _window_starts(values: Column, length: int) -> Column:
    return sequence(lit(0), size(values) - length)


def anchors(text: Column, k: int = K, s: int = S) -> Column:
    """Return the closed syncmers of a text, in order, as an array of (position, hash).

    ``position`` is the word offset of the k-mer. Both ends are padded with ``k - s`` zeros so that
    anchors cover every word, even in a short text; the first position may therefore be negative.
    A tie for the minimum s-mer also qualifies. A text without words has no anchors.
    """
    if not 0 < s <= min(k // 2, k - 2):
        raise ValueError("s must be positive, at most half of k and at most k - 2")
    padding = array_repeat(lit(0).cast("long"), k - s)

    def select_syncmers(symbols: Column, smers: Column) -> Column:
        def is_closed(start: Column) -> Column:
            first, *inner, last = _run(smers, start, k - s + 1)
            return least(first, last) <= (least(*inner) if inner[1:] else inner[0])

        def build_anchor(start: Column) -> Column:
            kmer_hash = xxhash64(*_run(symbols, start, k))
            return struct((start - (k - s)).alias("position"), kmer_hash.alias("hash"))

        return transform(F.filter(_window_starts(symbols, k), is_closed), build_anchor)

    def extract_anchors(symbols: Column) -> Column:
        smers = transform(
            _window_starts(symbols, s), lambda start: xxhash64(*_run(symbols, start, s))
        )
        syncmers = _let(
            smers, lambda bound_smers: select_syncmers(symbols, bound_smers)
        )
        return when(size(symbols) > 2 * (k - s), syncmers).otherwise(array())

    word_hashes = transform(
        regexp_extract_all(text, lit(WORD_PATTERN), 0), lambda word: xxhash64(word)
    )
    return _let(concat(padding, word_hashes, padding), extract_anchors)


def fingerprint_documents(docs: DataFrame, k: int = K, s: int = S) -> DataFrame:
    """Add ``anchors``, ``sketch`` and ``fingerprint`` columns, without a shuffle.

    The sketch holds the distinct upper 32 bits of the anchor hashes, in order of first occurrence,
    and the fingerprint is the sketch as space-separated hex. Rows are processed independently, so
    ids and duplicates have no effect, and identical texts have identical fingerprints. A null, empty
    or blank text has an empty fingerprint. Texts are never truncated. Empty input returns an empty
    result.
    """
    truncated_hashes = transform(
        "anchors", lambda anchor: shiftrightunsigned(anchor["hash"], 32)
    )
    return (
        docs.withColumn("anchors", anchors(text_or_empty(), k, s))
        .withColumn("sketch", array_distinct(truncated_hashes))
        .withColumn(
            "fingerprint", array_join(transform("sketch", lambda x: F.hex(x)), " ")
        )
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard index of two sketches, from 0 to 1. Two empty sketches score 1."""
    total_size = size(left) + size(right)
    return _let(
        size(array_intersect(left, right)),
        lambda n_shared: when(total_size == 0, 1.0).otherwise(
            n_shared / (total_size - n_shared)
        ),
    )


def _periodic_runs(fingerprinted: DataFrame) -> DataFrame:
    """Encode each anchor's positions in a document as evenly spaced runs of (start, step, n)."""
    over_clause = "OVER (PARTITION BY doc_id, hash ORDER BY position)"
    gaps = f"position - lag(position) {over_clause}, lead(position) {over_clause} - position"
    return (
        fingerprinted.select("doc_id", inline_outer("anchors"))
        .distinct()
        .selectExpr("*", f"coalesce({gaps}, 1) AS step")
        .selectExpr("*", f"step <> lag(step) {over_clause} AS breaks")
        .selectExpr("*", f"count_if(breaks) {over_clause} AS run")
        .groupBy("doc_id", "hash", "run", "step")
        .agg(expr("min(position) AS start"), expr("INT(count(*)) AS n"))
        .select("doc_id", "hash", struct("start", "step", "n").alias("run"))
    )


def align_pairs(pairs: DataFrame, fingerprinted: DataFrame) -> DataFrame:
    """Locate the text shared by the two documents of each (doc_id, other_id) pair.

    Shared anchors are grouped by ``shift``, their word position in the other document minus that in
    the first. Each group reports ``n_anchors`` and their ``first_position`` and ``last_position`` in
    the first document. Every anchor occurrence counts, so a passage that occurs twice gives two
    shifts. Evenly spaced occurrences form a run, and each pair of runs produces one row per shift.
    Pairs are deduplicated; those with a null or unknown id, or no shared anchors, produce no rows.
    """
    runs = _periodic_runs(fingerprinted)
    left_runs = skew_join(
        pairs.select("doc_id", "other_id").distinct(), runs, ["doc_id"]
    )

    # Occurrences (i, j) of two runs have the same shift as (i + di, j + dj), where both runs advance
    # by the same distance. Only the first pair of each such chain is exploded; the rest are counted.
    aligned_steps = "filter(sequence(1, run.n), i -> i = run.n OR BIGINT(i) * run.step % other.step = 0)"
    chain_starts = "sequence(0, IF(i < di, other.n, least(dj, other.n)) - 1)"
    n_remaining = "INT(least((run.n - 1 - i) DIV di, (other.n - 1 - j) DIV dj))"
    return (
        skew_join(
            left_runs, runs.toDF("other_id", "hash", "other"), ["other_id", "hash"]
        )
        .selectExpr("*", f"{aligned_steps}[0] AS di")
        .selectExpr("*", "INT(greatest(BIGINT(di) * run.step DIV other.step, 1)) AS dj")
        .selectExpr("*", "explode(sequence(0, run.n - 1)) AS i")
        .selectExpr("*", f"explode({chain_starts}) AS j")
        .selectExpr(
            "*", "run.start + i * run.step AS position", f"{n_remaining} AS further"
        )
        .groupBy(
            "doc_id",
            "other_id",
            expr("other.start + j * other.step - position AS shift"),
        )
        .agg(
            expr("sum(further + 1) AS n_anchors"),
            expr("min(position) AS first_position"),
            expr("max(position + further * di * run.step) AS last_position"),
        )
    )
