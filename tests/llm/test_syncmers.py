import random
import re
import struct
from collections import defaultdict

import pytest
import xxhash
from pyspark.sql.functions import lit

from modulelake.llm.syncmers import (
    WORD_PATTERN,
    align_pairs,
    fingerprint_documents,
    jaccard_similarity,
)
from tests.llm.support import (
    assert_clashing_columns_kept,
    make_df,
    get_executed_plan,
    random_text,
    with_clashing_columns,
)
from tests.support import collect_sorted


def spark_hash(*values) -> int:
    digest = 42
    for value in values:
        data = value.encode() if isinstance(value, str) else struct.pack("<q", value)
        digest = xxhash.xxh64_intdigest(data, digest)
    return (digest ^ 2**63) - 2**63


def brute_force(text, k, s):
    word_hashes = [spark_hash(word) for word in re.findall(WORD_PATTERN, text or "")]
    symbols = [0] * (k - s) + word_hashes + [0] * (k - s) if word_hashes else []
    for start in range(len(symbols) - k + 1):
        kmer = symbols[start : start + k]
        smers = [spark_hash(*kmer[i : i + s]) for i in range(k - s + 1)]
        if min(smers) in (smers[0], smers[-1]):
            yield start - (k - s), spark_hash(*kmer)


@pytest.mark.parametrize("k, s", [(5, 2), (3, 1), (9, 3)])
def test_anchors_match_brute_force_closed_syncmers(spark, k, s):
    rng = random.Random(2)
    texts = [
        None,
        "",
        " \n",
        "one",
        "one",
        "tie " * 30,
        "没有空格的文字也有锚点",
        "x" * 100,
    ]
    texts += [random_text(rng, num_words) for num_words in (2, 7, 60, 30_000)]
    docs = with_clashing_columns(make_df(spark, [(None, text) for text in texts]))
    result = fingerprint_documents(
        docs.withColumn("sketch", lit("replaced")), k, s
    ).collect()
    assert [list(map(tuple, row.anchors)) for row in result] == [
        list(brute_force(text, k, s)) for text in texts
    ]
    assert [row.fingerprint for row in result[:3]] == ["", "", ""]
    assert len({row.fingerprint for row in result[3:]}) == len(set(texts[3:]))
    positions = [anchor.position for anchor in result[-1].anchors]
    assert (
        max(current - previous for previous, current in zip(positions, positions[1:]))
        <= k - s
    )
    assert_clashing_columns_kept(result)


def test_computes_jaccard_similarity(spark):
    rows = [([], []), ([1], []), ([1, 2], [2, 1]), ([1, 2, 3], [3, 4])]
    pairs = make_df(spark, rows, "one ARRAY<BIGINT>, other ARRAY<BIGINT>")
    assert [
        row[0]
        for row in pairs.select(jaccard_similarity(pairs.one, pairs.other)).collect()
    ] == [
        1,
        0,
        1,
        0.25,
    ]


def test_aligns_shifted_passage_regardless_of_context(spark):
    passage = " ".join(f"shared{i}" for i in range(40))
    prefix, suffix = (
        " ".join(f"{side}{n}" for n in range(25)) for side in ("before", "after")
    )
    docs = make_df(
        spark, [(1, f"{passage} {suffix}"), (2, f"{prefix}\n{passage}"), (3, None)]
    )
    pairs = make_df(
        spark, [(1, 2), (1, 2), (1, 3), (None, 2)], "doc_id BIGINT, other_id BIGINT"
    )
    aligned = align_pairs(pairs, fingerprint_documents(docs))
    ((*pair, shift, n_anchors, first_position, last_position),) = collect_sorted(
        aligned
    )
    assert (pair, shift) == ([1, 2], 25)
    assert n_anchors >= 12 and first_position < 3 and last_position > 32


def test_alignment_counts_every_occurrence_of_repeated_anchors(spark):
    rng = random.Random(3)
    passage = " ".join(f"shared{i}" for i in range(40))
    texts = [f"start {passage} end", f"one {passage} and then {passage} again"]
    texts += [
        "tie " * 30,
        "a b c d e f " * 9,
        "a b c d e f g h " * 7,
        "a b c d e f g " * 5,
    ]
    texts += [" ".join(rng.choices(["tie", "a"], k=200)) for _ in range(2)]
    anchors = [list(brute_force(text, 5, 2)) for text in texts]
    pairs = [
        (doc_id, other_id)
        for doc_id in range(len(texts))
        for other_id in range(len(texts))
    ]
    matches = defaultdict(list)
    for doc_id, other_id in pairs:
        for position, kmer in anchors[doc_id]:
            for other_position in (
                pos for pos, other_kmer in anchors[other_id] if other_kmer == kmer
            ):
                matches[doc_id, other_id, other_position - position].append(position)

    docs = fingerprint_documents(make_df(spark, list(enumerate(texts)) * 2))
    aligned = align_pairs(
        make_df(spark, pairs, "doc_id BIGINT, other_id BIGINT"), docs
    ).collect()
    assert {row.shift for row in aligned if row[:2] == (0, 1)} == {0, 42}
    assert sorted(map(tuple, aligned)) == sorted(
        (*key, len(positions), min(positions), max(positions))
        for key, positions in matches.items()
    )


def test_aligns_long_periodic_texts_without_cross_joining_anchors(spark):
    num_words = 50_000
    docs = fingerprint_documents(
        make_df(spark, [(1, "tie " * num_words), (2, "tie " * num_words)])
    )
    aligned = align_pairs(
        make_df(spark, [(1, 2)], "doc_id BIGINT, other_id BIGINT"), docs
    )
    counts_by_shift = dict(
        aligned.filter("shift <> 0").select("shift", "n_anchors").collect()
    )
    num_kmers = num_words - 4
    assert counts_by_shift == {
        shift: num_kmers - abs(shift)
        for shift in range(1 - num_kmers, num_kmers)
        if shift
    }


def test_fingerprint_plan_has_no_python_udf_or_shuffle(spark):
    empty_df = fingerprint_documents(spark.range(0).selectExpr("STRING(id) AS text"))
    assert empty_df.collect() == []
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(empty_df))
