import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from modulelake.llm.queries import token_counts
from modulelake.llm.tokens import Encoder, count_tokens, load_vocabulary
from tests.llm.support import (
    assert_clashing_columns_kept,
    make_df,
    library_ids,
    random_text,
    with_clashing_columns,
)
from tests.support import read_rows, collect_sorted

EDGE_CASE_TEXTS = [
    "",
    " \t\n",
    "It's THEY'LL ''s 'sx ?'re",
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|><|endoftext|>\u0338",
    "e\u0301 \u0301e ΟΔΟΣ İstanbul ẞ ǅ ſ µ",
    "12345 ½² ٣ x\x1cy\x85z w\u3000v\u200bu\x00t",
    "a" * 101 + " " + "!" * 64 + " " + "ha" * 33,
    "没有空格的文字😀😀 한국어",
]


def assert_matches_reference_encoder(encoder, texts):
    batch = pa.array([text.encode() for text in texts], pa.binary())
    expected = list(map(library_ids, texts))
    assert [ids.tolist() for ids in encoder.encode(batch)] == expected
    assert encoder.count(batch).tolist() == list(map(len, expected))


@pytest.mark.parametrize("remembered_bytes", [0, 1 << 20])
def test_edge_case_texts_match_reference_encoder(remembered_bytes):
    encoder = Encoder(load_vocabulary(), remembered_bytes)
    for texts in [*([text] for text in EDGE_CASE_TEXTS), EDGE_CASE_TEXTS]:
        assert_matches_reference_encoder(encoder, texts)


def test_latin_characters_match_reference_encoder():
    texts = [
        f"{char} a{char}b 1{char}{char}. .{char}" for char in map(chr, range(0x250))
    ]
    assert_matches_reference_encoder(Encoder(load_vocabulary()), texts)


@given(st.lists(st.text() | st.text("ab'S 1.é<|"), min_size=1, max_size=6))
@settings(deadline=None, max_examples=80)
def test_arbitrary_texts_match_reference_encoder(texts):
    assert_matches_reference_encoder(Encoder(load_vocabulary()), texts)


def test_counts_edge_case_rows_without_truncation(spark):
    rng = random.Random(7)
    texts = [
        None,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        random_text(rng, 60_000),
        random_text(rng, 5000).replace(" ", ""),
    ]
    docs = with_clashing_columns(make_df(spark, [(None, text) for text in texts]))
    result = count_tokens(docs.withColumn("n_tokens", lit("replaced"))).collect()
    assert [(row.n_bytes, row.n_tokens) for row in result] == [
        (len((text or "").encode()), len(library_ids(text))) for text in texts
    ]
    assert_clashing_columns_kept(result)
    assert count_tokens(make_df(spark, [])).collect() == []


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="supported"):
        load_vocabulary(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


def test_token_counts_query_matches_reference_encoder(spark, data_dir):
    rows = read_rows(data_dir, "documents")
    counts = [(row["doc_id"], len(library_ids(row["text"]))) for row in rows]
    expected = sorted((doc_id, count, count > 2048) for doc_id, count in counts)
    assert collect_sorted(token_counts(spark, data_dir).drop("n_bytes")) == expected
