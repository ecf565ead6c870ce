"""Helpers for building small synthetic corpora, and reference implementations for operator tests."""

import os
import random
import string
from functools import cache
from pathlib import Path

import duckdb
from pyspark.sql.functions import create_map, lit
from tokenizers import Tokenizer

from modulelake.llm.tokens import DEFAULT_TOKENIZER
from modulelake.plain_sql import statement

DOCS_SCHEMA = "doc_id BIGINT, text STRING"

# Names that collide with the operators' temporary columns, plus one that requires quoting.
CLASHING_COLUMNS = (
    "_outputs _repeats _row _digest _earlier _original owner high first row a.b".split()
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def random_text(rng: random.Random, num_words: int) -> str:
    syllables = "ba de ki lo mu na pé ro su ti".split()
    lengths = (rng.randint(1, 3) for _ in range(num_words))
    return " ".join("".join(rng.choices(syllables, k=length)) for length in lengths)


def make_df(spark, rows, schema: str = DOCS_SCHEMA):
    return spark.createDataFrame(rows, schema).coalesce(3)


def with_clashing_columns(df):
    return df.withColumns(
        {name: create_map(lit("own"), lit(name)) for name in CLASHING_COLUMNS}
    )


def assert_clashing_columns_kept(rows) -> None:
    assert all(row[name] == {"own": name} for row in rows for name in CLASHING_COLUMNS)


@cache
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )


def library_ids(text: str | None) -> list[int]:
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids


def run_duckdb_query(data_dir: str, query_name: str) -> list[dict]:
    """Run the named query's SQL in DuckDB and return the rows as dicts."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = connection.sql(statement(query_name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
