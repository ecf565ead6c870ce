"""Test data builders and order-insensitive row comparison helpers."""

import io
import json
import sqlite3
import warnings
import zipfile
from collections import Counter
from contextlib import closing
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from modulelake.operators.catalog import list_modules
from modulelake.sources.files import with_content
from modulelake.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "BINARY": pa.binary(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def arrow_table(name: str, rows) -> pa.Table:
    """Build an Arrow input table from tuples or dicts. Dicts may omit columns."""
    fields = [field.split() for field in SCHEMAS[name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[sql_type]) for column, sql_type in fields]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(data_dir: Path, **tables) -> str:
    """Write all input tables as Parquet files. Unspecified tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Query the tables in a data directory with in-process DuckDB."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def make_database(
    tables: dict[str, tuple[str, list]], *statements: str, encoding="UTF-8"
) -> bytes:
    """Build a SQLite file from {table: (column definitions, rows)}, then apply ``statements``."""
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.execute(f"PRAGMA encoding = '{encoding}'")
        connection.execute("PRAGMA page_size = 512")
        for table, (columns, rows) in tables.items():
            connection.execute(f"CREATE TABLE {table} ({columns})")
            for row in rows:
                connection.execute(
                    f"INSERT INTO {table} VALUES ({', '.join('?' * len(row))})", row
                )
        for statement in statements:
            connection.execute(statement)
        connection.commit()
        return connection.serialize()


def make_module_listing(spark, contents: dict[str, bytes]):
    """Build a module listing DataFrame from {module name: file content}."""
    rows = [(f"{name}.SQLite3", content) for name, content in contents.items()]
    return list_modules(spark.createDataFrame(rows, "path STRING, content BINARY"))


def make_archive(*members: tuple[str, bytes], compression=zipfile.ZIP_STORED) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", compression
    ) as archive, warnings.catch_warnings():
        warnings.filterwarnings("ignore", "Duplicate name")
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def collect_sorted(df, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as a list of tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def with_stored_content(store, df):
    """Add a ``content`` column by looking up each row's ``sha256`` in the store."""
    return with_content(store.area.located(df.filter("sha256 IS NOT NULL")))


def read_stored_contents(store) -> list[bytes]:
    """Return the sorted contents of all files in the store's file area, including pending files."""
    return sorted(path.read_bytes() for path in Path(store.root).glob("files/*/*"))


def _normalize_row(row: dict, worded: tuple[str, ...]) -> tuple:
    def normalize_value(name, value):
        if value is None:
            return None
        if name in worded:
            return "some message"
        if name == "lds":
            return json.dumps(json.loads(value), sort_keys=True)
        if isinstance(value, float):
            return round(value, 9)
        return tuple(value) if isinstance(value, list) else value

    return tuple((name, normalize_value(name, value)) for name, value in row.items())


def assert_same_rows(df, expected, worded: tuple[str, ...] = ()) -> None:
    """Assert that column names, column order and rows match, ignoring row order.

    Free-text columns listed in ``worded`` are compared only as null or non-null.
    """
    actual_counts = Counter(
        _normalize_row(row.asDict(), worded) for row in df.collect()
    )
    expected_counts = Counter(_normalize_row(row, worded) for row in expected)
    extra = list((actual_counts - expected_counts).items())
    missing = list((expected_counts - actual_counts).items())
    assert not extra and not missing, f"surplus: {extra[:3]}\nlacking: {missing[:3]}"
