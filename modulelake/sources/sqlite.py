"""Read SQLite files as tables on the executors, from their ``content`` or their ``location``.

Files on a mounted file system are read in place and all others in memory, so no task spills to
local disk. Each table is decoded once. Problems with a file are returned as error rows and never
fail the job.
"""

from __future__ import annotations

import math
import sqlite3
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import closing
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame

from modulelake.layouts import Layout
from modulelake.sources.files import Opener, expand_files
from modulelake.sources.records import register_pickle_by_value

CHUNK_ROWS = 4096

# Aggregate over one column's ``scan_cells`` records: true if the column was read without error.
COLUMN_READABLE_EXPR = "every(record = 'rows')"

_STORAGE_CLASSES = {
    type(None): "null",
    int: "integer",
    float: "real",
    str: "text",
    bytes: "blob",
}
_LIST_TABLES_SQL = """
    SELECT CAST(name AS TEXT) FROM sqlite_master
    WHERE type = 'table' AND substr(name, 1, 7) <> 'sqlite_'
"""
_READ_ERRORS = (sqlite3.Error, ValueError, OverflowError)
_METADATA_SCHEMA = (
    "record STRING, error STRING, table_name STRING, "
    "columns ARRAY<STRUCT<column_name: STRING, ordinal: INT, declared_type: STRING>>"
)

Columns = list[tuple[str, int, str]]
TableReader = Callable[[sqlite3.Connection, str, Columns], Iterable[dict]]


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _connect(opener: Opener, source: bytes | str | None) -> sqlite3.Connection:
    if isinstance(source, str) and source.startswith("file:") and "#" not in source:
        return sqlite3.connect(f"{source}?mode=ro&immutable=1", uri=True)
    with opener.open(source) as file:
        content = bytearray(file.read_buffer())
    if content[18:20] == b"\x02\x02":
        # These header bytes enable WAL mode, which in-memory databases do not support.
        content[18:20] = b"\x01\x01"
    database = sqlite3.connect(":memory:")
    if content:
        database.deserialize(content)
    return database


def _list_columns(database: sqlite3.Connection, table: str) -> Columns:
    cursor = database.execute(f"PRAGMA table_xinfo({_quote_identifier(table)})")
    return [
        (name, index + 1, dtype.upper())
        for index, name, dtype, *_, hidden in cursor
        if hidden != 1
    ]


def _as_text(value: object) -> str | None:
    if isinstance(value, float) and math.isfinite(value):
        digits = format(Decimal(repr(value)), "f")
        return digits if "." in digits else digits + ".0"
    if isinstance(value, bytes):
        return value.hex()
    return None if value is None else str(value)


def _column_as_text(values: Sequence, value_types: set[type]) -> Sequence[str | None]:
    if value_types <= {str, type(None)}:
        return values
    return list(map(str if value_types == {int} else _as_text, values))


def _storage_order_sql(database: sqlite3.Connection, table: str) -> str:
    """Return a FROM clause that scans the table in storage order.

    A WITHOUT ROWID table is stored in its primary key index, so the scan must use that index.
    """
    if database.execute(f"PRAGMA index_info({_quote_identifier(table)})").fetchall():
        for _, index, _, origin, _ in database.execute(
            f"PRAGMA index_list({_quote_identifier(table)})"
        ):
            if origin == "pk":
                return (
                    f"{_quote_identifier(table)} INDEXED BY {_quote_identifier(index)}"
                )
    return f"{_quote_identifier(table)} NOT INDEXED"


def _iter_chunks(
    database: sqlite3.Connection, table: str, names: Iterable[str]
) -> Iterator[list]:
    """Yield columnar chunks of up to ``CHUNK_ROWS`` rows, in storage order."""
    select_exprs, (encoding,) = (
        list(map(_quote_identifier, names)),
        database.execute("PRAGMA encoding").fetchone(),
    )
    if encoding != "UTF-8":
        # SQLite would silently alter malformed UTF-16, so fetch the raw bytes and decode them here.
        select_exprs = [
            f"typeof({name}) = 'text', iif(typeof({name}) = 'text', CAST({name} AS BLOB), {name})"
            for name in select_exprs
        ]
    from_clause = _storage_order_sql(database, table)
    cursor = database.execute(f"SELECT {', '.join(select_exprs)} FROM {from_clause}")
    while rows := cursor.fetchmany(CHUNK_ROWS):
        columns = list(zip(*rows))
        if encoding != "UTF-8":
            columns = [
                [
                    cell.decode(encoding) if is_text else cell
                    for is_text, cell in zip(flags, cells)
                ]
                for flags, cells in zip(columns[::2], columns[1::2])
            ]
        yield columns


def _read_cells(
    database: sqlite3.Connection, table: str, columns: Columns
) -> Iterator[dict]:
    headers = [
        {"column_name": name, "declared_type": dtype} for name, _, dtype in columns
    ]
    try:
        for chunk_index, chunk in enumerate(
            _iter_chunks(database, table, (name for name, *_ in columns))
        ):
            for header, values in zip(headers, chunk):
                value_types = list(map(type, values))
                yield header | {
                    "first_row": chunk_index * CHUNK_ROWS + 1,
                    "storage": [
                        _STORAGE_CLASSES[value_type] for value_type in value_types
                    ],
                    "value": _column_as_text(values, set(value_types)),
                }
    except _READ_ERRORS:
        yield from (header | {"record": "void"} for header in headers)
        raise


def _read_selected_columns(
    wanted: Mapping[str, Sequence[str]],
    database: sqlite3.Connection,
    table: str,
    columns: Columns,
) -> Iterator[dict]:
    # SQLite treats an unknown quoted identifier as a string literal, so select only existing columns.
    existing_columns = {name.lower(): name for name, *_ in reversed(columns)}
    names = [name for name in wanted.get(table.lower(), ()) if name in existing_columns]
    if not names:
        return
    for chunk in _iter_chunks(
        database, table, (existing_columns[name] for name in names)
    ):
        record = {}
        for name, values in zip(names, chunk):
            value_types = set(map(type, values))
            if bytes in value_types:
                raise ValueError(f"column {name} holds a blob")
            record[f"cells_{name}"] = _column_as_text(values, value_types)
        yield record


def _decode_database(
    opener: Opener, read: TableReader | None, source: bytes | str | None
) -> Iterator[dict]:
    """Yield a 'file' record, then each table's 'rows' records from ``read`` and 'table' record."""
    with closing(_connect(opener, source)) as database:
        try:
            database.execute("PRAGMA trusted_schema = OFF")
            tables = database.execute(_LIST_TABLES_SQL).fetchall()
        except _READ_ERRORS as error:
            yield {"record": "file", "error": str(error)}
            return
        yield {"record": "file"}
        for (table,) in tables:
            metadata = {"record": "table", "table_name": table}
            try:
                metadata["columns"] = _list_columns(database, table)
                for chunk in read(database, table, metadata["columns"]) if read else ():
                    yield {"record": "rows", "table_name": table.lower()} | chunk
            except _READ_ERRORS as error:
                metadata["error"] = str(error)
            yield metadata


def scan_schemas(files: DataFrame, keep: Sequence[str] = ("module",)) -> DataFrame:
    """Return the schema metadata of each file without reading its rows.

    Every scan returns these metadata records. There is one ``record = 'file'`` per file, with an
    ``error`` if its schema can't be read. There is one ``record = 'table'`` per table, with its
    ``columns``, and with an ``error`` if the columns or any requested rows can't be read.
    """
    return expand_files(
        files, partial(_decode_database, Opener(), None), [], keep, _METADATA_SCHEMA
    )


def scan_cells(files: DataFrame, keep: Sequence[str] = ("module",)) -> DataFrame:
    """The outline, plus one ``record = 'rows'`` per cell of every table, whatever its schema.

    Cells are sent as they are read. If their table then fails, a ``record = 'void'`` for each of
    its columns takes them back; ``SOUND_COLUMN`` and ``sound_cells`` heed that.
    """
    schema = (
        f"{_METADATA_SCHEMA}, column_name STRING, declared_type STRING, first_row BIGINT, "
        "storage ARRAY<STRING>, value ARRAY<STRING>"
    )
    common_cols = [*keep, "record", "error", "table_name", "columns", "declared_type"]
    return (
        expand_files(
            files, partial(_decode_database, Opener(), _read_cells), [], keep, schema
        )
        .selectExpr(
            *common_cols,
            "lower(column_name) AS column_name",
            "first_row",
            "posexplode_outer(arrays_zip(storage, value)) AS (step, cell)",
        )
        .selectExpr(*common_cols, "first_row + step AS row_no", "column_name", "cell.*")
    )


def filter_readable_cells(scan_df: DataFrame, failed_df: DataFrame) -> DataFrame:
    """Return the cells from ``scan_cells``, excluding each (module, table_name) in ``failed_df``."""
    keys_df = failed_df.selectExpr("module", "lower(table_name) AS table_name")
    cells_df = scan_df.filter("record = 'rows'")
    return (
        cells_df
        if keys_df.isEmpty()
        else cells_df.join(keys_df, keys_df.columns, "left_anti")
    )


def scan_layouts(
    files: DataFrame, layouts: Sequence[Layout], keep: Sequence[str] = ("module",)
) -> DataFrame:
    """The outline, plus one ``record = 'rows'`` per row of each layout of the file's ``mtype``.

    The struct ``cells`` holds the layout's columns as text, whatever type is declared or stored.
    A blob or malformed text in one of them makes the table unreadable. The rows before it have
    been sent by then, and validation rejects them with their module.
    """
    columns_by_mtype: dict[str, dict[str, list[str]]] = {}
    for layout in layouts:
        columns_by_mtype.setdefault(layout.mtype, {})[layout.table] = layout.columns
    opener = Opener()

    def decode(source: bytes | str | None, mtype: str | None) -> Iterator[dict]:
        return _decode_database(
            opener,
            partial(_read_selected_columns, columns_by_mtype.get(mtype, {})),
            source,
        )

    names = list(dict.fromkeys(name for layout in layouts for name in layout.columns))
    schema = ", ".join(
        [_METADATA_SCHEMA, *(f"cells_{name} ARRAY<STRING>" for name in names)]
    )
    arrays_sql = ", ".join(f"coalesce(cells_{name}, array())" for name in names)
    row_type = ", ".join(f"`{name}`: STRING" for name in names)
    return expand_files(files, decode, ["mtype"], keep, schema).selectExpr(
        *keep,
        "record",
        "error",
        "table_name",
        "columns",
        f"explode_outer(CAST(arrays_zip({arrays_sql}) AS ARRAY<STRUCT<{row_type}>>)) AS cells",
    )


register_pickle_by_value(__name__)
