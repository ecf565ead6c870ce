"""Tests for stream restarts, crash recovery, and late or out-of-order input."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from modulelake import Store
from modulelake.layouts import ENTRIES
from modulelake.streaming import archives, checks, modules, registry
from modulelake.streaming.runner import start_stream, read_table_stream
from tests.samples import (
    make_registry_document,
    edition,
    timestamp_at_minute,
    make_translation,
)
from tests.support import (
    make_archive,
    arrow_table,
    collect_sorted,
    read_stored_contents,
    write_tables,
)


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Return a function that adds a file to an input table and runs a streaming job through it.

    After each run, the batch's commit file is deleted from Spark's checkpoint to simulate a crash
    just after the commit to the store. The next run therefore starts by replaying that batch.
    """
    input_dir = tmp_path / "data"
    input_dir.mkdir()
    snapshots = arrow_table("registry_snapshots", [(1, make_registry_document(1))])
    pq.write_table(snapshots, input_dir / "registry_snapshots.parquet")

    def run_batch(job, table_name, *rows):
        table_dir = input_dir / f"{table_name}.parquet"
        table_dir.mkdir(exist_ok=True)
        batch_id = len(list(table_dir.iterdir()))
        pq.write_table(arrow_table(table_name, rows), table_dir / f"{batch_id}.parquet")
        result_df = job(spark, str(input_dir), store.root)
        (commits_dir,) = Path(store.root).glob("_streams/*/commits")
        (commits_dir / str(batch_id)).unlink()
        (commits_dir / f".{batch_id}.crc").unlink(missing_ok=True)
        return result_df

    return run_batch


def test_keeps_earliest_fetch_regardless_of_arrival_order(spark, store, deliver):
    def ingest_fetches(*rows):
        manifest_df = deliver(
            registry.stream_registry_manifest, "registry_fetches", *rows
        )
        return collect_sorted(manifest_df, "version", "abr", "fetch_id")

    assert ingest_fetches(
        (1, 1, timestamp_at_minute(5), make_registry_document(1, "STORED")),
        (2, 2, timestamp_at_minute(5), make_registry_document(2, "A", "B")),
        (3, 3, timestamp_at_minute(5), make_registry_document(3, "A")),
        (4, 4, timestamp_at_minute(5), make_registry_document(4, "A")),
        (5, 4, timestamp_at_minute(0), ""),
    ) == [(2, "A", 2), (2, "B", 2), (3, "A", 3), (4, "A", 4)]
    assert ingest_fetches(
        (6, 2, timestamp_at_minute(1), make_registry_document(2, "C")),
        (7, 3, timestamp_at_minute(1), make_registry_document(3)),
        (8, 4, timestamp_at_minute(5), make_registry_document(4, "LATER")),
    ) == [(2, "C", 6), (4, "A", 4)]
    rejected_df = Store(spark, store.root).read(registry.REJECTED)
    assert collect_sorted(rejected_df, "fetch_id", "problem") == [(5, "bad_json")]


def test_deduplicates_unpacked_files_by_content(spark, store, deliver):
    def ingest_archives(*rows):
        files_df = deliver(archives.stream_archive_unpack, "mirror_files", *rows)
        return collect_sorted(files_df, "size", "copies", "archives", "first_url")

    first_zip = make_archive(("x", b"same"), ("y", b"same"))
    assert ingest_archives(
        ("m", 200, first_zip), ("n", 404, first_zip), ("o", 200, b"")
    ) == [(4, 2, 1, "m")]
    second_zip = make_archive(("z", b"same"), ("empty", b""))
    assert ingest_archives(("a", 200, second_zip)) == [(0, 1, 1, "a"), (4, 3, 2, "a")]
    reopened_store = Store(spark, store.root)
    assert read_stored_contents(reopened_store) == [b"", b"same"]
    assert collect_sorted(reopened_store.read(archives.BROKEN), "url") == [("o",)]


def test_validation_uses_latest_file_per_module(spark, store, deliver):
    def ingest_files(*files):
        rows = [
            (f"{name}.SQLite3", timestamp_at_minute(minute), content)
            for name, minute, content in files
        ]
        verdicts_df = deliver(modules.stream_module_verdicts, "module_files", *rows)
        return collect_sorted(verdicts_df, "module", "faulty_tables", "verses")

    first_result = ingest_files(("A", 5, edition("kept")), ("B", 5, make_translation()))
    assert first_result == [("A", [], 3), ("B", [], 3)]
    assert ingest_files(
        ("A", 1, edition("outdated")),
        ("B", 9, make_translation("DROP TABLE books")),
        ("C.plan", 0, b""),
    ) == [("A", [], 3), ("B", ["books"], 0), ("C.plan", None, 0)]
    verses_df = Store(spark, store.root).read(modules.STREAMED_VERSES)
    assert collect_sorted(verses_df, "text") == [(None,), ("beta",), ("kept",)]


def test_duplicate_key_is_counted_once_across_batches(deliver):
    def ingest_verses(*verses):
        rows = [(module, "1", "1", verse, "text") for module, verse in verses]
        return collect_sorted(deliver(checks.stream_verse_checks, "verse_rows", *rows))

    unchanged_row = ("B", 2, 0, 0, True)
    assert ingest_verses(("A", "1"), ("B", None), ("B", None)) == [
        ("A", 1, 0, 0, True),
        unchanged_row,
    ]
    assert ingest_verses(("A", "1.2"), ("A", "3a")) == [
        ("A", 3, 1, 1, False),
        unchanged_row,
    ]
    assert ingest_verses(("A", "01"), ("A", "3a")) == [
        ("A", 5, 2, 1, False),
        unchanged_row,
    ]


def test_validates_string_keys_across_batches(store, tmp_path):
    topics = ["G1", None, "g1", None, "G2", "G1"]
    input_dir = write_tables(
        tmp_path / "data", entry_rows=[("A", topic) for topic in topics]
    )
    checks.start_validation_stream(
        store, read_table_stream(store, input_dir, "entry_rows"), ENTRIES
    ).awaitTermination()
    assert store.mark(f"{ENTRIES.name}.batch") == 2
    assert collect_sorted(store.read(checks.verdict_table_name(ENTRIES))) == [
        ("A", 6, 0, 1, False)
    ]


def test_stream_limits_batch_size_and_reads_appended_rows(store, tmp_path):
    batches = []

    def record_batch(txn, batch_df):
        batches.append([row.module for row in batch_df.collect()])

    for names in ("ABCDEF", "ABCDEFG"):
        input_dir = write_tables(
            tmp_path / "data", denylist=[(name,) for name in names]
        )
        stream = read_table_stream(store, input_dir, "denylist", batch_bytes=1)
        start_stream(store, "names", stream, record_batch).awaitTermination()
    assert sorted(batches) == [["A", "B"], ["C", "D"], ["E", "F"], ["G"]]
