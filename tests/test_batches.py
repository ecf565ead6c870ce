"""Tests for adaptive batching, which sizes batches by elapsed time to limit repeated table scans."""

import pytest

from modulelake.operators import ledgers
from modulelake.plans import downloads, importing
from tests.samples import make_registry_document, edition
from tests.support import make_archive, collect_sorted, write_tables


@pytest.fixture
def laps(monkeypatch):
    """Mock the clock so that it advances only by the seconds appended to the returned list."""
    durations = []
    monkeypatch.setattr(ledgers, "monotonic", lambda: sum(durations), raising=False)
    return durations


def test_adaptive_batches_select_each_value_exactly_once(spark, laps):
    df = spark.range(500).selectExpr("nullif(id, 0) AS id")
    selected_ids = []
    for predicate in ledgers.batch_predicates("id", 500, 20, paced=True):
        selected_ids.extend(row.id for row in df.filter(predicate).collect())
        laps.append(30)
    assert (
        len(laps) == 3
        and len(selected_ids) == 500
        and set(selected_ids) == {None, *range(1, 500)}
    )


@pytest.mark.parametrize("shares", [100, 1_000, 100_000])
def test_adaptive_batching_bounds_scan_overhead(laps, shares):
    scan_seconds, bucket_seconds = shares / 20, 2
    for predicate in ledgers.batch_predicates("id", shares, 1, paced=True):
        *_, first, _, last = predicate.split()
        laps.append(
            scan_seconds + bucket_seconds * (min(int(last) + 1, shares) - int(first))
        )
    assert sum(laps) < 1.5 * bucket_seconds * shares
    assert (
        max(laps)
        <= max(ledgers.BATCH_SECONDS, ledgers.TARGET_BATCH_SECONDS * laps[0])
        + 2 * bucket_seconds
    )


def test_batch_size_grows_when_downloads_are_fast(store, tmp_path, laps, monkeypatch):
    monkeypatch.setattr(downloads, "TRANSFERS_PER_CORE", 1)
    names = sorted(f"M{i}" for i in range(30))
    data_dir = write_tables(
        tmp_path / "data",
        registry_snapshots=[(1, make_registry_document(1, *names))],
        mirror_files=[
            (f"https://b.example/{name}.zip", 200, make_archive()) for name in names
        ],
    )
    steps = importing.ModuleImport(store, data_dir).steps()
    assert [next(steps) for _ in range(4)] == ["load", "download", "download", "stage"]
    ledger_rows = collect_sorted(store.read(importing.DOWNLOADS), "abr", "downloaded")
    assert ledger_rows == [(name, True) for name in names]


def test_batch_size_grows_when_file_reads_are_fast(store, tmp_path, laps, monkeypatch):
    monkeypatch.setattr(importing, "EDITIONS_PER_CORE", 1)
    members = [(f"M{i}.SQLite3", edition(str(i))) for i in range(30)]
    data_dir = write_tables(
        tmp_path / "data",
        registry_snapshots=[(1, make_registry_document(1, "ALL"))],
        mirror_files=[("https://b.example/ALL.zip", 200, make_archive(*members))],
    )
    steps = importing.ModuleImport(store, data_dir).steps()
    assert [next(steps) for _ in range(5)] == [
        "load",
        "download",
        "stage",
        "stage",
        "attach",
    ]
    assert (
        collect_sorted(store.read(importing.VERSION_LEDGER), "attached")
        == [(True,)] * 30
    )


def test_restarted_import_batches_retries_adaptively(
    spark, store, tmp_path, laps, monkeypatch
):
    monkeypatch.setattr(downloads, "TRANSFERS_PER_CORE", 1)
    available = {f"S{i}" for i in range(6)}
    missing = {f"M{i}" for i in range(30)}
    data_dir = write_tables(
        tmp_path / "data",
        registry_snapshots=[
            (1, make_registry_document(1, *sorted(available | missing)))
        ],
        mirror_files=[
            (
                f"https://b.example/{name}.zip",
                200,
                make_archive((".SQLite3", edition(name))),
            )
            for name in sorted(available)
        ],
    )
    fetch_recorded = downloads.recorded_mirrors(spark, data_dir)
    batches = []

    def spy_fetch(entries_df):
        batches.append([row.abr for row in entries_df.collect()])
        return fetch_recorded(entries_df)

    monkeypatch.setattr(importing, "recorded_mirrors", lambda *_: spy_fetch)
    modules_df = importing.import_restart(spark, data_dir, store.root)
    assert collect_sorted(modules_df) == [
        (1, name, "bible", True, True, 3) for name in sorted(available)
    ]
    # Expect one batch before the first interruption and two after each restart.
    assert len(batches) == 5 and 0 < len(batches[0]) < 36
    assert sorted(batches[1] + batches[2]) == sorted(
        missing | (available - set(batches[0]))
    )
    assert sorted(batches[3] + batches[4]) == sorted(missing)
