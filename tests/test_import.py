import gzip
from functools import partial

import pytest

from modulelake import Store, cli
from modulelake.plans import downloads, importing, registry
from modulelake.sources import sqlite
from modulelake.sources.mirrors import MirrorClient, fetch_live
from tests.samples import (
    make_registry_document,
    edition,
    timestamp_at_minute,
    make_translation,
)
from tests.support import (
    make_archive,
    make_database,
    read_rows,
    collect_sorted,
    write_tables,
)


def make_mirror_response(name: str, *members):
    return f"https://b.example/{name}.zip", 200, make_archive(*members)


def test_rerun_completes_import_without_reprocessing(spark, store, tmp_path):
    def run_import(name, *responses):
        data_dir = write_tables(
            tmp_path / name,
            registry_snapshots=[
                (1, make_registry_document(1, "A")),
                (2, make_registry_document(2, "A", "NEWER")),
            ],
            registry_fetches=[
                (1, 3, timestamp_at_minute(0), make_registry_document(3, "A", "TWIN"))
            ],
            mirror_files=responses,
        )
        verses_df = importing.import_all_versions(spark, data_dir, store.root)
        return collect_sorted(
            verses_df.filter("book_number = 10 AND verse = 1"),
            "version",
            "module",
            "text",
        )

    first = run_import("first", make_mirror_response("A", (".SQLite3", edition("old"))))
    assert first == [(1, "A", "old"), (2, "A", "old"), (3, "A", "old")]

    # The mirror no longer serves A. NEWER overwrites A's file, and TWIN collides with A's abbreviation.
    second = run_import(
        "second",
        make_mirror_response(
            "NEWER", ("A.SQLite3", edition("lost")), ("A.SQLite3", edition("new"))
        ),
        make_mirror_response("TWIN", ("A.bible.SQLite3", edition("old"))),
    )
    assert second == [(1, "A", "old"), (2, "A", "new")]
    reopened_store = Store(spark, store.root)
    assert (
        reopened_store.read("versions.bible.verses").filter("version = 3").count() == 3
    )
    assert (
        reopened_store.read(importing.DELIVERIES)
        .select("url", "position")
        .distinct()
        .count()
        == 4
    )
    assert (
        reopened_store.read("versions.bible.staged").filter("record = 'file'").count()
        == 2
    )
    assert collect_sorted(
        importing.summarize_versions(
            importing.ModuleImport(reopened_store, str(tmp_path / "second"))
        )
    ) == [
        (1, 1, 1, 1, 1, 1, 3, None),
        (2, 2, 2, 1, 1, 1, 3, None),
        (3, 2, 2, 2, 2, 2, 0, "info"),
    ]


def test_imports_single_version_regardless_of_store_contents(spark, store, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        registry_snapshots=[(1, make_registry_document(1, "A"))],
        registry_fetches=[
            (1, 2, timestamp_at_minute(0), make_registry_document(2, "A")),
            (2, 3, timestamp_at_minute(0), "<html>"),
        ],
        downloads_status=[(1, "A", True, None)],
        mirror_files=[
            make_mirror_response("A", (".SQLite3", make_translation(full=True)))
        ],
    )
    with pytest.raises(LookupError):
        importing.import_one_version(spark, data_dir, store.root, version=3)
    assert Store(spark, store.root).tables() == []

    registry.load_registry(spark, data_dir, store.root)
    first = collect_sorted(
        importing.import_one_version(spark, data_dir, store.root),
        "version",
        "table_name",
    )
    assert len(first) == 12 and (1, "introductions") in first
    folders_before = Store(spark, store.root).folders("versions.bible.verses")
    second_df = importing.import_one_version(spark, data_dir, store.root, version=2)
    assert collect_sorted(second_df, "version", "table_name") == [
        (2, table) for _, table in first
    ]
    reopened_store = Store(spark, store.root)
    assert reopened_store.folders("versions.bible.verses")[:-1] == folders_before
    assert (
        collect_sorted(reopened_store.read("versions.bible.verses"), "version")
        == [(1,)] * 3 + [(2,)] * 3
    )


def test_crash_recovery_repeats_only_failed_download_batch(spark, store, tmp_path):
    names = [f"M{i}" for i in range(12)]
    data_dir = write_tables(
        tmp_path / "data",
        registry_snapshots=[(1, make_registry_document(1, *names))],
        mirror_files=[make_mirror_response(name) for name in names],
    )
    batches = []

    def flaky_fetch(entries_df):
        batches.append({row.abr for row in entries_df.collect()})
        if len(batches) == 2:
            raise ConnectionError("a crash made up for this test")
        return downloads.recorded_mirrors(spark, data_dir)(entries_df)

    with pytest.raises(ConnectionError):
        importing.ModuleImport(store, data_dir, mirrors=flaky_fetch, batch_size=4).run()
    importing.ModuleImport(Store(spark, store.root), data_dir, mirrors=flaky_fetch).run(
        stop_after="download"
    )
    assert 0 < len(batches[0]) < 12 and batches[2] == set(names) - batches[0]


def test_crash_recovery_repeats_only_failed_staging_batch(
    spark, store, tmp_path, monkeypatch
):
    names = [f"M{i}" for i in range(12)]
    data_dir = write_tables(
        tmp_path / "data",
        registry_snapshots=[(1, make_registry_document(1, "ALL"))],
        mirror_files=[
            make_mirror_response(
                "ALL", *((f"{name}.SQLite3", edition(name)) for name in names)
            )
        ],
    )
    original_scan, batches = sqlite.scan_layouts, []

    def flaky_scan(files_df, *args):
        batches.append(set(collect_sorted(files_df, "edition")))
        if len(batches) == 2:
            raise OSError("a crash made up for this test")
        return original_scan(files_df, *args)

    monkeypatch.setattr(sqlite, "scan_layouts", flaky_scan)
    with pytest.raises(OSError):
        importing.ModuleImport(store, data_dir, batch_size=6).run()
    verses_df = importing.import_all_versions(spark, data_dir, store.root)
    assert 0 < len(batches[0]) < 12 and batches[2:] == [batches[1]]
    first_verses_df = verses_df.filter("book_number = 10 AND verse = 1")
    assert collect_sorted(first_verses_df, "module", "text") == sorted(
        zip(names, names)
    )


def test_imports_dictionaries_from_live_mirrors_per_table(spark, store, tmp_path):
    def make_dictionary(*topics):
        entries = ("topic, definition", [(topic, "defined") for topic in topics])
        return make_database(
            {"info": ("name, value", [("language", "en")]), "dictionary": entries}
        )

    members = {
        "A.dictionary": make_dictionary("G1"),
        "A.v2.dictionary": make_dictionary("G2"),
        "BAD.dictionary": make_dictionary("G1", "G1"),
        "DENIED.dictionary": make_dictionary("G3"),
    }
    archive = make_archive(
        *((f"{name}.SQLite3", content) for name, content in members.items())
    )
    (tmp_path / "ALL.zip").write_bytes(archive)
    data_dir = write_tables(
        tmp_path / "data",
        registry_snapshots=[
            (1, make_registry_document(1, "ALL", roots=[tmp_path.as_uri()]))
        ],
        denylist=[("DENIED.dictionary",)],
    )
    fetch_local = partial(fetch_live, client=MirrorClient(schemes=["file"]))
    imported_df = importing.import_all_dictionaries(
        spark, data_dir, store.root, fetch_local
    )
    assert collect_sorted(imported_df, "table_name", "topic") == [
        ("dictionary", "G1"),
        ("dictionary", "G2"),
    ]
    reopened_store = Store(spark, store.root)
    assert collect_sorted(reopened_store.read("versions.dictionary.withheld")) == [
        (1, "info")
    ]
    assert collect_sorted(
        reopened_store.read(importing.VERSION_LEDGER).filter("NOT valid"),
        "validation_error",
    ) == [
        ("\n----- dictionary ------\nNot unique dictionary: G1",),
        ("denylisted",),
    ]


def test_cli_end_to_end_from_files_to_sql(spark, tmp_path, capsys):
    # Insert a synthetic malformed verse (invalid UTF-8).
    unreadable = make_translation(
        "INSERT INTO verses VALUES (1, 1, 1, CAST(x'ff' AS TEXT))"
    )
    files = {
        "modules/_A b+.SQLite3": make_translation(),
        "modules/EMPTY.SQLite3": b"",
        "modules/UNREAD.SQLite3": unreadable,
        "modules/old/B.SQLite3": make_translation(),
        "documents/registry 7.json.gz": gzip.compress(
            make_registry_document(7, "A").encode("utf-8-sig")
        ),
        "documents/8.json": make_registry_document(9, "A").encode(),
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    data_dir = f"{tmp_path}/data"
    store_dir = f"{tmp_path}/store"
    cli.main(
        [
            "prepare",
            data_dir,
            *(f"--{n}={tmp_path}/{n}" for n in ("modules", "documents")),
        ]
    )
    status_rows = read_rows(data_dir, "modules_status")
    status_by_module = {
        row["module"]: (row["attached"], row["valid"]) for row in status_rows
    }
    assert status_by_module == {
        "_A b+": (True, True),
        "EMPTY": (True, False),
        "UNREAD": (False, False),
    }

    cli.main(
        [
            "run",
            "load_registry",
            data_dir,
            f"--store={store_dir}",
            f"--output={data_dir}/loads.parquet",
        ]
    )
    load_outcomes = {
        row["requested_version"]: row["outcome"] for row in read_rows(data_dir, "loads")
    }
    assert load_outcomes == {7: "loaded", 8: "wrong_version"}

    cli.main(["run", "bible_verses", data_dir, f"--store={store_dir}"])
    cli.main(
        [
            "sql",
            store_dir,
            "SELECT concat(abr, ' has ', count(*)) FROM bible_verses GROUP BY abr",
        ]
    )
    cli.main(["list"])
    stdout = capsys.readouterr().out
    assert "_A b+ has 3" in stdout and "stream_verse_checks" in stdout
