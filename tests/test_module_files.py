"""Tests for scanning, validating and publishing SQLite modules. The corrupt files are synthetic."""

import random

import pytest

from modulelake import Field, Layout, Store, layouts
from modulelake.operators.profiling import detect_type_drift
from modulelake.plans import consolidation, corpora, modules, quality
from modulelake.sources import sqlite
from modulelake.sources.folders import list_folder
from tests.samples import with_wal_mode, timestamp_at_minute, make_translation
from tests.support import (
    make_database,
    make_module_listing,
    collect_sorted,
    write_tables,
)


def translation_with_verse(values: str) -> bytes:
    return make_translation(f"INSERT INTO verses VALUES {values}")


def twice(table: str) -> str:
    return f"INSERT INTO {table} SELECT * FROM {table}"


def fault(table: str, message: str) -> str:
    return f"\n----- {table} ------\n{message}"


VALID_MODULES = {
    "007": (make_translation(), 3),
    "B'B+(б)思": (make_translation(encoding="UTF-16le"), 3),
    "FULL": (make_translation(full=True), 3),
    "WAL": (with_wal_mode(make_translation()), 3),
    "UPPER": (make_translation("ALTER TABLE verses RENAME verse TO VERSE"), 3),
    "EMPTY": (make_translation("DELETE FROM verses"), 0),
    "REAL": (translation_with_verse("(10, 1, 2.5, 'x')"), 4),
    "NULLKEY": (translation_with_verse("(10, 1, NULL, 'x'), (10, 1, NULL, 'x')"), 5),
    "EXTRA": (make_translation("ALTER TABLE verses ADD picture DEFAULT x'ff'"), 3),
    "DUPSTORY": (make_translation(twice("stories"), full=True), 3),
}
INVALID_MODULES = {
    "ROUNDDUP": (
        translation_with_verse("(10, 1, 1.2, 'x')"),
        fault("verses", "Not unique verses: 10 1 1"),
    ),
    "SMALLEST": (
        translation_with_verse(
            "(9, 1, -2, ''), (9, 1, -17, ''), " * 2 + "(10, 1, 1, '')"
        ),
        fault("verses", "Not unique verses: 9 1 -17"),
    ),
    "BADCAST": (
        translation_with_verse("(10, 'x', '3a', ''), (10, 1, 1, '')"),
        fault("verses", "bad_cast: chapter"),
    ),
    "BADUTF": (
        translation_with_verse("(10, 1, 3, CAST(x'ff' AS TEXT))"),
        fault("verses", "read_error: verses"),
    ),
    "BLOB": (
        translation_with_verse("(10, 1, x'33', 'x')"),
        fault("verses", "read_error: verses"),
    ),
    "NOBOOKS": (
        make_translation("DROP TABLE books"),
        fault("books", "missing_table: books"),
    ),
    "NOCOLOR": (
        make_translation("ALTER TABLE books DROP book_color", twice("books")),
        fault("books", "missing_column: book_color"),
    ),
    "DUPALL": (
        make_translation(twice("books_all"), full=True),
        fault("books_all", "Not unique books_all: 10"),
    ),
    "TWOERR": (
        make_translation(twice("books"), twice("info")),
        fault("info", "Not unique info: description")
        + fault("books", "Not unique books: 10"),
    ),
    "JUNK": (b"not a database" * 20, "file is not a database"),
}


@pytest.fixture(scope="module")
def folder(spark):
    contents = {
        name: content
        for name, (content, _) in (VALID_MODULES | INVALID_MODULES).items()
    }
    return corpora.load_from_files(
        make_module_listing(spark, contents), layouts.BIBLE_LAYOUTS
    )


def test_publishes_valid_modules_and_records_invalid_ones(folder, store):
    folder.publish(layouts.VERSES, store)
    counts = dict(store.read("bible.verses").groupBy("module").count().collect())
    assert counts == {
        name: verse_count
        for name, (_, verse_count) in VALID_MODULES.items()
        if verse_count
    }
    reasons = dict(store.read("bible.verses.left_out").collect())
    assert reasons == {name: reason for name, (_, reason) in INVALID_MODULES.items()}


def test_duplicate_story_excludes_module_from_stories_only(folder, store):
    stories_df = folder.publish(layouts.STORIES, store)
    assert collect_sorted(stories_df, "abr", "order_if_several", "title") == [
        ("FULL", 0, "Opening"),
        ("FULL", 1, "Second heading"),
    ]
    reasons = dict(store.read("bible.stories.left_out").collect())
    assert reasons["DUPSTORY"] == "Not unique stories: 10 1 1 0"


def test_supports_custom_layouts_for_other_module_types(spark):
    note_fields = tuple(Field(f"note_{n}", required=False) for n in range(70))
    fields = (
        Field("week"),
        Field("day", "int"),
        Field("done", "boolean"),
        *note_fields,
    )
    layout = Layout("plan", "days", fields, key=("week", "day"), required=True)
    contents = {
        name: make_database({"Days": ("Day, week, done, note_9", rows)})
        for name, rows in {
            "A.plan": [(1, "one", "yes", "kept"), (1, "two", 0, None)],
            "B.plan": [(1, "one", "perhaps", None)],
            "C.plan": [(1, "one", 1, None), ("01", "one", 1, None)],
        }.items()
    }
    corpus = corpora.load_from_files(make_module_listing(spark, contents), [layout])
    assert collect_sorted(
        corpus.table(layout), "abr", "week", "day", "done", "note_9", "note_0"
    ) == [
        ("A", "one", 1, True, "kept", None),
        ("A", "two", 1, False, None, None),
    ]
    assert collect_sorted(corpus.modules.filter("NOT valid"), "validation_error") == [
        (fault("days", "Not unique days: one 1"),),
        (fault("days", "bad_cast: done"),),
    ]


def test_scan_cells_preserves_storage_class_and_row_order(spark):
    values = [None, 7, 2.0, 1e-7, 1e22, "text", b"\x00\xff"]
    content = make_database(
        {
            '"Odd ""name"""': ('"A b"', [(value,) for value in values]),
            "broken": ("x", [("fine",)]),
        },
        'CREATE INDEX backwards ON "Odd ""name""" ("A b" DESC)',
        "CREATE VIEW ignored AS SELECT 1",
        "INSERT INTO broken VALUES (CAST(x'ff' AS TEXT))",
        "ANALYZE",
    )
    scan_df = sqlite.scan_cells(make_module_listing(spark, {"A": content}))
    assert collect_sorted(
        scan_df.filter("record = 'rows'"), "row_no", "storage", "value"
    ) == [
        (1, "null", None),
        (2, "integer", "7"),
        (3, "real", "2.0"),
        (4, "real", "0.0000001"),
        (5, "real", "1" + "0" * 22 + ".0"),
        (6, "text", "text"),
        (7, "blob", "00ff"),
    ]
    assert collect_sorted(scan_df.filter("error IS NOT NULL"), "table_name") == [
        ("broken",)
    ]


def test_chunked_scan_excludes_partially_read_tables(spark):
    rows = [(f"{number} " + "long " * 200,) for number in range(1, 9001)]
    content = make_database(
        {"whole": ("text INT", rows), "spoilt": ("text INT", rows)},
        "INSERT INTO spoilt VALUES (CAST(x'ff' AS TEXT))",
    )
    assert len(rows) > sqlite.CHUNK_ROWS
    scan_df = sqlite.scan_cells(make_module_listing(spark, {"A": content}))
    cells_df = sqlite.filter_readable_cells(
        scan_df, scan_df.filter("error IS NOT NULL")
    )
    assert collect_sorted(detect_type_drift(scan_df), "table_name", "text_cells") == [
        ("whole", 9000)
    ]
    order_check_df = cells_df.selectExpr(
        "table_name", "startswith(value, row_no || ' ') AS in_place"
    )
    assert collect_sorted(order_check_df.groupBy(*order_check_df.columns).count()) == [
        ("whole", True, 9000)
    ]


def test_scan_preserves_order_and_isolates_errors_for_edge_case_tables(spark):
    def make_utf16_database(encoding):
        tables = {
            "good": ("x", [("😀 ю",), (b"\xd8",), (2.5,)]),
            "bad": ("x", [("alpha",)]),
        }
        lone_surrogate = "a\ud800pha".encode(encoding, "surrogatepass")
        return make_database(tables, encoding=encoding).replace(
            "alpha".encode(encoding), lone_surrogate
        )

    contents = {
        "BE": make_utf16_database("UTF-16be"),
        "LE": make_utf16_database("UTF-16le"),
        "KEYED": make_database(
            {},
            "CREATE TABLE good (x PRIMARY KEY, y) WITHOUT ROWID",
            "CREATE INDEX covering ON good (y)",
            "INSERT INTO good VALUES (2, 'b'), (3, 'a'), (1, 'c')",
        ),
        "VIRTUAL": make_database(
            {"good": ("x", [("kept",)])},
            "PRAGMA writable_schema = ON",
            "INSERT INTO sqlite_master VALUES "
            "('table', 'bad', 'bad', 0, 'CREATE VIRTUAL TABLE bad USING unheard_of(x)')",
        ),
    }
    scan_df = sqlite.scan_cells(make_module_listing(spark, contents))
    cells_df = scan_df.filter("record = 'rows' AND column_name = 'x'")
    mixed_values = ["😀 ю", "d8", "2.5"]
    expected = {
        "BE": mixed_values,
        "KEYED": ["1", "2", "3"],
        "LE": mixed_values,
        "VIRTUAL": ["kept"],
    }
    assert collect_sorted(cells_df, "module", "row_no", "value") == [
        (name, *cell)
        for name, values in expected.items()
        for cell in enumerate(values, 1)
    ]
    failed_tables = collect_sorted(
        scan_df.filter("error IS NOT NULL"), "module", "table_name"
    )
    assert failed_tables == [("BE", "bad"), ("LE", "bad"), ("VIRTUAL", "bad")]


def test_paginates_folder_listing_and_reads_files_in_place(spark, tmp_path):
    names = ["_A b+", "B#1?%20", "ю"]
    for name in names:
        (tmp_path / f"{name}.SQLite3").write_bytes(with_wal_mode(make_translation()))
    files_df = corpora.list_modules_by_type(
        list_folder(spark, str(tmp_path), page=2), "bible"
    )
    verses_df = sqlite.scan_layouts(files_df, [layouts.VERSES]).filter(
        "record = 'rows'"
    )
    assert dict(verses_df.groupBy("module").count().collect()) == dict.fromkeys(
        names, 3
    )


def test_scan_tolerates_random_file_corruption(spark):
    rng, contents = random.Random(9), {}
    for number in range(400):
        corrupted = bytearray(VALID_MODULES["FULL"][0])
        for _ in range(4):
            corrupted[rng.randrange(len(corrupted))] = rng.randrange(256)
        contents[f"M{number}"] = bytes(corrupted)
    scan_df = sqlite.scan_layouts(
        make_module_listing(spark, contents), layouts.BIBLE_LAYOUTS
    )
    assert scan_df.filter("record = 'file'").count() == 400
    assert set(collect_sorted(scan_df.filter("error IS NOT NULL"), "record")) == {
        ("file",),
        ("table",),
    }


def test_attach_rerun_retries_only_unattached_modules(spark, store, tmp_path):
    def run_attach(name, **contents):
        files = [
            (f"{module}.SQLite3", timestamp_at_minute(0), content)
            for module, content in contents.items()
        ]
        input_dir = write_tables(tmp_path / name, module_files=files)
        ledger_df = modules.attach_modules(spark, input_dir, store.root)
        return dict(collect_sorted(ledger_df, "module", "attach_error"))

    first_errors = run_attach(
        "first", A=make_database({"old": ("x", [])}), B=b"junk" * 50, **{"C.notes": b""}
    )
    assert first_errors == {
        "A": None,
        "B": "file is not a database",
        "C.notes": "unknown module type",
    }
    second_errors = run_attach(
        "second", A=b"junk" * 50, B=make_database({"new": ("y int", [])})
    )
    assert second_errors == first_errors | {"B": None}
    assert collect_sorted(Store(spark, store.root).read(modules.CATALOG)) == [
        ("A", "old", "x", 1, ""),
        ("B", "new", "y", 1, "INT"),
    ]


def test_attach_resumes_after_last_committed_batch(spark, store, tmp_path, monkeypatch):
    names = [f"M{number}" for number in range(9)]
    content = make_database({"notes": ("x", [])})
    input_dir = write_tables(
        tmp_path / "data",
        module_files=[
            (f"{name}.SQLite3", timestamp_at_minute(0), content) for name in names
        ],
        modules_status=[("GONE", "GONE", "bible", False, None, False, None)],
    )
    original_scan, batches = sqlite.scan_schemas, []

    def fail_on_second_batch(files_df):
        batches.append([name for (name,) in collect_sorted(files_df, "module")])
        if len(batches) == 2:
            raise OSError("the cluster went away")
        return original_scan(files_df)

    monkeypatch.setattr(sqlite, "scan_schemas", fail_on_second_batch)
    with pytest.raises(OSError):
        modules.attach_modules(spark, input_dir, store.root, batch_size=3)
    committed_df = (
        Store(spark, store.root).read(modules.MODULE_LEDGER).filter("attached")
    )
    assert batches[0] and collect_sorted(committed_df, "module") == [
        (name,) for name in batches[0]
    ]

    ledger_df = modules.attach_modules(spark, input_dir, store.root, batch_size=3)
    assert sorted(sum(batches[2:], batches[0])) == names
    assert collect_sorted(ledger_df, "module", "attached", "attach_error") == [
        ("GONE", False, "file not found"),
        *((name, True, None) for name in names),
    ]
    catalog_df = Store(spark, store.root).read(modules.CATALOG)
    assert collect_sorted(catalog_df, "module", "column_name") == [
        (name, "x") for name in names
    ]


def test_downstream_stages_read_attached_modules_from_store(spark, store, tmp_path):
    files = {"NEW": make_translation(), "BAD": INVALID_MODULES["BADUTF"][0]}
    input_dir = write_tables(
        tmp_path / "data",
        module_files=[
            (f"{name}.SQLite3", timestamp_at_minute(0), content)
            for name, content in files.items()
        ],
        modules_status=[("OLD", "OLD", "bible", True, None, False, "stale")],
        module_columns=[
            ("OLD", layout.table, name, 1, "")
            for layout in layouts.BIBLE_LAYOUTS
            for name in layout.columns
        ],
        verse_rows=[
            ("OLD", "10", "1", "1", "staged"),
            ("NEW", "10", "1", "1", "leftover"),
        ],
    )
    modules.attach_modules(spark, input_dir, store.root)
    counts_df = modules.ledger_stage_counts(spark, input_dir, store.root).filter(
        "mtype = 'bible'"
    )
    assert counts_df.first().to_validate == 3
    assert modules.validation_batch(spark, input_dir, store.root).count() == 3
    changes = dict(
        collect_sorted(
            quality.stale_verdicts(spark, input_dir, store.root), "module", "change"
        )
    )
    assert changes == {"BAD": "reworded", "NEW": "admitted", "OLD": "admitted"}
    assert collect_sorted(
        quality.validate_bible_modules(spark, input_dir, store.root)
    ) == [
        ("BAD", False, INVALID_MODULES["BADUTF"][1]),
        ("NEW", True, None),
        ("OLD", True, None),
    ]
    assert collect_sorted(
        consolidation.bible_verses(spark, input_dir, store.root), "module", "text"
    ) == [
        ("NEW", None),
        ("NEW", "alpha"),
        ("NEW", "beta"),
        ("OLD", "staged"),
    ]

    def get_catalog_modules():
        return {
            row.module
            for row in modules.table_catalog(spark, input_dir, store.root).collect()
        }

    assert get_catalog_modules() == {"BAD", "NEW", "OLD"}
    modules.reattach_all_modules(spark, input_dir, store.root)
    assert get_catalog_modules() == {"BAD", "NEW"}
    consolidation.consolidate_all_tables(spark, input_dir, store.root)
    assert (
        collect_sorted(Store(spark, store.root).read("bible.verses"), "module")
        == [("NEW",)] * 3
    )
