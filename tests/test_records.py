"""Tests for the side outputs that jobs write to their store. The invalid inputs are synthetic."""

import pytest

from modulelake import Store
from modulelake.plans import consolidation, downloads, modules, quality, registry
from tests.samples import make_registry_document, timestamp_at_minute
from tests.support import collect_sorted, write_tables


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    def make_word_row(module, book, **overrides):
        base_row = dict(
            module=f"{module}.dictionary", table_name="words", variation="went"
        )
        return base_row | dict(standard_form="go", book_number=book) | overrides

    names = [f"{name}.dictionary" for name in ("GOOD", "BAD", "DENIED")]
    columns = ["variation", "standard_form", "BOOK_NUMBER"]
    return write_tables(
        tmp_path_factory.mktemp("data"),
        modules_status=[
            (name, name[0], "dictionary", True, None, False, None) for name in names
        ],
        module_columns=[
            (name, "Words", column, 1, "") for name in names for column in columns
        ],
        dictionary_rows=[
            make_word_row("GOOD", " 07", verse_number="leftover"),
            make_word_row("BAD", "3a"),
            make_word_row("DENIED", "1"),
        ],
        denylist=[("DENIED.dictionary",), (" GOOD.dictionary",)],
        module_files=[("JUNK.SQLite3", timestamp_at_minute(0), b"junk" * 50)],
        mirror_files=[("https://a.example/A.zip", 200, b"<html>")],
        registry_snapshots=[(1, make_registry_document(1, "A"))],
    )


def test_cast_failure_quarantines_entire_row(spark, store, data):
    quality.cast_failures(spark, data, store.root)
    cells = {"variation": "went", "standard_form": "go", "book_number": "3a"}
    quarantine_df = Store(spark, store.root).read(quality.QUARANTINE)
    assert collect_sorted(quarantine_df) == [
        ("BAD.dictionary", "words", ["book_number"], cells)
    ]


def test_consolidation_creates_views_and_records_column_widths_and_exclusions(
    spark, store, data
):
    consolidation.consolidate_all_tables(spark, data, store.root)
    reopened_store = Store(spark, store.root)
    location_columns = ["abr", "book_number", "verse_number"]
    assert collect_sorted(spark.table("dictionary_words_text"), *location_columns) == [
        ("GOOD", " 07", None)
    ]
    assert collect_sorted(
        reopened_store.read("dictionary.words"), *location_columns
    ) == [("GOOD", 7, None)]
    assert reopened_store.read("bible.verses").isEmpty()
    assert collect_sorted(reopened_store.read("all.left_out"), "module") == [
        ("BAD.dictionary",)
    ]
    assert ("dictionary", "words", "variation", 1, 4) in collect_sorted(
        reopened_store.read("all.column_widths")
    )


def test_records_errors_for_corrupt_files_and_archives(spark, store, data):
    modules.scan_module_cells(spark, data, store.root)
    downloads.unpack_archives(spark, data, store.root)
    reopened_store = Store(spark, store.root)
    assert collect_sorted(reopened_store.read(modules.UNREADABLE)) == [
        ("JUNK", None, "file is not a database")
    ]
    assert collect_sorted(reopened_store.read(downloads.BROKEN_ARCHIVES)) == [
        ("https://a.example/A.zip", "bad archive: File is not a zip file")
    ]


def test_seed_download_ledger_is_idempotent(spark, store, data):
    for is_new in (True, False):
        ledger_df = registry.seed_download_ledger(spark, data, store.root)
        assert collect_sorted(ledger_df) == [(1, "A", False, None, is_new)]
