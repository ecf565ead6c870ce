from pathlib import Path

import pytest

from modulelake import layouts
from modulelake.operators.publishing import upsert_modules
from modulelake.plans.corpora import Corpus, load_from_files
from tests.samples import make_translation
from tests.support import make_module_listing, collect_sorted

# A second file with the same abr. One verse key conflicts with the first file; no other key does.
TWIN = make_translation(
    "DELETE FROM info", "DELETE FROM books", "DELETE FROM verses WHERE rowid > 1"
)


@pytest.fixture(scope="module")
def twins(spark):
    files_df = make_module_listing(
        spark, {"A": make_translation(full=True), "A.bible": TWIN}
    )
    corpus = load_from_files(files_df, layouts.BIBLE_LAYOUTS)
    return Corpus(corpus.staging.only(layouts.IMPORTED_LAYOUTS), corpus.modules)


@pytest.mark.parametrize("in_turn, later", [(True, "skipped"), (False, "published")])
def test_rejected_table_keeps_previous_content(spark, store, twins, in_turn, later):
    for name in ("bible.info", "bible.verses", "bible.stories"):
        store.replace(name, spark.sql("SELECT 'earlier' AS module"))
    with store.transaction() as txn:
        report_df = twins.publish_all(txn, "bible", in_turn)
    assert collect_sorted(
        report_df, "position", "modules", "row_count", "repeated_keys", "status"
    ) == [
        (1, 2, 2, 0, "published"),
        (2, 2, 2, 0, "published"),
        (3, 1, 1, 0, "published"),
        (4, 2, 4, 1, "refused"),
        (5, 1, 2, 0, later),
        (6, 1, 1, 0, later),
    ]
    assert store.read("bible.info").first().module == "A"
    assert store.read("bible.verses").first().module == "earlier"
    assert store.read("bible.stories").first().module == ("earlier" if in_turn else "A")
    assert store.mark("bible.verses.status") == "refused"
    replaced_tables = ["bible.info"] if in_turn else ["bible.info", "bible.stories"]
    assert [
        folder.split("/")[-2] for folder in store.unused_folders()
    ] == replaced_tables
    partitions = {
        path.name for path in Path(store.root).glob("tables/bible/*/table_name=*")
    }
    assert (
        len(partitions) == (3 if in_turn else 5)
        and "table_name=verses" not in partitions
    )
    assert collect_sorted(store.read("bible.key_conflicts")) == [
        ("bible", "verses", "A", "10 1 1", 2, 2)
    ]


def test_rejected_upsert_leaves_table_readable(spark, store):
    def make_verses(*rows):
        schema = "module STRING, abr STRING, book_number INT, chapter INT, verse INT, text STRING"
        verse_rows = [(name, name[0], 1, 1, 1, text) for name, text in rows]
        return spark.createDataFrame(verse_rows, schema)

    def upsert(module_names, *rows):
        delivered_df = spark.createDataFrame(
            [(name,) for name in module_names], "module STRING"
        )
        upsert_modules(
            store,
            layouts.VERSES,
            store.read("bible.verses"),
            make_verses(*rows),
            delivered_df,
        )
        return collect_sorted(store.read("bible.verses"), "module", "text")

    store.replace("bible.verses", make_verses(("A", "old"), ("B", "old"), ("C", "old")))
    expected = [("A", "old"), ("B", "new"), ("D", "new")]
    assert upsert("BCD", ("B", "new"), ("D", "new")) == expected
    assert upsert(["A.bible", "B"], ("A.bible", "clash")) == expected
    assert store.mark("bible.verses.status") == "refused"
    assert upsert("BCD", ("B", "new"), ("D", "new")) == expected
    assert "bible.verses.key_conflicts" not in store
