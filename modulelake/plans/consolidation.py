"""Jobs that consolidate modules into typed, source-tagged tables and publish them.

A validation error in any table excludes the whole module. Each table is fully overwritten, or left
unchanged if it has duplicates on abr plus its key. Single-table jobs return the consolidated rows
either way; the store's ``<table>.status`` marker and ``<table>.key_conflicts`` table record the
outcome and its cause.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from modulelake import layouts
from modulelake.functions.casts import parse_boolean, parse_int
from modulelake.layouts import Layout
from modulelake.operators import catalog, profiling
from modulelake.operators.consolidation import select_raw_rows
from modulelake.operators.publishing import upsert_modules
from modulelake.operators.salvage import missing_columns_expr, salvage
from modulelake.operators.skew import skew_join
from modulelake.plans import corpora, downloads
from modulelake.plans.corpora import (
    Corpus,
    dictionaries,
    folder_translations,
    translations,
)
from modulelake.scratch import materialize
from modulelake.sources.tables import read_with_locations, read_staging, read_table
from modulelake.store import Store


def _publish(store: Store, data_dir: str, layout: Layout) -> DataFrame:
    load_corpus = translations if layout.mtype == "bible" else dictionaries
    return load_corpus(store.spark, data_dir, store).publish(layout, store)


def bible_info(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the key-value metadata of all valid translations."""
    return _publish(Store(spark, store_dir), data_dir, layouts.BIBLE_INFO)


def bible_books(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the book names and colours of all valid translations."""
    return _publish(Store(spark, store_dir), data_dir, layouts.BOOKS)


def bible_books_all(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the full book lists, with presence flags, of the valid translations."""
    return _publish(Store(spark, store_dir), data_dir, layouts.BOOKS_ALL)


def bible_verses(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the verses of all valid translations."""
    return _publish(Store(spark, store_dir), data_dir, layouts.VERSES)


def bible_introductions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the book introductions of valid translations with at most one per book."""
    return _publish(Store(spark, store_dir), data_dir, layouts.INTRODUCTIONS)


def bible_stories(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the story headings of valid translations with no duplicate heading positions."""
    return _publish(Store(spark, store_dir), data_dir, layouts.STORIES)


def bible_morphology_indications(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the morphology code definitions of valid translations with no duplicate codes."""
    return _publish(Store(spark, store_dir), data_dir, layouts.BIBLE_MORPHOLOGY)


def dictionary_info(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the key-value metadata of all accepted dictionaries."""
    return _publish(Store(spark, store_dir), data_dir, layouts.DICTIONARY_INFO)


def dictionary_content_fragments(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the reusable text fragments of all accepted dictionaries."""
    return _publish(Store(spark, store_dir), data_dir, layouts.CONTENT_FRAGMENTS)


def dictionary_entries(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the topics and definitions of all accepted dictionaries."""
    return _publish(Store(spark, store_dir), data_dir, layouts.ENTRIES)


def dictionary_morphology_indications(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the morphology code definitions of all accepted dictionaries."""
    return _publish(Store(spark, store_dir), data_dir, layouts.DICTIONARY_MORPHOLOGY)


def dictionary_morphology_topics(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the mappings from morphology codes to topics of all accepted dictionaries."""
    return _publish(Store(spark, store_dir), data_dir, layouts.MORPHOLOGY_TOPICS)


def dictionary_cognate_strong_numbers(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the cognate groups of Strong's numbers of all accepted dictionaries."""
    return _publish(Store(spark, store_dir), data_dir, layouts.COGNATES)


def dictionary_words(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish word variations and standard forms of accepted dictionaries, keeping duplicates."""
    return _publish(Store(spark, store_dir), data_dir, layouts.WORDS)


def dictionary_words_processing(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the word replacement rules of all accepted dictionaries, without applying them."""
    return _publish(Store(spark, store_dir), data_dir, layouts.WORDS_PROCESSING)


def verses_from_files(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Attach, validate and consolidate a directory of SQLite files into one verse table."""
    corpus = folder_translations(spark, data_dir)
    return corpus.publish(layouts.VERSES, Store(spark, store_dir))


def dictionary_from_files(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Consolidate a directory of SQLite files into one entry table, reading all columns as text."""
    files_df = corpora.list_modules_by_type(
        read_with_locations(spark, data_dir, "module_files"), "dictionary"
    )
    allowed_df = catalog.apply_denylist(
        files_df, read_table(spark, data_dir, "denylist")
    )
    corpus = corpora.load_from_files(allowed_df, layouts.DICTIONARY_LAYOUTS)
    return corpus.publish(layouts.ENTRIES, Store(spark, store_dir))


def merge_redelivered_verses(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert newly delivered files into the published verses at module granularity.

    A valid file replaces its module, an invalid one deletes it, and a file that is not a database
    is ignored. ``origin`` distinguishes rows from these files from retained rows.
    """
    store = Store(spark, store_dir)
    layout = layouts.VERSES
    if layout.name in store:
        current_df = store.read(layout.name)
        incoming_corpus = folder_translations(spark, data_dir)
    else:
        load_existing = partial(translations, store=store)
        existing_corpus, incoming_corpus = corpora.build_concurrently(
            spark, data_dir, load_existing, folder_translations
        )
        current_df = existing_corpus.publish(layout, store)
    delivered_df = incoming_corpus.modules.filter("attached").select("module")
    merged_df = upsert_modules(
        store, layout, current_df, incoming_corpus.table(layout), delivered_df
    )
    origins_df = delivered_df.selectExpr("module", "'file' AS origin")
    return skew_join(merged_df, origins_df, ["module"], "left").fillna(
        "kept", ["origin"]
    )


def salvage_rejected_verses(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Recover the valid verses of rejected translations into ``salvage.verses``.

    Invalid rows go to ``salvage.quarantine``, and modules without a usable verse table to
    ``salvage.incomplete``. Validation results and published tables are left unchanged.
    """
    store = Store(spark, store_dir)
    layout = layouts.VERSES
    corpus = translations(spark, data_dir, store)
    rejected_df = corpus.modules.filter("NOT valid")
    rejected_df = rejected_df.selectExpr(
        "*", f"{missing_columns_expr(layout)} AS lacks"
    )
    incomplete_df = rejected_df.filter("size(lacks) > 0").select("module", "lacks")
    raw_df = select_raw_rows(
        corpus.staging, rejected_df.filter("size(lacks) = 0"), layout
    )
    recovered_df, quarantined_df = salvage(raw_df, layout)
    with store.transaction() as txn:
        txn.replace("salvage.verses", recovered_df)
        txn.replace("salvage.quarantine", quarantined_df)
        txn.replace("salvage.incomplete", incomplete_df)
    return store.read("salvage.verses")


def accumulate_bible_modules(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the six main translation tables in order, stopping at a unique key violation."""
    store = Store(spark, store_dir)
    full_corpus = translations(spark, data_dir, store)
    corpus = Corpus(
        full_corpus.staging.only(layouts.IMPORTED_LAYOUTS), full_corpus.modules
    )
    with store.transaction() as txn:
        report_df = corpus.publish_all(txn, "bible", in_turn=True)
    return report_df.drop("mtype")


def _publish_all_tables(store: Store, corpus: Corpus) -> DataFrame:
    text_stats_df = materialize(
        profiling.compute_text_stats(corpus.staging), "measured"
    )
    with store.transaction() as txn:
        widths_df = profiling.column_widths(corpus.staging, corpus.valid, text_stats_df)
        txn.replace("all.column_widths", widths_df)
        for layout in corpus.staging.layouts:
            raw_df = select_raw_rows(corpus.staging, corpus.valid, layout)
            raw_df.createOrReplaceTempView(f"{layout.mtype}_{layout.table}_text")
        report_df = corpus.publish_all(txn, "all", row_counts=text_stats_df)
    return report_df.selectExpr(
        "mtype",
        "table_name",
        "modules",
        "row_count",
        "status = 'published' AS published",
    )


def consolidate_all_tables(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild all fifteen tables from the catalog, excluding denylisted and invalid modules.

    Each table is published or rejected independently. Its raw text is registered as the temp view
    ``<mtype>_<table>_text``, and its column widths are written to ``all.column_widths``.
    """
    store = Store(spark, store_dir)
    return _publish_all_tables(store, corpora.load_from_catalog(spark, data_dir, store))


def _publish_folder(store: Store, data_dir: str, files_df: DataFrame) -> DataFrame:
    module_files_df = corpora.list_modules_by_type(files_df, "bible", "dictionary")
    allowed_df = catalog.apply_denylist(
        module_files_df, read_table(store.spark, data_dir, "denylist")
    )
    corpus = corpora.load_from_files(allowed_df, layouts.ALL_LAYOUTS, all_keys=True)
    return _publish_all_tables(store, corpus)


def consolidate_folder_tables(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild all fifteen tables directly from the SQLite module files, opening each once."""
    files_df = read_with_locations(spark, data_dir, "module_files")
    return _publish_folder(Store(spark, store_dir), data_dir, files_df)


def consolidate_current_version(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    mirrors: downloads.MirrorFetcher | None = None,
) -> DataFrame:
    """Download the latest registry version and build all fifteen tables from its files."""
    store_root = Store(spark, store_dir).root
    downloads.download_current_version(spark, data_dir, store_root, mirrors)
    store = Store(spark, store_root)
    return _publish_folder(store, data_dir, downloads.read_version_files(store))


def _read_raw_rows(spark: SparkSession, data_dir: str, layout: Layout) -> DataFrame:
    """Read one table's raw rows from all catalogued modules that are not denylisted."""
    staging = read_staging(spark, data_dir, [layout])
    denylist_df = read_table(spark, data_dir, "denylist")
    modules_df = catalog.with_name_tags(
        catalog.apply_denylist(catalog.get_module_schemas(staging), denylist_df)
    )
    return select_raw_rows(staging, modules_df, layout)


def verses_sql_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the raw verses of non-denylisted translations as the view ``unchecked_verses``."""
    _read_raw_rows(spark, data_dir, layouts.VERSES).createOrReplaceTempView(
        "unchecked_verses"
    )
    return spark.sql(
        "SELECT module, abr, book_number, chapter, verse, text FROM unchecked_verses"
    )


def book_presence_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full book lists, parsing the presence flag as a boolean and marking bad values."""
    is_present_expr = parse_boolean("is_present")
    return _read_raw_rows(spark, data_dir, layouts.BOOKS_ALL).selectExpr(
        "module",
        f"{parse_int('book_number')} AS book_number",
        f"{is_present_expr} AS is_present",
        f"is_present IS NOT NULL AND {is_present_expr} IS NULL AS bad_flag",
    )
