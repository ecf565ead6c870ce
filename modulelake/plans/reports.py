"""Jobs that audit and enrich the content of valid translations and accepted dictionaries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from modulelake import layouts
from modulelake.layouts import VERSES
from modulelake.operators import concordance, lexicon, verses
from modulelake.operators.length_model import fit_verse_lengths
from modulelake.operators.traditions import find_traditions
from modulelake.plans.corpora import (
    dictionaries,
    folder_translations,
    build_concurrently,
    translations,
)
from modulelake.store import Store

CONCORDANCE = "bible.concordance"


def translation_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the valid translations, with their metadata and content size."""
    modules = translations(spark, data_dir)
    return verses.profiles(
        modules.valid, modules.table(layouts.BIBLE_INFO), modules.table(VERSES)
    )


def book_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistencies between a translation's book list, presence flags and verses."""
    modules = translations(spark, data_dir)
    return verses.audit_books(
        *map(modules.table, (layouts.BOOKS, layouts.BOOKS_ALL, VERSES))
    )


def verse_numbering_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing verse numbers within each chapter."""
    return verses.find_numbering_gaps(translations(spark, data_dir).table(VERSES))


def versification_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the chapters that a translation numbers differently from most others."""
    chapter_lengths = verses.chapter_lengths(
        translations(spark, data_dir).table(VERSES)
    )
    return chapter_lengths.filter("last_verse <> usual_last_verse")


def numbering_tradition_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster translations by verse numbering, so that one mapping aligns each cluster."""
    return find_traditions(translations(spark, data_dir).table(VERSES)).members()


def numbering_tradition_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each numbering tradition's chapters whose last verse differs from the usual one."""
    return find_traditions(translations(spark, data_dir).table(VERSES)).mappings()


def parallel_verses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each translation, verse by verse, with the most complete one in its language."""
    modules = translations(spark, data_dir)
    return verses.align_parallel_verses(
        modules.table(VERSES), modules.table(layouts.BIBLE_INFO)
    )


def chapter_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each translation's verses into one readable text per chapter."""
    return verses.build_chapter_texts(translations(spark, data_dir).table(VERSES))


def story_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a passage for each story heading, ending at the next heading."""
    modules = translations(spark, data_dir)
    return verses.build_story_passages(
        modules.table(layouts.STORIES), modules.table(VERSES)
    )


def verse_length_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model of expected verse length to detect truncated, merged or misnumbered verses."""
    return fit_verse_lengths(translations(spark, data_dir).table(VERSES))


def verse_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the verses a newly delivered file adds, removes or changes in its attached module."""
    old, new = build_concurrently(spark, data_dir, translations, folder_translations)
    return verses.diff_revisions(
        old.within(new).table(VERSES), new.within(old).table(VERSES)
    )


def word_location_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the verse locations that dictionaries cite against the consolidated verses."""
    dictionary_corpus, translation_corpus = build_concurrently(
        spark, data_dir, dictionaries, translations
    )
    return lexicon.location_coverage(
        dictionary_corpus.table(layouts.WORDS), translation_corpus.table(VERSES)
    )


def morphology_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve morphology code links to meanings and entries, including dangling references."""
    tables = (layouts.MORPHOLOGY_TOPICS, layouts.DICTIONARY_MORPHOLOGY, layouts.ENTRIES)
    return lexicon.morphology_lookup(*map(dictionaries(spark, data_dir).table, tables))


def topic_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the topics of all dictionaries, referencing the most complete definition of each."""
    return lexicon.topic_index(dictionaries(spark, data_dir).table(layouts.ENTRIES))


def verse_concordance(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store an inverted word index of the valid translations, and return a per-word summary."""
    store = Store(spark, store_dir)
    builders = (partial(build, store=store) for build in (translations, dictionaries))
    translation_corpus, dictionary_corpus = build_concurrently(
        spark, data_dir, *builders
    )
    word_index = store.replace(
        CONCORDANCE, concordance.build_word_index(translation_corpus.table(VERSES))
    )
    return concordance.summarise_words(
        word_index, lexicon.topic_index(dictionary_corpus.table(layouts.ENTRIES))
    )


def cognate_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the overlapping cognate groups of all dictionaries into families of lexicon numbers."""
    return lexicon.cognate_families(
        dictionaries(spark, data_dir).table(layouts.COGNATES)
    )


def word_root_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each dictionary's word variations to their root form, and detect cycles."""
    return lexicon.resolve_root_forms(
        dictionaries(spark, data_dir).table(layouts.WORDS)
    )
