"""Data quality jobs that validate modules, report validation errors and profile columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from modulelake.layouts import (
    ALL_LAYOUTS,
    BIBLE_LAYOUTS,
    DICTIONARY_LAYOUTS,
    Field,
    Layout,
)
from modulelake.operators import catalog, keys, ledgers, profiling, validation
from modulelake.plans import corpora
from modulelake.sources.tables import read_staging, read_table
from modulelake.staging import Staging
from modulelake.store import Store

QUARANTINE = "staging.quarantine"

ORDER_LINES = Layout(
    "orders",
    "lineitem",
    (
        Field("l_orderkey", "bigint"),
        Field("l_linenumber", "int"),
        Field("l_quantity", "int"),
    ),
    key=("l_orderkey", "l_linenumber"),
)


def _revalidate(store: Store, data_dir: str, layouts: Sequence[Layout]) -> DataFrame:
    """Revalidate the attached modules of one type and merge the results into the ledger."""
    ledger = corpora.read_module_ledger(store.spark, data_dir, store)
    results = validation.validate_modules(
        *corpora.attached(store.spark, data_dir, layouts, store)
    )
    updates = results.select("module", "valid", "validation_error")
    return store.replace(
        corpora.MODULE_LEDGER, ledgers.record(ledger, updates, ["module"])
    )


def _validate_attached_modules(spark: SparkSession, data_dir: str) -> corpora.Corpus:
    """Validate the attached translations and dictionaries and return them as a corpus."""
    return corpora.validate_corpus(*corpora.attached(spark, data_dir, ALL_LAYOUTS))


def _load_unvalidated_modules(
    spark: SparkSession, data_dir: str
) -> tuple[Staging, DataFrame]:
    """Load the attached translations and dictionaries with their schemas, without validation."""
    staging, modules = corpora.attached(spark, data_dir, ALL_LAYOUTS)
    return staging, catalog.get_module_schemas(staging).join(modules, "module")


def validate_bible_modules(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Validate every attached translation and return the ledger's validation status and errors."""
    ledger = _revalidate(Store(spark, store_dir), data_dir, BIBLE_LAYOUTS)
    return ledger.select("module", "valid", "validation_error")


def validate_dictionary_modules(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Validate every attached dictionary, so invalid ones need not be denylisted manually."""
    ledger = _revalidate(Store(spark, store_dir), data_dir, DICTIONARY_LAYOUTS)
    dictionaries = ledger.filter("attached AND mtype = 'dictionary'")
    return dictionaries.select("module", "valid", "validation_error")


def validate_custom_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate order lines per supplier, as an example of a user-defined layout."""
    order_lines = read_table(spark, data_dir, "lineitem")
    return validation.validate_table(
        order_lines, ORDER_LINES, source="l_suppkey"
    ).selectExpr(
        "l_suppkey",
        "row_count",
        "bad_casts",
        "repeated_keys",
        "first_key.l_orderkey AS first_orderkey",
        "first_key.l_linenumber AS first_linenumber",
        "valid",
    )


def validation_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all validation errors of every attached module, not just the first per table."""
    return validation.explode_findings(
        _validate_attached_modules(spark, data_dir).modules
    )


def fault_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize validation errors by cause, and count the modules a single fix would make valid."""
    return validation.summarize_faults(
        _validate_attached_modules(spark, data_dir).modules
    )


def stale_verdicts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Dry-run revalidation and return the changes it would make to the ledger."""
    store = Store(spark, store_dir)
    corpus = corpora.validate_corpus(
        *corpora.attached(spark, data_dir, ALL_LAYOUTS, store)
    )
    return ledgers.find_validation_changes(
        corpora.read_module_ledger(spark, data_dir, store), corpus.modules
    )


def denylist_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unnecessary, misspelled and missing denylist entries using the validation results."""
    modules = read_table(spark, data_dir, "modules_status").filter("attached")
    staging = read_staging(spark, data_dir, ALL_LAYOUTS)
    corpus = corpora.validate_corpus(staging, modules.select("module", "mtype"))
    return validation.audit_denylist(
        read_table(spark, data_dir, "denylist"), corpus.modules
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys within each module, and whether their rows are identical or conflict."""
    corpus = _validate_attached_modules(spark, data_dir)
    return keys.duplicate_keys(corpus.staging, corpus.modules)


def unique_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List key conflicts that would block publishing a table even if all its modules are valid."""
    translations = corpora.translations(spark, data_dir)
    return keys.key_conflicts(translations.staging, translations.valid).drop("mtype")


def cast_failures(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count the values that cannot be cast to int, and quarantine their rows for repair."""
    invalid_rows = profiling.unreadable_rows(
        *_load_unvalidated_modules(spark, data_dir)
    )
    return profiling.count_uncastable_values(
        Store(spark, store_dir).replace(QUARANTINE, invalid_rows)
    )


def column_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully scan each module's expected columns for max value, nulls and int cast failures."""
    return profiling.column_maxima(*_load_unvalidated_modules(spark, data_dir))


def column_widths(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the maximum length of each text column in the fifteen tables, for schema sizing."""
    corpus = corpora.load_from_catalog(spark, data_dir, Store(spark, store_dir))
    text_stats = profiling.compute_text_stats(corpus.staging)
    return profiling.column_widths(corpus.staging, corpus.valid, text_stats)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every expected column, before any validation."""
    return profiling.estimate_cardinality(read_staging(spark, data_dir, ALL_LAYOUTS))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the length quantiles of every expected text column."""
    return profiling.estimate_length_quantiles(
        read_staging(spark, data_dir, ALL_LAYOUTS)
    )
