"""Parse versioned registry documents into download manifests.

A document lists mirror ``hosts`` and ``downloads`` (entries). Only splitting a document into
entries runs in a single task; the entries are then repartitioned and parsed in parallel. Each entry
carries its document's small host list, so resolving mirrors avoids a join on version, which would
be skewed towards the newest and largest document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr

from modulelake.functions import loose_json, urls
from modulelake.operators.skew import skew_join
from modulelake.scratch import materialize

# Field names defined by the registry format.
HOST_FIELDS = ("alias", "path", "priority", "weight")
ENTRY_FIELDS = (
    "abr",
    "aln",
    "reg",
    "des",
    "lds",
    "inf",
    "fil",
    "upd",
    "cmt",
    "def",
    "siz",
    "hid",
)
FLAG_FIELDS = ("def", "hid")
TEXT_FIELDS = tuple(name for name in ENTRY_FIELDS if name not in (*FLAG_FIELDS, "lds"))

DOCUMENT_SCHEMA = {
    "version": "VARIANT",
    "hosts": "ARRAY<STRING>",
    "downloads": "ARRAY<STRING>",
}


def _from_json_expr(json_expr: str, fields: Sequence[str]) -> str:
    return (
        f"from_json({json_expr}, '{', '.join(f'{name} VARIANT' for name in fields)}')"
    )


def _inline_struct_expr(struct_expr: str) -> str:
    """Expand an expensive struct into columns with a generator, so filters don't re-evaluate it."""
    return f"inline(array({struct_expr}))"


def _parse_document_expr(*fields: str) -> str:
    """Build SQL that parses ``fields`` from ``doc``, leaving array elements as JSON strings."""
    wrapped_doc = loose_json.wrap_number_literals("doc", HOST_FIELDS + TEXT_FIELDS)
    schema = ", ".join(f"{name} {DOCUMENT_SCHEMA[name]}" for name in fields)
    return f"from_json({wrapped_doc}, '{schema}')"


def _parse_hosts_expr(hosts_expr: str) -> str:
    field_exprs = ", ".join(
        f"{loose_json.as_string(f'host.{name}')} AS {name}" for name in HOST_FIELDS
    )
    parsed_expr = f"transform(coalesce({hosts_expr}, array()), raw -> {_from_json_expr('raw', HOST_FIELDS)})"
    return f"transform({parsed_expr}, host -> struct({field_exprs}))"


def _label_columns(snapshots_df: DataFrame) -> list[str]:
    """Return the document's metadata columns: the version and any others except ``doc``."""
    return [name for name in snapshots_df.columns if name != "doc"]


def hosts(snapshots_df: DataFrame) -> DataFrame:
    """Return one row per snapshot and host, numbered in document order."""
    label_columns = _label_columns(snapshots_df)
    hosts_expr = _parse_hosts_expr(f"{_parse_document_expr('hosts')}.hosts")
    exploded_df = snapshots_df.selectExpr(
        *label_columns, f"posexplode({hosts_expr}) AS (index, host)"
    )
    return exploded_df.selectExpr(*label_columns, "index + 1 AS position", "host.*")


def entries(snapshots_df: DataFrame) -> DataFrame:
    """Return one row per snapshot and entry, with its fields, ``masks`` and document ``hosts``."""
    field_exprs = {name: loose_json.as_string(name) for name in TEXT_FIELDS}
    field_exprs |= {name: loose_json.as_boolean(name) for name in FLAG_FIELDS}
    # VARIANT rejects duplicate keys, so parse free-form JSON separately, with a fallback.
    field_exprs["lds"] = loose_json.unwrap_number_literals(
        f"coalesce(to_json({_from_json_expr('entry', ['lds'])}.lds), get_json_object(entry, '$.lds'))"
    )
    label_columns = _label_columns(snapshots_df)
    return (
        snapshots_df.selectExpr(
            *label_columns,
            _inline_struct_expr(_parse_document_expr("hosts", "downloads")),
        )
        .selectExpr(
            *label_columns,
            _inline_struct_expr(
                f"struct({_parse_hosts_expr('hosts')} AS hosts, downloads)"
            ),
        )
        .selectExpr(*label_columns, "hosts", "posexplode(downloads) AS (index, entry)")
        .repartition(*label_columns, "index")
        .selectExpr(
            "*",
            _inline_struct_expr(
                _from_json_expr("entry", [*TEXT_FIELDS, *FLAG_FIELDS, "url"])
            ),
        )
        .selectExpr(
            *label_columns,
            *(f"{field_exprs[name]} AS {name}" for name in ENTRY_FIELDS),
            f"{loose_json.as_string_array('url')} AS masks",
            "hosts",
        )
    )


def explode_url_masks(snapshots_df: DataFrame) -> DataFrame:
    """Return one row per entry and URL mask, with its alias, file name and matching host count.

    An entry without masks produces a single row at position 0.
    """
    return (
        entries(snapshots_df)
        .selectExpr(
            "version", "abr", "fil", "hosts", "posexplode_outer(masks) AS (index, mask)"
        )
        .selectExpr(
            "version",
            "abr",
            "coalesce(index + 1, 0) AS position",
            "fil",
            "mask",
            f"{urls.mask_alias('mask')} AS alias",
            f"{urls.mask_name('mask')} AS fname",
            f"size(filter(hosts, host -> host.alias = {urls.mask_alias('mask')})) AS hosts",
        )
    )


def resolve_mirrors(snapshots_df: DataFrame) -> DataFrame:
    """Return the entries with ``mirrors``: one struct per mask and matching host, in attempt order."""
    file_name_expr = urls.mask_name("mask")
    mirror_expr = (
        "struct(host.alias AS alias, host.priority AS priority, host.weight AS weight, "
        f"{file_name_expr} AS fname, {urls.expand_url('host.path', file_name_expr)} AS url)"
    )
    matching_hosts_expr = (
        f"filter(hosts, host -> host.alias = {urls.mask_alias('mask')})"
    )
    mirrors_expr = f"flatten(transform(masks, mask -> transform({matching_hosts_expr}, host -> {mirror_expr})))"
    return entries(snapshots_df).selectExpr(
        *_label_columns(snapshots_df),
        *ENTRY_FIELDS,
        f"{urls.sort_mirrors(mirrors_expr)} AS mirrors",
    )


def manifest(snapshots_df: DataFrame) -> DataFrame:
    """Return one row per snapshot and entry, with its ordered ``urls`` (null if it has none)."""
    return resolve_mirrors(snapshots_df).selectExpr(
        *_label_columns(snapshots_df),
        *ENTRY_FIELDS,
        "IF(size(mirrors) > 0, mirrors.url, NULL) AS urls",
    )


def mirror_urls(snapshots_df: DataFrame) -> DataFrame:
    """Return the flattened manifest: one row per URL, with its host and ``attempt`` number."""
    return (
        resolve_mirrors(snapshots_df)
        .selectExpr(
            "version", "abr", "fil", "posexplode_outer(mirrors) AS (index, mirror)"
        )
        .filter("index IS NOT NULL")
        .selectExpr("version", "abr", "fil", "index + 1 AS attempt", "mirror.*")
    )


def build_fetch_lists(manifest_df: DataFrame) -> DataFrame:
    """Format each entry's URLs as a space-separated string of quoted ``fil^url`` items."""
    items_expr = (
        """array_compact(transform(urls, url -> concat('"', fil, '^', url, '"')))"""
    )
    return (
        manifest_df.selectExpr(
            "version", "abr", f"explode(array({items_expr})) AS items"
        )
        .filter("size(items) > 0")
        .selectExpr(
            "version",
            "abr",
            "array_join(items, ' ') AS fetch_list",
            "size(items) AS item_count",
        )
    )


def current_version(snapshots_df: DataFrame) -> int | None:
    """Return the highest version, or None if there are no snapshots."""
    return snapshots_df.selectExpr("max(version)").first()[0]


def _find_bad_key_documents(documents_df: DataFrame) -> DataFrame:
    """Return the ``digest`` of each document whose ``downloads`` have a missing or duplicate abr.

    Entries are repartitioned first so that the largest document is not parsed by a single task.
    """
    return (
        documents_df.selectExpr("digest", "posexplode(downloads) AS (index, entry)")
        .repartition("digest", "index")
        .selectExpr(
            "digest", "index", _inline_struct_expr(_from_json_expr("entry", ["abr"]))
        )
        .groupBy("digest", expr(f"{loose_json.as_string('abr')} AS name"))
        .agg(expr("min(index) < max(index) AS repeats"))
        .filter("repeats OR name IS NULL")
        .select("digest")
        .distinct()
    )


def validate_fetches(
    fetches_df: DataFrame, spark: SparkSession | None = None
) -> DataFrame:
    """Validate each fetch, replacing ``body`` with ``doc``, ``own_version``, ``entries`` and ``problem``.

    ``problem`` is 'bad_json', 'wrong_version', 'bad_key' (a missing or duplicate abr) or null.
    The results are materialized, and read back with ``spark`` if it is given.
    """
    metadata_columns = [name for name in fetches_df.columns if name != "body"]
    doc_info_expr = (
        f"struct({loose_json.is_json_object('doc')} AS is_object, "
        f"{loose_json.as_integer('version')} AS stated_version)"
    )
    problem_expr = """
        CASE WHEN NOT is_object THEN 'bad_json'
             WHEN NOT stated_version <=> requested_version THEN 'wrong_version' END
    """
    parsed_df = (
        fetches_df.selectExpr(
            *metadata_columns, f"{loose_json.strip_byte_order_mark('body')} AS doc"
        )
        .selectExpr(
            "*", _inline_struct_expr(_parse_document_expr("version", "downloads"))
        )
        .selectExpr(
            *metadata_columns, "doc", "downloads", _inline_struct_expr(doc_info_expr)
        )
        .selectExpr(
            *metadata_columns,
            "doc",
            "IF(is_object, stated_version, NULL) AS own_version",
            "BIGINT(size(coalesce(downloads, array()))) AS entries",
            f"{problem_expr} AS problem",
            "sha2(doc, 256) AS digest",
            "downloads",
        )
    )
    parsed_df = materialize(parsed_df, "fetches", spark)
    bad_keys_df = materialize(
        _find_bad_key_documents(parsed_df.filter("problem IS NULL")), "bad_keys"
    )
    return (
        parsed_df.join(
            bad_keys_df.selectExpr("digest", "'bad_key' AS fault"), "digest", "left"
        )
        .withColumn("problem", coalesce("problem", "fault"))
        .drop("digest", "downloads", "fault")
    )


def filter_new_fetches(fetches_df: DataFrame, snapshots_df: DataFrame) -> DataFrame:
    """Return the fetches whose requested version is not stored yet."""
    stored_versions_df = snapshots_df.selectExpr("version AS requested_version")
    return skew_join(fetches_df, stored_versions_df, ["requested_version"], "left_anti")


def get_earliest_documents(validated_df: DataFrame) -> DataFrame:
    """Return the earliest fetch of each version as (version, fetched_at, fetch_id, doc)."""
    return (
        validated_df.filter("own_version IS NOT NULL")
        .groupBy("own_version")
        .agg(expr("min(struct(fetched_at, fetch_id, doc)) AS earliest"))
        .selectExpr("own_version AS version", "earliest.*")
    )


def compute_load_outcomes(fetches_df: DataFrame, validated_df: DataFrame) -> DataFrame:
    """Return the load outcome of each fetch, given the validation results for new versions.

    The first valid fetch of a version is 'loaded'. Earlier fetches report their validation
    problem, and later ones are 'already_loaded'.
    """
    first_valid_df = (
        validated_df.filter("problem IS NULL")
        .groupBy("requested_version")
        .agg(expr("min(struct(fetched_at, fetch_id)) AS loader"))
    )
    outcome_expr = """
        CASE WHEN entries IS NULL OR struct(fetched_at, fetch_id) > loader THEN 'already_loaded'
             ELSE coalesce(problem, 'loaded') END
    """
    joined_df = fetches_df.join(
        validated_df.select("fetch_id", "entries", "problem"), "fetch_id", "left"
    )
    return skew_join(
        joined_df, first_valid_df, ["requested_version"], "left"
    ).selectExpr(
        "fetch_id",
        "requested_version",
        f"{outcome_expr} AS outcome",
        "IF(fetch_id = loader.fetch_id, entries, NULL) AS entries",
    )
