"""Mirror failover, archive extraction and per-version file listings.

These operators work on ``responses``: a table of (url, status, location) with one row per URL,
which is either a mirror snapshot or the output of ``sources.mirrors.fetch_live``. Only URLs,
digests and locations are joined; archive bytes are read by the task that extracts them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from modulelake.functions.names import extracted_file_name
from modulelake.functions.urls import escape_url
from modulelake.operators.ledgers import DOWNLOAD_KEY
from modulelake.operators.skew import skew_join, union_all
from modulelake.scratch import materialize, materialize_with_metrics
from modulelake.sources import archives
from modulelake.sources.files import ContentAddressedStore

URL_STATES = ("good", "bad_archive", "refused", "not_found")
_FILE_COLUMNS = ("abr", "position", "size", "sha256")

# Once at most this many candidate lists per core still have fallbacks, failing over within each
# task is cheaper than running another round.
LAST_ROUND_PER_CORE = 100


def build_fetch_plan(entries: DataFrame) -> DataFrame:
    """Return one row per entry and escaped URL to try. Entries without URLs get attempt 0."""
    return entries.selectExpr(
        *DOWNLOAD_KEY, "fil", "posexplode_outer(urls) AS (index, url)"
    ).selectExpr(
        *DOWNLOAD_KEY,
        "coalesce(index + 1, 0) AS attempt",
        "fil",
        f"{escape_url('url')} AS url",
    )


def get_successful_responses(
    responses: DataFrame, requested_urls: DataFrame
) -> DataFrame:
    """Return (url, location) for the ``requested_urls`` that responded with HTTP 200."""
    successful = responses.filter("status = 200").select("url", "location")
    return successful.join(requested_urls.select("url").distinct(), "url", "left_semi")


def _get_failed_responses(responses: DataFrame) -> DataFrame:
    reason_expr = "reason" if "reason" in responses.columns else "NULL"
    state_expr = (
        "IF(asked, 'refused', 'not_asked')"
        if "asked" in responses.columns
        else "'refused'"
    )
    return responses.filter("NOT status <=> 200").selectExpr(
        "url",
        f"{state_expr} AS state",
        f"coalesce('HTTP ' || status, {reason_expr}, 'no answer') AS error",
    )


def _get_executed_attempts(plan: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the planned attempts that were executed, each with a ``location`` or an ``error``."""
    successful = responses.filter("status = 200").selectExpr(
        "url", "'delivered' AS state", "location"
    )
    attempts = skew_join(
        plan, union_all([successful, _get_failed_responses(responses)]), ["url"], "left"
    )
    return materialize(
        attempts.filter("NOT state <=> 'not_asked'").selectExpr(
            *plan.columns, "location", "IF(state IS NULL, 'not found', error) AS error"
        ),
        "tries",
    )


def probe_attempts(attempts: DataFrame, responses: DataFrame) -> DataFrame:
    """Add each attempt's ``state``, with its ``error`` or the ``edition`` of its archive."""
    attempts = materialize(attempts, "attempts")
    verified = archives.verify_archives(
        get_successful_responses(responses, attempts)
    ).selectExpr("*", "IF(error IS NULL, 'good', 'bad_archive') AS state")
    url_states = union_all([verified, _get_failed_responses(responses)])
    return skew_join(attempts, url_states, ["url"], "left").selectExpr(
        *attempts.columns,
        "coalesce(state, 'not_found') AS state",
        "IF(state IS NULL, 'not found', error) AS error",
        "edition",
    )


def _extract_in_rounds(
    candidates: DataFrame, store: ContentAddressedStore
) -> DataFrame:
    """Extract each ``copies`` list up to its first valid archive and return the members by URL.

    Each round opens the first candidate of every list in storage order. If that archive is corrupt,
    the rest of its list is deferred to the next round. Failing over immediately would make a task
    decode a whole row group for that one archive, and then decode its own row group again.
    """
    last_round_threshold = (
        LAST_ROUND_PER_CORE * candidates.sparkSession.sparkContext.defaultParallelism
    )
    round_results = []
    while True:
        candidates, metrics = materialize_with_metrics(
            candidates.distinct(), "choices", spares="count_if(size(copies) > 1)"
        )
        is_last_round = metrics["spares"] <= last_round_threshold
        batch = (
            candidates
            if is_last_round
            else candidates.selectExpr("slice(copies, 1, 1) AS copies").distinct()
        )
        round_results.append(
            materialize(archives.unpack_first_valid(batch, store), "members")
        )
        if is_last_round:
            return union_all(round_results).distinct()
        corrupt_urls = round_results[-1].filter("error IS NOT NULL").select("url")
        fallbacks = candidates.filter("size(copies) > 1").selectExpr(
            "copies[0].url AS url", "slice(copies, 2, size(copies)) AS copies"
        )
        candidates = skew_join(fallbacks, corrupt_urls, ["url"], "left_semi").select(
            "copies"
        )


def extract_with_failover(
    entries: DataFrame, responses: DataFrame, store: ContentAddressedStore
) -> tuple[DataFrame, DataFrame]:
    """Extract each entry's first valid archive into ``store``. Later candidates are never opened.

    Returns each entry's outcome (the successful URL, or the errors if all failed) and the archive
    members by URL. Identical candidate lists are deduplicated before extraction.
    """
    attempts = _get_executed_attempts(build_fetch_plan(entries), responses)
    sorted_copies_expr = (
        "sort_array(collect_list(struct(attempt, struct(url, location) AS copy))).copy"
    )
    successful = attempts.filter("error IS NULL")
    candidates = successful.groupBy(*DOWNLOAD_KEY).agg(
        expr(f"{sorted_copies_expr} AS copies")
    )
    members = _extract_in_rounds(
        candidates.selectExpr("array_distinct(copies) AS copies"), store
    )

    archive_errors = members.filter("error IS NOT NULL").selectExpr(
        "url", "error AS damage"
    )
    failure_expr = "struct(attempt, concat(coalesce(url, 'no address'), ': ', error, '\\n') AS message)"
    failures_expr = (
        f"sort_array(collect_list({failure_expr}) FILTER (WHERE error IS NOT NULL))"
    )
    errors_expr = (
        "IF(failures[0].attempt = 0, 'no mirrors', array_join(failures.message, ''))"
    )
    precedes_success = (
        "it.attempt > 0 AND (success IS NULL OR it.attempt < success.attempt)"
    )
    outcomes = (
        skew_join(attempts, archive_errors, ["url"], "left")
        .withColumn("error", coalesce("error", "damage"))
        .groupBy(*DOWNLOAD_KEY, "fil")
        .agg(
            expr("min(struct(attempt, url)) FILTER (WHERE error IS NULL) AS success"),
            expr(f"{failures_expr} AS failures"),
        )
        .selectExpr(
            *DOWNLOAD_KEY,
            "fil",
            "success IS NOT NULL AS downloaded",
            f"IF(success IS NULL, {errors_expr}, NULL) AS errors",
            f"size(filter(failures, it -> {precedes_success})) + INT(success IS NOT NULL) AS attempts",
            "success.url",
        )
    )
    return materialize(outcomes, "outcomes"), members


def transfers_by_file_name(entries: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the attempts made when entries with the same ``fil`` share a single download.

    Attempts are ordered by (abr, attempt) and stop at the first HTTP 200, even if its archive is
    invalid. All earlier attempts have an ``error``.
    """
    attempts = _get_executed_attempts(
        build_fetch_plan(entries).filter("fil IS NOT NULL AND url IS NOT NULL"),
        responses,
    )
    first_successes = (
        attempts.filter("error IS NULL")
        .groupBy("version", "fil")
        .agg(expr("min(struct(abr, attempt)) AS success"))
    )
    return (
        skew_join(attempts, first_successes, ["version", "fil"], "left")
        .filter("success IS NULL OR struct(abr, attempt) <= success")
        .drop("success", "location")
    )


def transfer_report(attempts: DataFrame, members: DataFrame) -> DataFrame:
    """Report the attempt count and the download and extraction outcome for each file name."""
    file_stats = attempts.groupBy("fil", "version").agg(
        expr("max(abr) FILTER (WHERE error IS NULL) AS abr"),
        expr("max(url) FILTER (WHERE error IS NULL) AS url"),
        expr("INT(count(*)) AS attempts"),
    )
    archive_stats = members.groupBy("url").agg(
        expr("count(member) AS files"), expr("count(error) > 0 AS broken")
    )
    outcome_expr = "IF(url IS NULL, 'failed', IF(broken, 'bad_archive', 'unpacked'))"
    return skew_join(file_stats, archive_stats, ["url"], "left").selectExpr(
        *file_stats.columns,
        f"{outcome_expr} AS outcome",
        "INT(coalesce(files, 0)) AS files",
    )


def assign_member_names(downloads: DataFrame, members: DataFrame) -> DataFrame:
    """Assign each archive member its output file name within the entry's version folder.

    The folder is a table and file names are only column values, so path traversal is not possible.
    """
    return skew_join(
        downloads.filter("url IS NOT NULL").select(*DOWNLOAD_KEY, "fil", "url"),
        members.filter("error IS NULL").select("url", "member", *_FILE_COLUMNS[1:]),
        ["url"],
    ).selectExpr(
        "version",
        f"{extracted_file_name('member', 'fil')} AS file_name",
        *_FILE_COLUMNS,
        "url",
    )


def resolve_name_collisions(named_members: DataFrame) -> DataFrame:
    """Deduplicate by version and file name, keeping the greatest abr's last archive member."""
    return (
        named_members.groupBy("version", "file_name")
        .agg(
            expr(f"max(struct({', '.join(_FILE_COLUMNS)})) AS last"),
            expr("count(*) AS writes"),
        )
        .select("version", "file_name", "last.*", "writes")
    )


def host_health(mirror_urls: DataFrame, responses: DataFrame) -> DataFrame:
    """Count each host alias's URLs by state, and the entries it is the only working source for."""
    attempts = mirror_urls.filter("url IS NOT NULL").selectExpr(
        *DOWNLOAD_KEY, "alias", f"{escape_url('url')} AS url"
    )
    probed = materialize(
        probe_attempts(attempts, responses).drop("error", "edition"), "probed"
    )
    url_states = probed.select("alias", "url", "state").distinct()
    sole_sources = (
        probed.filter("state = 'good'")
        .groupBy(*DOWNLOAD_KEY)
        .agg(expr("min(alias) AS alias"), expr("min(alias) = max(alias) AS sole"))
    )
    return (
        union_all([url_states, sole_sources])
        .groupBy("alias")
        .agg(
            expr("count(state) AS addresses"),
            *(expr(f"count_if(state = '{state}') AS {state}") for state in URL_STATES),
            expr("count_if(sole) AS sole_source"),
        )
    )


def find_mirror_conflicts(entries: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the entries whose working mirrors serve more than one edition."""
    with_distinct_urls = entries.selectExpr(
        *DOWNLOAD_KEY,
        "fil",
        f"array_distinct(transform(urls, url -> {escape_url('url')})) AS urls",
    )
    return (
        probe_attempts(build_fetch_plan(with_distinct_urls), responses)
        .filter("state = 'good'")
        .groupBy(*DOWNLOAD_KEY)
        .agg(expr("sort_array(collect_list(struct(attempt, url, edition))) AS good"))
        .selectExpr(
            *DOWNLOAD_KEY,
            "size(good) AS copies",
            "size(array_distinct(good.edition)) AS editions",
            "good[0].url AS first_url",
            "size(filter(good, copy -> copy.edition = good[0].edition)) AS first_copies",
        )
        .filter("editions > 1")
    )
