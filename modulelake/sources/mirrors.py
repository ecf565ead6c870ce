"""Download archives from live mirrors on the executors, writing directly to shared storage."""

from __future__ import annotations

import http.client
import string
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from modulelake.functions.urls import escape_url
from modulelake.scratch import materialize, scratch_path
from modulelake.sources.archives import CorruptArchiveError, compute_edition_digest
from modulelake.sources.files import ContentAddressedStore, Opener, iter_blocks
from modulelake.sources.records import expand_records, register_pickle_by_value


class _DownloadError(Exception):
    """A download failed. ``args[0]`` is a dict with the HTTP ``status`` or failure ``reason``."""


def _parse_host(url: str) -> str:
    return url.partition("://")[2].partition("/")[0]


@dataclass
class MirrorClient:
    """Downloads archives with mirror failover. Each task uses its own copy of the client.

    Downloads have no limit on duration or size, and time out only after ``timeout`` seconds without
    progress. After ``patience`` consecutive connection failures, a host is tried last for a
    cooldown of ``rest`` seconds, so an unreachable primary mirror does not cost every entry a
    timeout. An entry fails only after all of its URLs have been tried. URLs come from the registry,
    which is untrusted: add 'file' to ``schemes`` only for a mirror mounted on the executors.
    """

    timeout: float = 30.0
    patience: int = 3
    rest: float = 120.0
    schemes: Sequence[str] = ("http", "https")
    _silences: dict[str, tuple[int, float]] = field(
        default_factory=dict, init=False, repr=False
    )
    _opener: Opener = field(default_factory=Opener, init=False, repr=False)

    def try_in_order(
        self, file_store: ContentAddressedStore, urls: Sequence[str]
    ) -> Iterator[dict]:
        """Try each URL and yield its result, stopping at the first valid archive.

        URLs deferred by a host cooldown and never tried are yielded last, with ``asked`` false.
        """
        deferred_urls = [url for url in urls if self._is_resting(url)]
        queue = [url for url in urls if url not in deferred_urls] + deferred_urls
        while queue:
            result = self._ask(file_store, queue.pop(0))
            yield result
            if result["sound"]:
                break
        yield from (
            {"url": url, "asked": False, "sound": False}
            for url in queue
            if url in deferred_urls
        )

    def _is_resting(self, url: str) -> bool:
        failure_count, last_failure_at = self._silences.get(_parse_host(url), (0, 0.0))
        return (
            failure_count >= self.patience
            and time.monotonic() < last_failure_at + self.rest
        )

    def _ask(self, file_store: ContentAddressedStore, url: str) -> dict:
        result = {"url": url, "asked": True, "sound": False}
        try:
            result |= {
                "status": 200,
                "location": file_store.keep(file_store.draft(self._transfer(url))),
            }
            compute_edition_digest(self._opener.open(result["location"]))
        except _DownloadError as error:
            return result | error.args[0]
        except CorruptArchiveError:
            return result
        return result | {"sound": True}

    def _transfer(self, url: str) -> Iterator[bytes]:
        failure_count, _ = self._silences.pop(_parse_host(url), (0, 0.0))
        try:
            if urllib.parse.urlsplit(url).scheme not in self.schemes:
                raise ValueError("this kind of address is not allowed")
            # The HTTP request line must be ASCII; keep existing punctuation and escapes unchanged.
            encoded_url = urllib.parse.quote(url, safe=string.punctuation)
            with urllib.request.urlopen(encoded_url, timeout=self.timeout) as response:
                if response.status not in (None, 200):
                    raise _DownloadError({"status": response.status})
                yield from iter_blocks(response)
        except urllib.error.HTTPError as http_error:
            http_error.close()
            raise _DownloadError({"status": http_error.code}) from http_error
        except (OSError, ValueError, http.client.HTTPException) as error:
            if isinstance(error, OSError) and _parse_host(url):
                self._silences[_parse_host(url)] = failure_count + 1, time.monotonic()
            raise _DownloadError({"reason": str(error)}) from error


def fetch_live(
    entries: DataFrame,
    connections: int | None = None,
    client: MirrorClient | None = None,
) -> DataFrame:
    """Try each entry's ``urls`` in order until one serves a valid archive.

    Returns the mirror responses as (url, status, location, reason, asked), with one row per URL.
    Entries with identical URL lists share one download, and at most ``connections`` downloads run
    concurrently. Results are materialized before they are shuffled, so losing an executor repeats
    only the downloads of its running tasks.
    """
    spark = entries.sparkSession
    url_lists = (
        entries.filter("urls IS NOT NULL")
        .selectExpr(
            f"transform(array_compact(urls), url -> {escape_url('url')}) AS urls"
        )
        .distinct()
        .repartition(connections or spark.sparkContext.defaultParallelism)
    )
    file_store = ContentAddressedStore(spark, scratch_path(spark, "archives"))
    attempts = expand_records(
        url_lists,
        partial((client or MirrorClient()).try_in_order, file_store),
        ["urls"],
        [],
        "url STRING, status INT, location STRING, reason STRING, asked BOOLEAN, sound BOOLEAN",
    )
    best_response = expr(
        "max(struct(sound, asked, status, location, reason)) AS answer"
    )
    responses = materialize(attempts, "transfers").groupBy("url").agg(best_response)
    return responses.select("url", "answer.*").drop("sound")


register_pickle_by_value(__name__)
