import hashlib
import io
import urllib.error
import urllib.request
import zipfile
from functools import partial

import pyarrow.parquet as pq
import pytest

from modulelake import Store
from modulelake.operators import downloads
from modulelake.plans import downloads as jobs
from modulelake.sources import archives, mirrors
from modulelake.sources.files import PendingFile, Opener
from modulelake.sources.tables import read_with_locations
from tests.samples import make_registry_document
from tests.support import (
    make_archive,
    arrow_table,
    collect_sorted,
    read_stored_contents,
    with_stored_content,
    write_tables,
)

GOOD = make_archive(
    (".SQLite3", b"module"), ("old/", b""), ("old/../../notes.txt", b"notes")
)
# Synthetic corruption: the last member has a checksum mismatch.
CORRUPT_ARCHIVE = GOOD.replace(b"txtnotes", b"txtNOTES")


def folder(spark, store_dir):
    store = Store(spark, store_dir)
    files_df = with_stored_content(store, store.read(jobs.FOLDERS))
    return dict(collect_sorted(files_df, "file_name", "content"))


def test_archive_extraction_is_all_or_nothing(spark, store):
    corrupt = make_archive(("sound", b"lost too"), ("txt", b"notes")).replace(
        b"txtnotes", b"txtNOTES"
    )
    contents = {
        "good": GOOD,
        "corrupt": corrupt,
        "cut": GOOD[:-9],
        "empty": b"",
        "null": None,
    }
    archives_df = spark.createDataFrame(
        list(contents.items()), "url STRING, content BINARY"
    )
    extracted_df = archives.unpack(archives_df, store.area)
    assert collect_sorted(
        extracted_df.selectExpr("url", "position", "sha256", "error IS NULL")
    ) == [
        ("corrupt", 0, None, False),
        ("cut", 0, None, False),
        ("empty", 0, None, False),
        ("good", 1, hashlib.sha256(b"module").hexdigest(), True),
        ("good", 3, hashlib.sha256(b"notes").hexdigest(), True),
        ("null", 0, None, False),
    ]
    assert read_stored_contents(store) == [b"module", b"notes"]


def test_fully_extracts_member_exceeding_spark_value_size_limit(spark):
    buffer = io.BytesIO()
    expected_hash = hashlib.sha256()
    block = bytes(1 << 24)
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        with archive.open("large", "w", force_zip64=True) as member:
            for _ in range(129):
                member.write(block)
                expected_hash.update(block)

    class FakeFileArea:
        """File area stub that only hashes and counts bytes, to avoid writing gigabytes to disk."""

        def draft(self, blocks):
            actual_hash, size = hashlib.sha256(), 0
            for chunk in blocks:
                actual_hash.update(chunk)
                size += len(chunk)
            return PendingFile("", size, actual_hash.hexdigest())

        def keep(self, pending_file):
            pass

    archives_df = spark.createDataFrame([(buffer.getvalue(),)], "content BINARY")
    extracted_df = archives.unpack(archives_df, FakeFileArea())
    assert collect_sorted(extracted_df, "size", "sha256") == [
        (129 << 24, expected_hash.hexdigest())
    ]


def test_rerun_retries_only_failed_downloads(spark, store, tmp_path):
    def run_download(name, *responses):
        data_dir = write_tables(
            tmp_path / name,
            registry_snapshots=[
                (1, make_registry_document(1, "A", "B")),
                (2, make_registry_document(2, "C", roots=())),
            ],
            downloads_status=[
                (1, "A", False, "old"),
                (1, "B", False, None),
                (2, "C", False, None),
            ],
            mirror_files=responses,
        )
        return collect_sorted(
            jobs.download_modules(spark, data_dir, store.root).drop("version", "url")
        )

    assert run_download(
        "first",
        ("https://a.example/A.zip", 200, CORRUPT_ARCHIVE),
        ("https://b.example/A.zip", 200, GOOD),
        ("https://a.example/B.zip", 503, GOOD),
    ) == [
        ("A", True, None, 2),
        (
            "B",
            False,
            "https://a.example/B.zip: HTTP 503\nhttps://b.example/B.zip: not found\n",
            2,
        ),
        ("C", False, "no mirrors", 0),
    ]
    retry_response = (
        "https://a.example/B.zip",
        200,
        make_archive(("old/../../notes.txt", b"later")),
    )
    assert run_download("second", retry_response) == [
        ("A", True, None, 0),
        ("B", True, None, 1),
        ("C", False, "no mirrors", 0),
    ]
    assert folder(spark, store.root) == {
        "A.SQLite3": b"module",
        "old/../../notes.txt": b"later",
    }
    assert not list(tmp_path.parent.rglob("notes.txt"))


def test_failover_does_not_decode_a_row_group_per_archive(
    spark, store, tmp_path, monkeypatch
):
    open_log = tmp_path / "decoded"

    class SpyOpener(Opener):
        def open(self, source):
            if source.endswith(".parquet"):
                with open_log.open("a") as file:
                    file.write("x")
            return super().open(source)

    monkeypatch.setattr(archives, "Opener", SpyOpener)
    content_by_host = {
        "a": b"",
        "b": CORRUPT_ARCHIVE,
        "c": GOOD,
        "d": make_archive(("unused", b"never opened")),
    }
    entries = [
        (1, str(n), "M", [f"{host}/{n}" for host in "aabcd"[n % 4 :]])
        for n in range(2000)
    ]
    responses = [
        (f"{host}/{n}", 200, content_by_host[host])
        for host in content_by_host
        for n in range(2000)
    ]
    table = arrow_table("mirror_files", responses)
    pq.write_table(table, tmp_path / "mirror_files.parquet", row_group_size=2000)
    outcomes_df, _ = downloads.extract_with_failover(
        spark.createDataFrame(
            entries, "version INT, abr STRING, fil STRING, urls ARRAY<STRING>"
        ),
        read_with_locations(spark, str(tmp_path), "mirror_files"),
        store.area,
    )
    expected = sorted((abr, len(urls) - 1, f"c/{abr}") for _, abr, _, urls in entries)
    assert collect_sorted(outcomes_df, "abr", "attempts", "url") == expected
    assert read_stored_contents(store) == [b"module", b"notes"]
    assert len(open_log.read_text()) < 100


def test_stored_archives_are_not_refetched(spark, store, tmp_path):
    def run_download(name, *responses):
        snapshots = [
            (1, make_registry_document(1, "OLD")),
            (2, make_registry_document(2, "A", "B")),
        ]
        data_dir = write_tables(
            tmp_path / name, registry_snapshots=snapshots, mirror_files=responses
        )
        report_df = jobs.download_current_version(spark, data_dir, store.root)
        return collect_sorted(report_df, "fil", "attempts", "outcome", "files")

    first = run_download("first", ("https://b.example/A.zip", 200, CORRUPT_ARCHIVE))
    assert first == [("A", 2, "bad_archive", 0), ("B", 2, "failed", 0)]
    second = run_download(
        "second", *((f"https://a.example/{name}.zip", 200, GOOD) for name in "AB")
    )
    assert second == [("A", 2, "bad_archive", 0), ("B", 1, "unpacked", 2)]
    reopened_store = Store(spark, store.root)
    archives_df = with_stored_content(
        reopened_store, reopened_store.read(jobs.ARCHIVES)
    )
    assert collect_sorted(archives_df, "fil", "content") == [
        ("A", CORRUPT_ARCHIVE),
        ("B", GOOD),
    ]
    assert reopened_store.read(jobs.FAILED_TRANSFERS).count() == 3


def test_live_fetch_fails_over_between_file_mirrors(spark, store, tmp_path):
    for name, content in {
        "a/A ◇.zip": CORRUPT_ARCHIVE,
        "b/A ◇.zip": GOOD,
        "a/ю.zip": make_archive(),
    }.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    names = ["A ◇", "GONE", "ю"]
    roots = [(tmp_path / name).as_uri() for name in "ab"]
    data_dir = write_tables(
        tmp_path / "data",
        registry_snapshots=[(1, make_registry_document(1, *names, roots=roots))],
        downloads_status=[(1, name, False, None) for name in names],
    )
    rejected_rows = jobs.download_from_live_mirrors(
        spark, data_dir, store.root
    ).collect()
    assert all("not allowed" in row.errors for row in rejected_rows)
    fetch_local = partial(
        mirrors.fetch_live, client=mirrors.MirrorClient(schemes=["file"])
    )
    ledger_df = jobs.download_from_live_mirrors(
        spark, data_dir, store.root, fetch_local
    )
    assert collect_sorted(ledger_df, "abr", "downloaded", "attempts") == [
        ("A ◇", True, 2),
        ("GONE", False, 2),
        ("ю", True, 1),
    ]
    assert folder(spark, store.root)["A ◇.SQLite3"] == b"module"
    report_df = jobs.download_current_version(spark, data_dir, mirrors=fetch_local)
    assert collect_sorted(report_df, "outcome") == [
        ("bad_archive",),
        ("failed",),
        ("unpacked",),
    ]


@pytest.fixture
def requests(monkeypatch):
    """Mock HTTP responses based on the hostname and record the requested URLs."""
    requested_urls = []

    class FakeResponse(io.BytesIO):
        status = 200

    def fake_urlopen(url, timeout):
        requested_urls.append(url)
        if "busy" in url:
            raise urllib.error.HTTPError(url, 503, "busy", {}, io.BytesIO())
        if "silent" in url:
            raise TimeoutError("timed out")
        if "flaky" in url and len(requested_urls) <= 3:
            raise ConnectionResetError("reset")
        return FakeResponse(GOOD if "good" in url else b"<html>")

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    return requested_urls


def test_http_failover_stops_at_first_valid_archive(requests, store):
    urls = [
        f"https://{host}.example/A"
        for host in ("busy", "silent", "page", "good", "unused")
    ]
    results = mirrors.MirrorClient().try_in_order(store.area, urls)
    assert [
        (result.get("status"), result.get("reason"), result["sound"])
        for result in results
    ] == [
        (503, None, False),
        (None, "timed out", False),
        (200, None, False),
        (200, None, True),
    ]
    assert requests == urls[:4]


@pytest.mark.parametrize("rest, tries", [(600, 2), (0, 5)])
def test_unresponsive_host_is_deprioritized_during_cooldown(
    requests, store, rest, tries
):
    client = mirrors.MirrorClient(patience=2, rest=rest)
    timeout_url = "https://silent.example/A"
    healthy_url = "https://good.example/A"
    results = [
        result
        for _ in range(5)
        for result in client.try_in_order(store.area, [timeout_url, healthy_url])
    ]
    assert [result["sound"] for result in results if result["url"] == healthy_url] == [
        True
    ] * 5
    assert (
        requests.count(timeout_url)
        == sum("reason" in result for result in results)
        == tries
    )


def test_recovered_host_serves_all_remaining_entries(requests, store):
    client = mirrors.MirrorClient()
    urls = [f"https://good-but-flaky.example/{i}" for i in range(1000)]
    results = [
        result for url in urls for result in client.try_in_order(store.area, [url])
    ]
    assert requests == urls and sum(result["sound"] for result in results) == 997


def test_skipped_url_does_not_count_as_attempt(spark, tmp_path):
    (tmp_path / "A.zip").write_bytes(GOOD)
    responses_df = spark.createDataFrame(
        [
            ("https://a.example/A.zip", None, None, False),
            ("https://b.example/A.zip", 200, (tmp_path / "A.zip").as_uri(), True),
        ],
        "url STRING, status INT, location STRING, asked BOOLEAN",
    )
    data_dir = write_tables(
        tmp_path / "data",
        registry_snapshots=[(1, make_registry_document(1, "A"))],
        downloads_status=[(1, "A", False, None)],
    )
    ledger_df = jobs.download_from_live_mirrors(
        spark, data_dir, mirrors=lambda entries_df: responses_df
    )
    assert collect_sorted(ledger_df, "downloaded", "attempts") == [(True, 1)]
