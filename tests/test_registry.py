import json

import pytest

from modulelake import Store
from modulelake.operators import registry
from modulelake.operators.keys import DuplicateKeyError
from modulelake.plans import registry as jobs
from modulelake.plans.downloads import download_modules
from tests.samples import make_registry_document, timestamp_at_minute
from tests.support import make_archive, collect_sorted, write_tables

HOSTS = [
    {"alias": "a", "path": "a/%s", "priority": 2, "weight": 1},
    {"alias": "b", "path": "b/%s/%s", "priority": 10, "weight": 1},
    {"alias": "c", "path": "c/%s", "priority": "2", "weight": 5},
    {"alias": "unranked", "path": "u/%s"},
    {"alias": "unweighted", "priority": 2},
]


@pytest.fixture
def snapshots(spark):
    return lambda *rows: spark.createDataFrame(rows, "version BIGINT, doc STRING")


def test_mirrors_are_sorted_lexicographically_and_resolved_per_version(snapshots):
    downloads = [
        {"abr": "ALL", "url": [f"{{{host['alias']}}}X" for host in HOSTS]},
        {"abr": "LONE", "url": "{a}X ◇"},
        {"abr": "NOHOST", "url": ["{A}X", None]},
        {"abr": "NOURL"},
        {"abr": "TWICE", "url": ["{a}X", "{a}X"]},
    ]
    v1_doc = json.dumps({"hosts": HOSTS, "downloads": downloads})
    v2_doc = json.dumps({"downloads": downloads[:1]})
    manifest_df = registry.manifest(snapshots((1, v1_doc), (2, v2_doc)))
    assert collect_sorted(manifest_df, "version", "abr", "urls") == [
        (1, "ALL", ["b/X/X", None, "c/X", "a/X", "u/X"]),
        (1, "LONE", ["a/X ◇"]),
        (1, "NOHOST", None),
        (1, "NOURL", None),
        (1, "TWICE", ["a/X", "a/X"]),
        (2, "ALL", None),
    ]


def test_document_keys_do_not_collide_with_number_wrapper_key(snapshots):
    fake_wrapper = {"number_as_written": "x"}
    downloads = [
        {
            "abr": "A",
            "des": fake_wrapper,
            "lds": [fake_wrapper, {"number_as_written_": 1}],
        }
    ]
    entry = registry.entries(
        snapshots((1, json.dumps({"downloads": downloads})))
    ).first()
    assert (entry.des, json.loads(entry.lds)) == (None, downloads[0]["lds"])


def test_fields_are_parsed_verbatim(snapshots):
    doc = r"""{"hosts": [7, {"alias": 1, "priority": 2.0, "weight": [1]}], "downloads": [
        {"abr": 7, "aln": 1.50, "reg": 1e3, "des": "[1]", "inf": [1], "fil": {"a": 1}, "upd": true,
         "cmt": "\"siz\": 1.50", "siz": -0, "lds": {"des": 2.50}, "def": "true", "hid": 1},
        {"lds": {"k": 1, "k": 2}, "abr": "first", "abr": "last", "def": "TRUE", "hid": false},
        {"abr": "quoted", "lds": "text", "aln": "{}",
         "siz": 123456789012345678901234567890123456789012}
    ]}"""
    plain_row, duplicate_key_row, quoted_row = (
        registry.entries(snapshots((1, doc))).orderBy("abr").collect()
    )
    assert plain_row[1:13] == (
        *("7", "1.50", "1e3", "[1]", '{"des":2.50}', None, None),
        *("true", '"siz": 1.50', True, "-0", None),
    )
    assert (duplicate_key_row.abr, duplicate_key_row["def"], duplicate_key_row.hid) == (
        "last",
        None,
        False,
    )
    assert json.loads(duplicate_key_row.lds) == {"k": 2}
    assert (quoted_row.lds, quoted_row.aln, len(quoted_row.siz)) == ('"text"', "{}", 42)
    hosts_df = registry.hosts(snapshots((1, doc)))
    assert collect_sorted(hosts_df, "position", "alias", "priority", "weight") == [
        (1, None, None, None),
        (2, "1", "2.0", None),
    ]


def test_load_registry_loads_each_version_once_and_is_idempotent(
    spark, store, tmp_path
):
    # The malformed response bodies are synthetic.
    fetches = [
        (1, make_registry_document(1, "OTHER"), "already_loaded"),
        (2, "<html>busy</html>", "bad_json"),
        (2, make_registry_document(2, "A")[:-1], "bad_json"),
        (2, make_registry_document(3, "A"), "wrong_version"),
        (2, '{"version": "2"}', "wrong_version"),
        (2, make_registry_document(2, "A", "A"), "bad_key"),
        (2, '{"version": 2, "downloads": [{"abr": ["A"]}]}', "bad_key"),
        (2, "\N{BYTE ORDER MARK}" + make_registry_document(2, "A", "B"), "loaded"),
        (2, None, "already_loaded"),
        (4, '{"version": 4.0}', "loaded"),
    ]
    input_dir = write_tables(
        tmp_path / "data",
        registry_snapshots=[(1, make_registry_document(1, "A"))],
        registry_fetches=[
            (-n, row[0], timestamp_at_minute(n), row[1])
            for n, row in enumerate(fetches)
        ],
        downloads_status=[(2, "A", True, "kept")],
    )
    outcomes_df = jobs.load_registry(spark, input_dir, store.root).orderBy(
        "fetch_id", ascending=False
    )
    assert [row.outcome for row in outcomes_df.collect()] == [
        outcome for *_, outcome in fetches
    ]
    reopened_store = Store(spark, store.root)
    assert collect_sorted(reopened_store.read(jobs.SNAPSHOTS), "version") == [
        (1,),
        (2,),
        (4,),
    ]
    assert collect_sorted(reopened_store.read(jobs.DOWNLOAD_LEDGER)) == [
        (1, "A", False, None),
        (2, "A", True, "kept"),
        (2, "B", False, None),
    ]
    rerun_df = jobs.load_registry(spark, input_dir, store.root)
    assert set(collect_sorted(rerun_df, "outcome")) == {("already_loaded",)}
    assert Store(spark, store.root).folders(jobs.SNAPSHOTS) == reopened_store.folders(
        jobs.SNAPSHOTS
    )


def test_overwriting_one_version_preserves_other_versions(store, snapshots):
    jobs.write_versions(
        store,
        snapshots(
            (9, make_registry_document(9, "007")),
            (2, make_registry_document(2, "A", "B")),
        ),
    )
    jobs.write_versions(store, snapshots((2, make_registry_document(2, "C"))))
    assert collect_sorted(jobs.read_version(store), "version", "abr") == [(9, "007")]
    assert collect_sorted(jobs.read_version(store, version=2), "abr") == [("C",)]
    jobs.write_versions(store, snapshots((10, make_registry_document(10))))
    assert jobs.read_version(store).isEmpty()


def test_manifest_with_duplicate_key_is_not_stored(spark, store, tmp_path):
    input_dir = write_tables(
        tmp_path / "data", registry_snapshots=[(1, make_registry_document(1, "A", "A"))]
    )
    with pytest.raises(DuplicateKeyError):
        jobs.download_manifest(spark, input_dir, store.root)
    assert jobs.MANIFEST not in Store(spark, store.root)


def test_incremental_loads_and_downloads_use_stored_state(spark, store, tmp_path):
    for version in (1, 2):
        input_dir = write_tables(
            tmp_path / str(version),
            registry_fetches=[
                (
                    1,
                    version,
                    timestamp_at_minute(0),
                    make_registry_document(version, "A"),
                )
            ],
            mirror_files=[("https://a.example/A.zip", 200, make_archive())],
        )
        jobs.load_registry(spark, input_dir, store.root)
    reopened_store = Store(spark, store.root)
    assert collect_sorted(reopened_store.read(jobs.MANIFEST), "version") == [(1,), (2,)]
    assert collect_sorted(jobs.read_version(reopened_store), "version") == [(2,)]
    ledger_df = download_modules(spark, input_dir, store.root)
    assert collect_sorted(ledger_df, "version", "downloaded") == [(1, True), (2, True)]
