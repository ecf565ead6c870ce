from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.errors import PySparkException

from modulelake import Store
from modulelake.scratch import (
    materialize,
    materialize_with_metrics,
    get_shared_folder,
    short_lived,
)
from modulelake.store import ConcurrentWriteError
from tests.support import collect_sorted


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(rows, "name STRING, size INT")


def test_replace_supports_self_referencing_query(store, pairs):
    store.replace("sizes", pairs(("007", 1)))
    store.replace("sizes", store.read("sizes").selectExpr("name", "size + 1 AS size"))
    assert collect_sorted(Store(store.spark, store.root).read("sizes")) == [("007", 2)]


def test_failed_transaction_leaves_tables_unchanged(store, pairs):
    store.replace("first", pairs(("old", 1)))
    with pytest.raises(PySparkException), store.transaction() as txn:
        txn.replace("first", pairs(("new", 2)))
        txn.mark("step", 2)
        txn.replace(
            "second", pairs(("new", 0)).selectExpr("INT(raise_error(name)) AS failure")
        )
    for reader in (store, Store(store.spark, store.root)):
        assert (reader.tables(), reader.mark("step")) == (["first"], None)
        assert collect_sorted(reader.read("first")) == [("old", 1)]


def test_merge_replaces_and_deletes_groups_without_full_rewrite(store, pairs):
    store.replace("sizes", pairs(("a", 1), ("a", 2), ("b", 3), ("c", 4)))
    (original_folder,) = store.folders("sizes")
    for rows, group_keys in [([("a", 5), ("d", 6)], "abd"), ([("b", 7)], "bd")]:
        with store.transaction() as txn:
            txn.merge(
                "sizes",
                pairs(*rows),
                pairs(*((name, 0) for name in group_keys)).drop("size"),
            )
    expected = [("a", 5), ("b", 7), ("c", 4)]
    assert collect_sorted(store.read("sizes")) == expected
    assert store.folders("sizes")[0] == original_folder
    store.compact("sizes")
    assert (collect_sorted(store.read("sizes")), len(store.folders("sizes"))) == (
        expected,
        1,
    )


def test_append_rejects_schema_mismatch(store, pairs):
    store.replace("sizes", pairs(("a", 1)))
    with pytest.raises(ValueError, match="holds"), store.transaction() as txn:
        txn.append("sizes", pairs(("b", 2)).drop("size"))


def test_concurrent_write_is_rejected(store, pairs):
    concurrent_store = Store(store.spark, store.root)
    store.replace("sizes", pairs(("first", 1)))
    with pytest.raises(ConcurrentWriteError):
        concurrent_store.replace("sizes", pairs(("second", 2)))
    assert collect_sorted(Store(store.spark, store.root).read("sizes")) == [
        ("first", 1)
    ]


def test_ignores_unrelated_files_in_commit_log(store, pairs):
    store.replace("sizes", pairs(("a", 1)))
    for name in (".DS_Store", "0000000007.json.bak"):
        Path(store.root, "_commits", name).touch()
    assert collect_sorted(Store(store.spark, store.root).read("sizes")) == [("a", 1)]


def test_intermediate_tables_are_written_to_shared_folder(spark):
    df, metrics = materialize_with_metrics(spark.range(5), "numbers", total="sum(id)")
    assert metrics == {"total": 10}
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in df.inputFiles()
    )


def test_only_tables_created_in_short_lived_scope_are_removed(spark):
    def get_input_paths(df):
        return [Path(urlsplit(uri).path) for uri in df.inputFiles()]

    outer_paths = get_input_paths(materialize(spark.range(1), "before"))
    with short_lived(spark):
        scoped_paths = get_input_paths(materialize(spark.range(1), "within"))
    assert all(path.exists() for path in outer_paths)
    assert scoped_paths and not any(path.exists() for path in scoped_paths)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
