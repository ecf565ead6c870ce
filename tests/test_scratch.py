from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException

from modulelake.scratch import IterationCheckpointer, materialize, short_lived
from tests.support import collect_sorted


def folder_of(table) -> Path:
    return Path(urlparse(table.inputFiles()[0]).path).parent


def test_advance_replaces_previous_checkpoint(spark):
    checkpointer = IterationCheckpointer("state")
    unrelated_df = materialize(spark.range(1), "state")
    first_df = checkpointer.advance(spark.range(3))
    folder = folder_of(first_df)
    second_df, metrics = checkpointer.advance_measured(
        first_df.selectExpr("2 * id AS id"), total="sum(id)"
    )
    assert not folder.exists()
    assert collect_sorted(second_df) == [(0,), (2,), (4,)] and metrics == {"total": 6}
    assert collect_sorted(unrelated_df) == [(0,)]


def test_failed_iteration_keeps_previous_checkpoint(spark):
    checkpointer = IterationCheckpointer("state")
    first_df = checkpointer.advance(spark.range(1))
    with pytest.raises(SparkRuntimeException):
        checkpointer.advance(first_df.filter("assert_true(id < 0) IS NULL"))
    assert collect_sorted(first_df) == [(0,)]


def test_checkpoint_survives_cleanup_of_intermediate_tables(spark):
    checkpointer = IterationCheckpointer("state")
    with short_lived(spark):
        intermediate_df = materialize(spark.range(1), "working")
        folder = folder_of(intermediate_df)
        state_df = checkpointer.advance(intermediate_df)
    assert not folder.exists()
    assert collect_sorted(state_df) == [(0,)]


def test_short_lived_removes_only_tables_in_its_scope(spark):
    outer_df = materialize(spark.range(1), "state")
    with short_lived(spark):
        scoped_dfs = materialize(outer_df, "state"), IterationCheckpointer(
            "state"
        ).advance(outer_df)
        folders = list(map(folder_of, scoped_dfs))
    assert not any(folder.exists() for folder in folders)
    assert collect_sorted(outer_df) == [(0,)]
