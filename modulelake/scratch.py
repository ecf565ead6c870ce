"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A written table survives the loss of executors, can be read column by column, and has a known size,
so Spark can tell before a join starts whether it is small enough to broadcast.
"""

from __future__ import annotations

import functools
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import SparkContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

_short_lived_paths: ContextVar[list[str] | None] = ContextVar(
    "short_lived_paths", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only a local session may fall back to a temporary one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="modulelake-"))
    return context.getCheckpointDir()


@functools.cache
def _create_run_folder(context: SparkContext, parent: str) -> str:
    """Create a per-application subdirectory that is deleted when the application exits."""
    run_dir = context._jvm.org.apache.hadoop.fs.Path(
        parent, f"modulelake-{uuid.uuid4().hex}"
    )
    file_system = run_dir.getFileSystem(context._jsc.hadoopConfiguration())
    file_system.mkdirs(run_dir)
    file_system.deleteOnExit(run_dir)
    return run_dir.toString()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path, deleted when the application or enclosing ``short_lived`` exits."""
    path = f"{_create_run_folder(spark.sparkContext, get_shared_folder(spark))}/{label}-{uuid.uuid4().hex}"
    if (tracked_paths := _short_lived_paths.get()) is not None:
        tracked_paths.append(path)
    return path


def _remove_scratch_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a path returned by ``scratch_path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
        hadoop_path, True
    )


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the tables that were materialized inside the block."""
    tracked_paths: list[str] = []
    token = _short_lived_paths.set(tracked_paths)
    try:
        yield
    finally:
        _short_lived_paths.reset(token)
        for path in tracked_paths:
            _remove_scratch_path(spark, path)


def write_parquet(df: DataFrame, path: str, **options: object) -> None:
    """Write ``df`` to a new Parquet directory.

    By default, Parquet checks the row group size only every 100 rows or more. When each row holds
    a whole file, that makes row groups too large to write or read, so tables with binary columns
    are checked after every row.
    """
    if "binary" in dict(df.dtypes).values():
        options |= {
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 1,
        }
    df.write.options(**options).parquet(path)


def _read_back(df: DataFrame, path: str, spark: SparkSession) -> DataFrame:
    write_parquet(df, path)
    return spark.read.schema(df.schema).parquet(path)


def _observe_aggregates(
    df: DataFrame, aggregates: dict[str, str]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    metrics = [expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()]
    return df.observe(observation, *metrics), observation


def materialize(
    df: DataFrame, label: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write ``df`` to a scratch path and read it back, using the ``spark`` session if given."""
    spark = spark or df.sparkSession
    return _read_back(df, scratch_path(spark, label), spark)


def materialize_with_metrics(
    df: DataFrame, label: str, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also evaluate the named SQL aggregates in the same pass."""
    df, observation = _observe_aggregates(df, aggregates)
    return materialize(df, label), observation.get


class IterationCheckpointer:
    """Checkpoints the state of an iterative job, keeping at most two checkpoints in storage.

    Once a checkpoint is fully written, the previous one is deleted and can no longer be read.
    Checkpoints outlive any ``short_lived`` block entered after this object was created, so an
    iteration can use such a block for its temporary tables.
    """

    def __init__(self, label: str) -> None:
        self._label = label
        self._scope = copy_context()
        self._latest: str | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Checkpoint the next state, which may be derived from the previous checkpoint."""
        spark = df.sparkSession
        path = self._scope.run(scratch_path, spark, self._label)
        state = _read_back(df, path, spark)
        if self._latest:
            _remove_scratch_path(spark, self._latest)
        self._latest = path
        return state

    def advance_measured(
        self, df: DataFrame, **aggregates: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like ``advance``, but also evaluate the named SQL aggregates in the same pass."""
        df, observation = _observe_aggregates(df, aggregates)
        return self.advance(df), observation.get
