"""Parquet storage for published tables and ledgers, with atomic multi-table commits.

Data files are never overwritten or deleted. Each write goes to a new directory, and a small
numbered commit file then records which directories make up each table. A job that fails before
committing leaves every table unchanged. A store supports one writer at a time.
"""

from __future__ import annotations

import copy
import json
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from modulelake.operators.skew import skew_join
from modulelake.scratch import scratch_path, write_parquet
from modulelake.sources.files import ContentAddressedStore

CONCURRENT_WRITES = 8

# A commit lists each table's data directories and its tombstones (keys deleted or replaced).
_SECTIONS = ("tables", "replaced")


class ConcurrentWriteError(RuntimeError):
    """Another writer committed to the store since it was opened."""


class Store:
    """The tables under ``root``. Without a root, they last only as long as the Spark application.

    Tables reference archives and unpacked files by SHA-256, and ``area`` stores their content.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root) if root else scratch_path(spark, "store")
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._state = self._load_state()
        self.area = ContentAddressedStore(spark, f"{self.root}/files")

    def __contains__(self, name: str) -> bool:
        return name in self._state["tables"]

    def tables(self) -> list[str]:
        return sorted(self._state["tables"])

    def folders(self, name: str) -> list[str]:
        """Return a table's Parquet directories for external tools. Compact merged tables first."""
        return [
            f"{self.root}/{folder}" for folder in self._state["tables"][name]["folders"]
        ]

    def mark(self, name: str, default: Any = None) -> Any:
        """Return a commit metadata value, such as the current version or a stream's batch ID."""
        return self._state["marks"].get(name, default)

    def get(self, name: str) -> DataFrame | None:
        """Return the committed rows of a table, or None if it does not exist."""
        return self.read(name) if name in self else None

    def read(self, name: str, default: DataFrame | None = None) -> DataFrame:
        """Return the committed rows of a table, or ``default`` if it does not exist."""
        if name not in self:
            if default is None:
                raise KeyError(f"{self.root} has no table {name}")
            return default
        df = self._scan(self._state["tables"][name])
        if name in self._state["replaced"]:
            tombstones_df = self._scan(self._state["replaced"][name])
            key_cols = tombstones_df.columns[:-1]
            latest_df = (
                tombstones_df.groupBy(*key_cols)
                .max("_commit")
                .toDF(*key_cols, "_replaced")
            )
            live_df = skew_join(df, latest_df, key_cols, "left").filter(
                "_commit >= coalesce(_replaced, 0)"
            )
            df = live_df.select(*df.columns)
        return df.drop("_commit")

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction, and commit its writes atomically if the block exits without error."""
        with ThreadPoolExecutor(CONCURRENT_WRITES) as pool:
            txn = Transaction(self, pool)
            yield txn
            state = txn.finish()
        self._save_state(state)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return its new contents."""
        with self.transaction() as txn:
            txn.replace(name, df)
        return self.read(name)

    def compact(self, name: str) -> None:
        """Rewrite a table to consolidate the small directories left by appends and merges."""
        self.replace(name, self.read(name))

    def unused_folders(self) -> list[str]:
        """Return the unreferenced directories left by overwritten tables and failed writes.

        They are safe to delete while no writer is running, once earlier readers have finished.
        """
        tables = (
            table for section in _SECTIONS for table in self._state[section].values()
        )
        used = {
            "/".join(folder.split("/")[:3])
            for table in tables
            for folder in table["folders"]
        }
        all_folders = (
            f"{section}/{name}/{folder}"
            for section in _SECTIONS
            for name in self._names_in(section)
            for folder in self._names_in(f"{section}/{name}")
        )
        return sorted(
            f"{self.root}/{folder}" for folder in all_folders if folder not in used
        )

    def create_views(self) -> None:
        """Register every table as a temp view, replacing dots in its name with underscores."""
        for name in self.tables():
            self.read(name).createOrReplaceTempView(name.replace(".", "_"))

    def _scan(self, table: dict) -> DataFrame:
        folders = [f"{self.root}/{folder}" for folder in table["folders"]]
        return self.spark.read.schema(StructType.fromJson(table["schema"])).parquet(
            *folders
        )

    def _commit_path(self, commit_number: int):
        return self._path(f"{self.root}/_commits/{commit_number:010d}.json")

    def _names_in(self, folder: str) -> list[str]:
        path = self._path(f"{self.root}/{folder}")
        statuses = self._files.listStatus(path) if self._files.isDirectory(path) else []
        return [status.getPath().getName() for status in statuses]

    def _load_state(self) -> dict:
        names = self._names_in("_commits")
        commits = [
            int(name[:10]) for name in names if re.fullmatch(r"\d{10}\.json", name)
        ]
        if not commits:
            return {"commit": 0, "tables": {}, "replaced": {}, "marks": {}}
        stream = self._files.open(self._commit_path(max(commits)))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def _save_state(self, state: dict) -> None:
        temp_path = self._path(f"{self.root}/_drafts/{uuid.uuid4().hex}.json")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(state).encode())
        finally:
            stream.close()
        commit_path = self._commit_path(state["commit"])
        self._files.mkdirs(commit_path.getParent())
        if self._files.exists(commit_path) or not self._files.rename(
            temp_path, commit_path
        ):
            raise ConcurrentWriteError(
                f"{self.root} has changed; open it again and rerun the job"
            )
        self._state = state


class Transaction:
    """A set of writes committed atomically. They run concurrently, as separate Spark jobs."""

    def __init__(self, store: Store, pool: ThreadPoolExecutor) -> None:
        self._store = store
        self._pool = pool
        self._state = copy.deepcopy(store._state)
        self._state["commit"] += 1
        self._writes: dict[tuple[str, str], tuple[Future, dict]] = {}

    @property
    def number(self) -> int:
        """The commit number assigned to this transaction."""
        return self._state["commit"]

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table, creating it if it does not exist."""
        self._write("tables", name, df)

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite a table. ``df`` may be derived from the table itself."""
        self.drop(name)
        self.append(name, df)

    def append_stacked(
        self, prefix: str, df: DataFrame, columns_by_table: Mapping[str, Sequence[str]]
    ) -> None:
        """Append to the tables ``<prefix>.<table_name>`` in one write, partitioned by table name.

        Readers of each table see only the columns listed for it in ``columns_by_table``.
        """
        df = df.selectExpr("*", f"{self.number} AS _commit")
        folder = self._new_folder("tables", prefix)
        store = self._store

        def write_partitions() -> None:
            df.write.partitionBy("table_name").parquet(f"{store.root}/{folder}")
            for table in columns_by_table:
                store._files.mkdirs(
                    store._path(f"{store.root}/{folder}/table_name={table}")
                )

        future = self._submit(write_partitions)
        for table, columns in columns_by_table.items():
            schema = StructType([df.schema[column] for column in (*columns, "_commit")])
            metadata = self._enrol(
                "tables", f"{prefix}.{table}", schema, f"{folder}/table_name={table}"
            )
            self._writes["tables", f"{prefix}.{table}"] = future, metadata

    def delete(self, name: str, keys_df: DataFrame) -> None:
        """Delete the stored rows that match a key in ``keys_df``.

        The table is not rewritten: the keys are saved as tombstones and applied on read.
        """
        if name in self._state["tables"]:
            self._write("replaced", name, keys_df)

    def merge(self, name: str, df: DataFrame, keys_df: DataFrame) -> None:
        """Upsert: delete all stored rows that match a key in ``keys_df``, then append ``df``."""
        self.delete(name, keys_df)
        self.append(name, df)

    def drop(self, name: str) -> None:
        """Drop a table if it exists, without deleting its files."""
        for section in _SECTIONS:
            self._state[section].pop(name, None)

    def withhold(self, name: str) -> None:
        """Roll back this transaction's changes to one table."""
        self.drop(name)
        for section in _SECTIONS:
            if name in self._store._state[section]:
                self._state[section][name] = self._store._state[section][name]

    def mark(self, name: str, value: Any) -> None:
        """Save a small JSON-serializable value in the commit metadata."""
        self._state["marks"][name] = value

    def written(self, name: str) -> DataFrame:
        """Wait for this transaction's write to a table, and read back just those rows."""
        future, metadata = self._writes["tables", name]
        future.result()
        return self._store._scan(metadata).drop("_commit")

    def finish(self) -> dict:
        """Wait for all writes and return the state to commit."""
        for future, _ in self._writes.values():
            future.result()
        return self._state

    def _write(self, section: str, name: str, df: DataFrame) -> None:
        df = df.selectExpr("*", f"{self.number} AS _commit")
        folder = self._new_folder(section, name)
        metadata = self._enrol(section, name, df.schema, folder)
        future = self._submit(lambda: write_parquet(df, f"{self._store.root}/{folder}"))
        self._writes[section, name] = future, metadata

    def _new_folder(self, section: str, name: str) -> str:
        return f"{section}/{name}/{self.number}-{uuid.uuid4().hex}"

    def _enrol(self, section: str, name: str, schema: StructType, folder: str) -> dict:
        """Register a directory with a table, and return table metadata for just that directory."""
        if (section, name) in self._writes:
            raise ValueError(f"{name} is written twice in one transaction")
        table = self._state[section].setdefault(
            name, {"schema": schema.jsonValue(), "folders": []}
        )
        stored_schema = StructType.fromJson(table["schema"]).simpleString()
        if stored_schema != schema.simpleString():
            raise ValueError(
                f"{name} holds {stored_schema}, not {schema.simpleString()}"
            )
        table["folders"].append(folder)
        return table | {"folders": [folder]}

    def _submit(self, write_fn: Callable[[], None]) -> Future:
        return self._pool.submit(inheritable_thread_target(self._store.spark)(write_fn))
