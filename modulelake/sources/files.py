"""Reference files by ``location``, so that joins and aggregations never shuffle their contents.

A location is the URI of a file on shared storage. For bytes stored in the ``content`` column of a
Parquet file, it is ``<file URI>#<row index>``. Tasks open locations through Arrow file systems.
"""

from __future__ import annotations

import hashlib
import re
import urllib.parse
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import BinaryIO, NamedTuple

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, expr, lit

from modulelake.sources.records import expand_records, register_pickle_by_value

BLOCK_BYTES = 1 << 20

_CONTAINER_PATH_EXPR = "substring_index(location, '#', 1)"
_ROW_INDEX_EXPR = "coalesce(BIGINT(nullif(split_part(location, '#', 2), '')), 0)"


def iter_blocks(file: BinaryIO) -> Iterator[bytes]:
    return iter(partial(file.read, BLOCK_BYTES), b"")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, using Spark's Hadoop configuration."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system.makeQualified(hadoop_path).toUri().toString()


class Opener:
    """Opens locations within one task, caching connections and the last Parquet row group read."""

    def __init__(self) -> None:
        self._roots: dict[str, tuple[pafs.FileSystem, str]] = {}
        self._group: tuple[str, range, pa.ChunkedArray | None] = "", range(0), None

    def resolve(self, uri: str) -> tuple[pafs.FileSystem, str]:
        scheme, authority, path, *_ = urllib.parse.urlsplit(uri)
        root = f"{re.sub('^s3[an]$', 's3', scheme)}://{authority}/"
        if root not in self._roots:
            self._roots[root] = pafs.FileSystem.from_uri(root)
        file_system, prefix = self._roots[root]
        return file_system, prefix.rstrip("/") + urllib.parse.unquote(path)

    def open(self, source: bytes | str | None) -> pa.NativeFile:
        """Open a location or in-memory bytes as a seekable file. Null reads as an empty file."""
        if not isinstance(source, str):
            return pa.BufferReader(source or b"")
        uri, _, row_index = source.partition("#")
        if row_index:
            return pa.BufferReader(self._cell(uri, int(row_index)) or b"")
        file_system, path = self.resolve(uri)
        return file_system.open_input_file(path)

    def _cell(self, uri: str, row_index: int) -> pa.Buffer | None:
        if uri != self._group[0] or row_index not in self._group[1]:
            with self.open(uri) as file:
                parquet_file, group_index, start = pq.ParquetFile(file), 0, 0
                while row_index >= (
                    end := start + parquet_file.metadata.row_group(group_index).num_rows
                ):
                    group_index, start = group_index + 1, end
                contents = parquet_file.read_row_group(
                    group_index, ["content"], use_threads=False
                )["content"]
            self._group = uri, range(start, end), contents
        _, row_range, contents = self._group
        return contents[row_index - row_range.start].as_buffer()


class PendingFile(NamedTuple):
    """A staged file that is written but not yet committed to its ``ContentAddressedStore``."""

    location: str
    size: int
    sha256: str


class ContentAddressedStore:
    """A shared directory in which tasks store files, deduplicated and named by their SHA-256.

    A file is moved to its final path only once it is complete, and writes are idempotent, so a
    task can safely fail or be retried at any point.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = qualify_path(spark, root)
        self._opener = Opener()

    def located(self, df: DataFrame) -> DataFrame:
        """Add a ``location`` column derived from each row's ``sha256``."""
        relative_path = expr("concat('/', left(sha256, 2), '/', sha256)")
        return df.withColumn("location", concat(lit(self.root), relative_path))

    def draft(self, blocks: Iterable[bytes]) -> PendingFile:
        """Write a stream of any length to a staging file, which is deleted if the write fails."""
        location = f"{self.root}/_drafts/{uuid.uuid4().hex}"
        file_system, path = self._prepare(location)
        digest, size = hashlib.sha256(), 0
        stream = file_system.open_output_stream(path, compression=None)
        try:
            with stream:
                for block in blocks:
                    digest.update(block)
                    size += stream.write(block)
        except Exception:
            file_system.delete_file(path)
            raise
        return PendingFile(location, size, digest.hexdigest())

    def keep(self, staged_file: PendingFile) -> str:
        """Commit a staged file to its content-addressed path, and return its location."""
        location = f"{self.root}/{staged_file.sha256[:2]}/{staged_file.sha256}"
        file_system, path = self._prepare(location)
        if file_system.get_file_info(path).is_file:
            self.discard(staged_file)
        else:
            file_system.move(self._opener.resolve(staged_file.location)[1], path)
        return location

    def discard(self, staged_file: PendingFile) -> None:
        file_system, path = self._opener.resolve(staged_file.location)
        file_system.delete_file(path)

    def copy_in(self, files: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        """Store files, and return their ``passthrough_cols`` with ``size`` and ``sha256``."""

        def copy_file(source: bytes | str | None) -> Iterator[dict]:
            with self._opener.open(source) as file:
                staged_file = self.draft(iter_blocks(file))
            self.keep(staged_file)
            yield {"size": staged_file.size, "sha256": staged_file.sha256}

        return expand_files(
            files, copy_file, [], passthrough_cols, "size BIGINT, sha256 STRING"
        )

    def _prepare(self, location: str) -> tuple[pafs.FileSystem, str]:
        file_system, path = self._opener.resolve(location)
        file_system.create_dir(path.rpartition("/")[0])
        return file_system, path


def locate(df: DataFrame) -> DataFrame:
    """Replace ``content`` with its ``location`` in a DataFrame read directly from Parquet."""
    location_expr = "concat(_metadata.file_path, '#', _metadata.row_index) AS location"
    return df.selectExpr("* EXCEPT (content)", location_expr)


def repartition_by_location(
    files: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Range-partition files by location, so that each row group is decoded by few tasks.

    The partition count is explicit because Spark would underestimate the work from these small
    rows. It defaults to ``spark.sql.shuffle.partitions``.
    """
    num_partitions = num_partitions or int(
        files.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sort_keys = expr(_CONTAINER_PATH_EXPR), expr(_ROW_INDEX_EXPR)
    return files.repartitionByRange(num_partitions, *sort_keys).sortWithinPartitions(
        *sort_keys
    )


def expand_files(
    files: DataFrame,
    decode: Callable[..., Iterator[dict]],
    input_cols: Sequence[str],
    passthrough_cols: Sequence[str],
    schema: str,
) -> DataFrame:
    """Call ``expand_records`` with ``content`` (or ``location`` if absent) as the first input."""
    if "content" in files.columns:
        return expand_records(
            files, decode, ["content", *input_cols], passthrough_cols, schema
        )
    return expand_records(
        repartition_by_location(files),
        decode,
        ["location", *input_cols],
        passthrough_cols,
        schema,
    )


def metadata_columns(files: DataFrame) -> list[str]:
    """Return all column names except ``content`` and ``location``."""
    return [name for name in files.columns if name not in ("content", "location")]


def with_content(files: DataFrame) -> DataFrame:
    """Replace each ``location`` with the file's ``content``, which must fit in a Spark value."""
    opener = Opener()

    def read_content(location: str) -> Iterator[dict]:
        with opener.open(location) as file:
            yield {"content": file.read()}

    return expand_files(
        files, read_content, [], metadata_columns(files), "content BINARY"
    )


register_pickle_by_value(__name__)
