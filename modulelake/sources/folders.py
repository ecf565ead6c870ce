"""Read directories of raw files as the ``module_files`` and ``registry_fetches`` tables."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from modulelake.scratch import scratch_path
from modulelake.sources.files import with_content

NAMES_PER_PAGE = 50_000

_LISTING_SCHEMA = pa.schema(
    {"path": pa.string(), "millis": pa.int64(), "location": pa.string()}
)


def _iter_file_statuses(
    spark: SparkSession, folder: str
) -> Iterator[tuple[str, int, str]]:
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    statuses = root.getFileSystem(spark._jsc.hadoopConfiguration()).listStatusIterator(
        root
    )
    while statuses.hasNext():
        if (status := statuses.next()).isFile():
            path = status.getPath()
            yield path.getName(), status.getModificationTime(), path.toUri().toString()


def list_folder(
    spark: SparkSession, folder: str, page: int = NAMES_PER_PAGE
) -> DataFrame:
    """List the top-level files of a shared directory or bucket as (path, modified_at, location).

    Spark's ``binaryFile`` source skips empty files and names that start with '_', but both count as
    modules. The listing is instead streamed into a scratch table in batches of ``page`` files.
    """
    listing_path = scratch_path(spark, "listing")
    for batch in itertools.chain(
        [()], itertools.batched(_iter_file_statuses(spark, folder), page)
    ):
        table = pa.Table.from_struct_array(pa.array(batch, pa.struct(_LISTING_SCHEMA)))
        spark.createDataFrame(table).coalesce(1).write.parquet(
            listing_path, mode="append"
        )
    listing = spark.read.parquet(listing_path)
    return listing.selectExpr(
        "path", "timestamp_millis(millis) AS modified_at", "location"
    )


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``list_folder``, but return each file's ``content``, read on the executors."""
    return with_content(list_folder(spark, folder))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read plain or gzipped registry documents as a table of fetches.

    The first number in a file name is the requested version, as in ``101.json.gz``. Files without
    a number are ignored.
    """
    file_name_expr = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
    return (
        spark.read.text(folder, wholetext=True)
        .selectExpr(
            f"xxhash64({file_name_expr}) AS fetch_id",
            f"try_cast(regexp_substr({file_name_expr}, '[0-9]+') AS BIGINT) AS requested_version",
            "_metadata.file_modification_time AS fetched_at",
            "value AS body",
        )
        .filter("requested_version IS NOT NULL")
    )
