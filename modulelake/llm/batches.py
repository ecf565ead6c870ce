"""Run vectorized Python functions over a text column in size-bounded batches."""

import ctypes
import functools
import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from modulelake.sources.records import register_pickle_by_value

SLICE_BYTES = 1 << 19


class Broadcast[T]:
    """A broadcast variable that executors can load without having this package installed."""

    def __init__(self, spark: SparkSession, value: T) -> None:
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    def load(self) -> T:
        return pickle.loads(self._pickled.value)

    def release(self) -> None:
        """Destroy the broadcast variable. Call only once no query plan depends on it."""
        self._pickled.destroy()


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def doc_id_sort_key() -> Column:
    """Return ``doc_id`` as a non-null long, so that rows with a null id sort last."""
    return coalesce(col("doc_id").cast("long"), lit(2**63 - 1))


def slice_by_bytes(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into slices of about ``slice_bytes`` bytes. An oversized text is never split."""
    row_sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 16
    slice_ids = (np.cumsum(row_sizes) - row_sizes) // slice_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def releasing_memory(
    task: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Decorate a task to release unused memory to the OS when it finishes.

    Python workers are reused across tasks and would otherwise hold it during JVM-only stages.
    """

    @functools.wraps(task)
    def wrapper(batches: Iterator) -> Iterator:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
            malloc_trim(0)

    return wrapper


def with_computed_columns(
    df: DataFrame,
    schema: str,
    make_compute_fn: Callable[[], Callable[..., tuple]],
    *extra_cols: Column,
    text: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, computed from each row's text without a shuffle.

    Each task calls ``make_compute_fn`` once. The resulting function receives a slice of texts as a
    binary array, with nulls replaced by empty values, and the same slice of each of ``extra_cols``.
    It returns one sequence per output column. No other columns are serialized to Python.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    @releasing_memory
    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute_fn = make_compute_fn()
        for batch in batches:
            inputs = batch.flatten()
            for row_slice in slice_by_bytes(inputs[0], slice_bytes):
                outputs = compute_fn(*(column[row_slice] for column in inputs))
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(outputs, fields)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF nondeterministic so filter pushdown does not make Spark evaluate it twice.
    compute_udf = arrow_udf(evaluate, output_schema).asNondeterministic()
    result_col = unique_column_name(df, "_outputs")
    text_bytes = text_or_empty(text).cast("binary")
    computed_df = df.withColumn(
        result_col, compute_udf(struct(text_bytes, *extra_cols))
    )
    return computed_df.withColumns(
        {name: col(result_col)[name] for name in output_schema.names}
    ).drop(result_col)


register_pickle_by_value(__name__)
