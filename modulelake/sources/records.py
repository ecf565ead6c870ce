"""Run a small per-file decoder over a table of files, in Arrow batches of bounded size."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 16 << 20


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's code with each task, so executors don't need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def _estimate_record_bytes(record: dict) -> int:
    """Estimate the size of a record in bytes."""
    size_bytes = 64
    for value in record.values():
        if isinstance(value, (str, bytes)):
            size_bytes += len(value)
        elif isinstance(value, (list, tuple)):
            size_bytes += 16 * len(value) + sum(map(len, filter(None, value)))
    return size_bytes


def expand_records(
    df: DataFrame,
    decode: Callable[..., Iterator[dict]],
    input_cols: Sequence[str],
    passthrough_cols: Sequence[str],
    schema: str,
) -> DataFrame:
    """Call ``decode`` on each row's ``input_cols`` values, and return one row per yielded record.

    The output has the ``passthrough_cols`` followed by the ``schema`` columns. Fields missing from
    a record are null. Rows are decoded one at a time and output is flushed in batches, so a task
    needs memory for one file rather than its whole partition.
    """
    record_schema = StructType.fromDDL(schema)
    record_type = pa.struct(to_arrow_schema(record_schema))
    output_cols = [*passthrough_cols, *record_schema.names]

    def build_batch(
        batch: pa.RecordBatch, row_indices: list[int], records: list[dict]
    ) -> pa.RecordBatch:
        passthrough_arrays = [
            batch[name].take(row_indices) for name in passthrough_cols
        ]
        return pa.RecordBatch.from_arrays(
            passthrough_arrays + pa.array(records, record_type).flatten(), output_cols
        )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, records, buffered_bytes = [], [], 0
            for index, values in enumerate(zip(*(batch[name] for name in input_cols))):
                for record in decode(*(value.as_py() for value in values)):
                    row_indices.append(index)
                    records.append(record)
                    buffered_bytes += _estimate_record_bytes(record)
                    if buffered_bytes >= BATCH_BYTES:
                        yield build_batch(batch, row_indices, records)
                        row_indices, records, buffered_bytes = [], [], 0
            if records:
                yield build_batch(batch, row_indices, records)

    input_df = df.select(*dict.fromkeys([*passthrough_cols, *input_cols]))
    output_schema = StructType(
        [input_df.schema[name] for name in passthrough_cols] + record_schema.fields
    )
    return input_df.mapInArrow(decode_batches, output_schema.toNullable())


register_pickle_by_value(__name__)
