"""Helpers for running vectorized code in Spark tasks on size-limited slices of Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Takes a record batch and returns output columns as lists, NumPy arrays or Arrow arrays.
BatchFunction = Callable[[pa.RecordBatch], Sequence]

SLICE_BYTES = 2**20


def text_of(name: str = "text") -> Column:
    """Return a column as valid UTF-8 ``text``, mapping null to "" and invalid bytes to U+FFFD."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit("")).alias("text")


def temp_column_name(prefix: str) -> str:
    """Generate a unique temporary column name to avoid collisions with existing columns."""
    return f"{prefix}_{uuid.uuid4().hex}"


def map_slices(
    df: DataFrame, batch_fn: BatchFunction, schema: str, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Apply ``batch_fn`` to each batch slice. It may return any number of rows."""
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in _split_batch(batch, slice_bytes):
                yield as_batch(batch_fn(batch_slice), output_schema)

    return df.mapInArrow(process_batches, schema)


def with_batch_columns(
    df: DataFrame,
    input_cols: Sequence[Column],
    batch_fn: BatchFunction,
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns that ``batch_fn`` computes for each row, replacing any with the same name.

    Only ``input_cols`` are serialized out of the JVM, so the other columns may have any type.
    """
    output_schema = arrow_schema(schema)

    def process_batches(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for struct in structs:
            for batch_slice in _split_batch(
                pa.RecordBatch.from_struct_array(struct), slice_bytes
            ):
                yield as_batch(batch_fn(batch_slice), output_schema).to_struct_array()

    batch_udf = arrow_udf(process_batches, StructType.fromDDL(schema))
    # Mark the UDF nondeterministic so Spark doesn't re-evaluate it for a filter on its result.
    result = batch_udf.asNondeterministic()(F.struct(*input_cols))
    temp_col = temp_column_name("result")
    output_cols = {name: col(temp_col)[name] for name in output_schema.names}
    return df.withColumn(temp_col, result).withColumns(output_cols).drop(temp_col)


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def as_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def as_table(columns: Sequence, schema: pa.Schema) -> pa.Table:
    return pa.Table.from_batches([as_batch(columns, schema)])


def _split_batch(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Recursively halve a batch until each slice fits in ``max_bytes`` or has a single row."""
    if batch.num_rows > 1 and batch.nbytes > max_bytes:
        midpoint = batch.num_rows // 2
        yield from _split_batch(batch.slice(0, midpoint), max_bytes)
        yield from _split_batch(batch.slice(midpoint), max_bytes)
    elif batch.num_rows:
        yield batch
