"""Helpers for running vectorized Arrow and NumPy code in Spark tasks with bounded memory."""

from __future__ import annotations

import pickle
import typing
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threshline.llm.arrays import lengths_to_offsets, run_offsets

# Text processing uses tens of times the input size in memory, outside the executor's heap.
SLICE_BYTES = 2 * 2**20
_ROW_BYTES = 64

# The JVM and Python each hold one or two batches off-heap, and Spark's default limit is 64 MiB.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 15 * 2**19

Columns = Sequence[Any]
Value = TypeVar("Value")


class CachedBroadcast(Generic[Value]):
    """A broadcast variable deserialized once per Python worker and cached across tasks."""

    def __init__(self, spark: SparkSession, value: Value) -> None:
        self._broadcast = spark.sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> Value:
        """Return this worker's cached copy, deserializing it on first access."""
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache.pop("pickled"))
        return cache["value"]


def iter_slices(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[list[pa.Array]]:
    """Yield the columns of each batch slice. A slice exceeds ``size`` bytes by at most its last row."""
    for batch in batches:
        row_bytes = np.full(len(batch), _ROW_BYTES)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.large_string(),
                pa.binary(),
                pa.large_binary(),
            ):
                row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
        for start, end in pairwise(
            run_offsets(lengths_to_offsets(row_bytes)[:-1] // size)
        ):
            yield batch.slice(start, end - start).columns
        pa.default_memory_pool().release_unused()


def _set_default_batch_limit(spark: SparkSession) -> None:
    """Set the Arrow batch size limit if unset. Spark reads it at execution time, so it must stay set."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def make_batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    """Return a function that builds a batch with the DDL schema from lists, NumPy or Arrow arrays."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def build_batch(columns: Columns) -> pa.RecordBatch:
        arrays = [
            (
                column.cast(dtype)
                if isinstance(column, pa.Array)
                else pa.array(column, dtype)
            )
            for column, dtype in zip(columns, arrow_schema.types, strict=True)
        ]
        return pa.record_batch(arrays, schema=arrow_schema)

    return build_batch


def map_batches(
    df: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to each partition's batches; it yields the columns of zero or more batches."""
    _set_default_batch_limit(df.sparkSession)
    build_batch = make_batch_builder(schema)
    return df.mapInArrow(lambda batches: map(build_batch, work(batches)), schema)


def map_slices(
    df: DataFrame, work: Callable[..., Columns], schema: str, size: int = SLICE_BYTES
) -> DataFrame:
    """Apply ``work`` to the columns of each slice of rows; it returns the output columns."""
    return map_batches(
        df,
        lambda batches: (work(*columns) for columns in iter_slices(batches, size)),
        schema,
    )


def make_text_udf(
    work: Callable[[pa.Array], Columns], schema: str
) -> Callable[..., Column]:
    """Create a text-to-struct Arrow UDF that calls ``work`` on each slice to compute the fields."""
    _set_default_batch_limit(SparkSession.active())
    build_batch = make_batch_builder(schema)

    def apply(arrays: typing.Iterator[pa.Array]) -> typing.Iterator[pa.Array]:
        for (texts,) in iter_slices(
            pa.record_batch({"text": texts}) for texts in arrays
        ):
            yield build_batch(work(texts)).to_struct_array()

    return F.arrow_udf(apply, StructType.fromDDL(schema))


def to_binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary column without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_ragged_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a string or binary column, treating nulls as empty."""
    values = column.cast(pa.large_binary())
    values = values.fill_null(b"") if values.null_count else values
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_byte_matrix(column: pa.Array) -> np.ndarray:
    """Convert a non-empty column of equal-length binary values to a matrix with one row per value."""
    return to_ragged_bytes(column)[0].reshape(len(column), -1)
