"""Run NumPy kernels over Arrow batches of bounded size.

A kernel is a generator that yields sequences of output columns, in schema order.
"""

from __future__ import annotations

import ctypes
import gc
import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from followtrail.session import get_shuffle_partitions

Columns = Sequence[np.ndarray | pa.Array | Sequence]

# Small enough that a kernel's temporary arrays stay in the CPU cache.
BATCH_BYTES = 1 << 19

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 2 << 20
# Well above the number of objects a kernel leaves behind, but below the number its imports create.
_GC_FREEZE_THRESHOLD = 30_000


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    Batches are allocated in off-heap memory, which executors are slow to release.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, _ARROW_BATCH_BYTES)


def release_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks and would retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def _freeze_imports() -> None:
    """Exclude imported libraries from the garbage collection a worker runs after every task.

    Scanning NumPy, Arrow and pandas objects often takes longer than processing a bucket.
    """
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()


def split_batch(
    batch: pa.RecordBatch | pa.Array, max_bytes: int = BATCH_BYTES
) -> Iterator:
    """Yield consecutive slices that either fit within `max_bytes` or contain a single row."""
    if len(batch) > 1 and batch.nbytes > max_bytes:
        yield from split_batch(batch.slice(0, len(batch) // 2), max_bytes)
        yield from split_batch(batch.slice(len(batch) // 2), max_bytes)
    elif len(batch):
        yield batch


def _rebatch(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split and merge batches to sizes close to `max_bytes`, preserving row order."""
    pending, pending_bytes = [], 0
    for batch in batches:
        for chunk in split_batch(batch, max_bytes):
            if pending and pending_bytes + chunk.nbytes > max_bytes:
                yield _flush_batches(pending)
                pending_bytes = 0
            pending.append(chunk)
            pending_bytes += chunk.nbytes
    if pending:
        yield _flush_batches(pending)


def _flush_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    combined = pa.concat_batches(batches)
    batches.clear()
    return combined


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _to_arrow_table(outputs: Iterable[Columns], schema: pa.Schema) -> pa.Table:
    batches = [_to_record_batch(columns, schema) for columns in outputs]
    _freeze_imports()
    release_memory()
    return pa.Table.from_batches(_rebatch(batches, _ARROW_BATCH_BYTES), schema)


def map_batches(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply a kernel to the batches of each partition, without a shuffle."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches):
        for batch in _rebatch(batches, batch_bytes):
            for columns in kernel(batch):
                yield from split_batch(
                    _to_record_batch(columns, arrow_schema), _ARROW_BATCH_BYTES
                )

    def run_and_release(batches):
        yield from run(batches)
        release_memory()

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(run_and_release, schema)


def map_buckets(
    df: DataFrame, kernel: Callable[[pa.Table], Iterable[Columns]], schema: str
) -> DataFrame:
    """Group by `bucket` and apply a kernel to each group. The caller must keep buckets small."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(table):
        return _to_arrow_table(kernel(table), arrow_schema)

    limit_arrow_batch_size(df.sparkSession)
    return df.groupBy("bucket").applyInArrow(run, schema)


def map_cogrouped_buckets(
    left_df: DataFrame,
    right_df: DataFrame,
    kernel: Callable[[pa.Table, pa.Table], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like `map_buckets`, but also pass the kernel the bucket's `right_df` rows, possibly empty."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(left, right):
        return _to_arrow_table(kernel(left, right) if len(left) else (), arrow_schema)

    limit_arrow_batch_size(left_df.sparkSession)
    return (
        left_df.groupBy("bucket")
        .cogroup(right_df.groupBy("bucket"))
        .applyInArrow(run, schema)
    )


def compute_num_buckets(
    spark: SparkSession, total_size: float | None, bucket_size: float
) -> int:
    """Return the bucket count for a target bucket size, with at least one per shuffle partition."""
    return max(
        math.ceil((total_size or 0) / bucket_size), get_shuffle_partitions(spark)
    )


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, treating nulls as empty."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = (
        filled := binary.fill_null(b"") if binary.null_count else binary
    ).buffers()
    offsets = np.frombuffer(offsets, np.int64)[filled.offset :][: len(filled) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the raw bytes of each sequence delimited by `offsets` into one binary value."""
    item_bytes = values.itemsize * math.prod(values.shape[1:])
    byte_offsets = (offsets * item_bytes).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary(column: pa.Array | pa.ChunkedArray, dtype: type | str) -> np.ndarray:
    """Unpack all binary values of a column into one flat array of `dtype`."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    return np.frombuffer(
        b"".join(get_bytes_and_offsets(chunk)[0] for chunk in chunks if len(chunk)),
        dtype,
    )
