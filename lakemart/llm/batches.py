"""Helpers for Arrow batches in Spark tasks: size-bounded slicing, flattened views and per-worker caching."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from lakemart.session import apply_default_settings

Value = TypeVar("Value")

# The vectorized operations need about 30 bytes of memory per byte of text.
SLICE_BYTES = 2**20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size limit from 64 MiB to a few MiB, unless the session already configures it."""
    apply_default_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * SLICE_BYTES)}
    )


def broadcast_factory(
    spark: SparkSession, factory: Callable[[], Value]
) -> Callable[[], Value]:
    """Broadcast a factory and return a getter that lazily builds and caches its result once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_or_create() -> Value:
        cache = broadcast.value
        if "result" not in cache:
            cache["result"] = cloudpickle.loads(cache["recipe"])()
        return cache["result"]

    return get_or_create


def broadcast_model(spark: SparkSession, model: Value) -> Callable[[], Value]:
    """Broadcast a fixed-size model along with its class, which may not be installed on the executors."""
    return broadcast_factory(spark, lambda: model)


def batch_slices(
    sizes: np.ndarray, max_size: int, max_rows: int = 2**31
) -> Iterator[slice]:
    """Yield row slices with a total size of at most ``max_size``. An oversized row gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop_by_size = (
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        )
        stop = min(max(stop_by_size, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def iter_text_batches(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = 2**31
) -> Iterator[pa.Array]:
    """Iterate over the texts in batches of about ``max_bytes`` bytes, replacing nulls with empty strings."""
    texts = texts.fill_null("")
    return (
        texts[rows]
        for rows in batch_slices(
            pc.binary_length(texts).to_numpy(), max_bytes, max_rows
        )
    )


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' concatenated bytes and start offsets. The final offset is the total length."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of :func:`flat_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lists' concatenated values and offsets. Null lists are treated as empty."""
    return pc.list_flatten(lists).to_numpy(), sizes_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def unflatten_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets. Inverse of :func:`flatten_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, with the total size as the final offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_positions(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its segment, given the segment sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)
