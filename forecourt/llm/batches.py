"""Shared helpers for the operators' Python stages: size-bounded batches, ragged arrays and broadcast objects."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Target amount of text that a task processes at once. A batch can exceed it by at most one document.
BATCH_BYTES = 4 << 20
# Per-row overhead added to the text size, so that batches of empty texts are also bounded.
_ROW_BYTES = 256

Value = TypeVar("Value")


def bounded_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows in order, ending each batch once its ``text`` size plus row overhead reaches ``max_bytes``."""
    buffer, remaining_bytes = [], max_bytes
    for batch in batches:
        offsets = offsets_of(pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES)
        start = 0
        while start < len(batch):
            stop = min(
                np.searchsorted(offsets, offsets[start] + remaining_bytes), len(batch)
            )
            buffer.append(batch[start:stop])
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_bytes = [], max_bytes
    if buffer:
        yield pa.concat_batches(buffer)


def utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """Yield the raw bytes of each text without decoding, since Spark strings may contain invalid UTF-8."""
    return (text.as_py() for text in texts.cast(pa.large_binary()))


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments with the given lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = offsets_of(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lists_of(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from the values between consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slices_of(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a zero-copy Arrow binary array from the bytes between consecutive offsets."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def share(spark: SparkSession, value: Value) -> Callable[[], Value]:
    """Broadcast a bounded-size object with its class, and return a getter that tasks call for the worker-local copy."""
    broadcast = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    def get_worker_copy() -> Value:
        cache = broadcast.value
        if "pickled" in cache:
            cache["value"] = pickle.loads(cache.pop("pickled"))
        return cache["value"]

    return get_worker_copy
