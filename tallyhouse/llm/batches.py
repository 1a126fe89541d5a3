"""Helpers for processing Arrow batches in Python workers."""

import pickle
from collections.abc import Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import SparkSession

MEGABYTE = 1024 * 1024


class WorkerBroadcast:
    """A broadcast variable that is deserialized once per Python worker and cached across tasks.

    Unlike a plain broadcast, it includes the object's code, so executors do not need the package.
    """

    def __init__(self, spark: SparkSession, value: object):
        self._broadcast = spark.sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> Any:
        cache = self._broadcast.value
        if "loaded" not in cache:
            cache["loaded"] = pickle.loads(cache.pop("pickled"))
        return cache["loaded"]

    def release(self) -> None:
        """Unpersist the broadcast on the executors. Call once no more tasks need it."""
        self._broadcast.unpersist()


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[tuple[pa.RecordBatch, pa.LargeStringArray]]:
    """Yield ``(rows, texts)`` with about ``chunk_bytes`` of text. Nulls are empty in ``texts``.

    Spark limits batches by row count, which is a poor proxy for the memory needed to process them.
    """
    for batch in batches:
        texts = batch["text"].cast(pa.large_string()).fill_null("")
        end_offsets = np.cumsum(pc.binary_length(texts).to_numpy())
        chunk_starts = np.flatnonzero(
            np.diff(end_offsets // chunk_bytes, prepend=-1)
        ).tolist()
        for start, stop in zip(chunk_starts, [*chunk_starts[1:], len(texts)]):
            yield batch[start:stop], texts[start:stop]
            # Workers are reused across tasks, and Arrow's allocator would retain this memory.
            pa.default_memory_pool().release_unused()


def get_text_buffers(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit them."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string, deterministic across processes."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert ``n`` lengths to ``n + 1`` cumulative offsets starting at 0."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, stop)`` for each pair of bounds."""
    offsets = lengths_to_offsets(stops - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], stops - starts)


def pack_token_ids(token_ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode each sequence of token ids as a binary value of little-endian uint32 integers."""
    buffers = [(offsets * 4).astype(np.int64), np.ascontiguousarray(token_ids, "<u4")]
    sequences = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )
    return sequences.cast(pa.binary())
