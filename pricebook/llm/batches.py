"""Arrow batch utilities that keep Python task memory bounded regardless of partition size."""

import ctypes
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Sized so that the working arrays for one slice fit in a CPU core's cache.
SLICE_BYTES = 1 << 20
_ROW_BYTES = 64
_COUNT_BUFFER_SIZE = 4_000_000
BUFFER_SETTINGS = {
    # Each batch is held twice off-heap in the JVM and once in the Python worker.
    # A limit just under four slices avoids a tiny trailing slice.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4000000",
    # Each vectored read thread retains an off-heap buffer as large as all the text in a row group.
    "parquet.hadoop.vectored.io.enabled": "false",
}

Batches = Iterator[pa.RecordBatch]


def limit_buffer_sizes(spark: SparkSession) -> None:
    """Configure Spark to stream text from files to Python a few megabytes at a time instead of by whole input split.

    Applies only the ``BUFFER_SETTINGS`` that the session has not already set. They do not affect results, and are
    not restored afterwards because Spark reads them only when an action runs.
    """
    for name, value in BUFFER_SETTINGS.items():
        if all(
            spark.conf.get(key, None) is None for key in (name, f"spark.hadoop.{name}")
        ):
            spark.conf.set(name, value)


def slice_by_bytes(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive slices of ``values`` of about ``limit`` bytes each. An oversized value is never split."""
    sizes = pc.binary_length(values).to_numpy().astype(np.int64) + _ROW_BYTES
    return (
        slice(*bounds)
        for bounds in pairwise([*run_starts(np.cumsum(sizes) // limit), len(values)])
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Batches:
    """Split the batches so that each holds about ``limit`` bytes of ``column``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch[column], limit)
    )


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Rebatch rows sorted by the integer ``key`` so that no key spans batches. Rows per key must be bounded."""
    pending = []
    for batch in batches:
        last_group_start = run_starts(batch[key].to_numpy())[-1]
        if last_group_start or (pending and pending[-1][key][-1] != batch[key][0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def count_items(
    texts: DataFrame, extract_items: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    """Return ``item, count`` for the 64-bit integers from ``extract_items``, pre-aggregating before the shuffle."""

    def to_count_batch(items: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.unique(np.concatenate(items), return_counts=True)),
            ["item", "count"],
        )

    def count_partition(batches: Batches) -> Batches:
        pending = []
        for batch in split_batches(batches):
            pending.append(extract_items(batch))
            if sum(map(len, pending)) > _COUNT_BUFFER_SIZE:
                yield to_count_batch(pending)
                pending = []
        if pending:
            yield to_count_batch(pending)

    return (
        texts.mapInArrow(count_partition, "item long, count long")
        .groupBy("item")
        .agg(F.sum("count").alias("count"))
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
    )


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Convert segment sizes to offsets: the start of each segment, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def list_array(offsets: np.ndarray, values: Any) -> pa.ListArray:
    """Build an Arrow list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _release_unused_memory() -> None:
    """Release freed memory that this process's allocators still hold back to the OS."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def _unpickle(pickled: bytes) -> Any:
    _release_unused_memory()
    return pickle.loads(pickled)


class _DeferredCall:
    """Wrapper that unpickles as ``function(pickled)``. The payload embeds the value's code in case it isn't importable."""

    def __init__(self, function: Callable[[bytes], Any], value: Any):
        self.function = function
        self.value = value

    def __reduce__(self):
        return self.function, (cloudpickle.dumps(self.value),)


def broadcast_object(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object defined in this package. The caller is responsible for bounding its size.

    Python workers are reused across tasks, so each releases memory left by earlier steps before loading the object.
    """
    return spark.sparkContext.broadcast(
        _DeferredCall(pickle.loads, _DeferredCall(_unpickle, value))
    )
