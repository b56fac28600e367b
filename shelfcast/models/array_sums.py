"""Sum by key the fixed-size arrays of statistics that tasks compute from their rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

KEYED_ARRAYS_SCHEMA = "key bigint, array binary"

# Salt buckets per key in the first stage of the two-stage aggregation.
_MERGE_GROUPS = 128
# At this batch size and above, per-row work dominates the per-tree overhead of scoring.
SCORING_BATCH_ROWS = 100_000


def serialize_array(array: np.ndarray) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, "lz4") as stream:
        np.save(stream, array, allow_pickle=False)
    return sink.getvalue().to_pybytes()


def deserialize_array(payload: bytes) -> np.ndarray:
    return np.lib.format.read_array(
        pa.input_stream(pa.py_buffer(payload), "lz4"), allow_pickle=False
    )


def downcast_if_lossless(values: np.ndarray, dtype: type) -> np.ndarray:
    """Cast ``values`` to ``dtype`` if it represents them all exactly; otherwise return them unchanged."""
    with np.errstate(invalid="ignore", over="ignore"):
        downcast = values.astype(dtype)
    return downcast if np.array_equal(downcast, values) else values


def matrix(rows: pa.RecordBatch | pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Stack the given columns of an Arrow batch or table into a NumPy array."""
    return np.column_stack([np.asarray(rows[name]) for name in columns])


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], rows: int = SCORING_BATCH_ROWS
) -> Iterator[pa.Table]:
    """Combine batches into tables, yielding each as soon as it reaches ``rows`` rows. The last may be smaller."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= rows:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def keyed_array(key: int, array: np.ndarray) -> pa.RecordBatch:
    """Build a single-row batch matching ``KEYED_ARRAYS_SCHEMA``."""
    return pa.record_batch(
        {"key": pa.array([key], pa.int64()), "array": [serialize_array(array)]}
    )


def to_keyed_batches(
    arrays: Iterable[tuple[int, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a task's arrays and yield one ``KEYED_ARRAYS_SCHEMA`` row per key."""
    totals: dict[int, np.ndarray] = {}
    for key, array in arrays:
        totals[key] = totals[key] + array if key in totals else array
    for key, total in totals.items():
        yield keyed_array(key, total)


def partial_sums(partials: DataFrame) -> DataFrame:
    """Reduce the arrays to a bounded number of partial sums per key."""
    salted = partials.withColumn("group", pmod(xxhash64("array"), lit(_MERGE_GROUPS)))
    return salted.groupBy("key", "group").applyInArrow(_add, KEYED_ARRAYS_SCHEMA)


def sum_arrays(partials: DataFrame) -> DataFrame:
    """Sum the arrays by key. Groups are streamed, so memory does not grow with the number of partial results."""
    return partial_sums(partials).groupBy("key").applyInArrow(_add, KEYED_ARRAYS_SCHEMA)


def collect_sums(partials: DataFrame) -> dict[int, np.ndarray]:
    """Collect the per-key sums to the driver. Key count and array size must be bounded by the model, not the data."""
    return {
        key: deserialize_array(payload)
        for key, payload in sum_arrays(partials).collect()
    }


def _add(
    group: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    arrays = (
        deserialize_array(payload)
        for batch in batches
        for payload in batch["array"].to_pylist()
    )
    yield keyed_array(group[0].as_py(), sum(arrays))
