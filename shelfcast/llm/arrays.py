"""Helpers for converting ragged arrays between Arrow and numpy inside Spark tasks.

A ragged array is a flat array of ``values`` with ``bounds``: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

# Approximate number of text bytes that a task processes at a time, regardless of Spark's batch size.
SLICE_BYTES = 2 << 20


def lengths_to_bounds(lengths: np.ndarray | list[int]) -> np.ndarray:
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``start .. start + length - 1`` into one array."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged integer array. Unsigned sums wrap around on overflow."""
    return np.diff(np.insert(np.cumsum(values), 0, 0)[bounds])


def from_binary(
    array: pa.Array | pa.ChunkedArray, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow string or binary array to a ragged array. The input must not contain nulls."""
    array = array.cast(pa.large_binary())
    array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
    if not len(array):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1, array.offset * 8)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def row_slices(bounds: np.ndarray, max_values: int) -> Iterator[slice]:
    """Yield slices of consecutive rows with at most ``max_values`` values. An oversized row gets its own slice."""
    start = 0
    while start < len(bounds) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_values, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches to limit the size of the ``text`` column in each batch."""
    for batch in batches:
        for rows in row_slices(from_binary(batch["text"])[1], SLICE_BYTES):
            yield batch[rows]


def apply_in_slices(
    function: Callable[..., pa.Array], texts: pa.Array, *other_cols: pa.Array
) -> pa.Array:
    """Apply ``function`` to the columns in slices of bounded text size and concatenate the results."""
    slices = list(row_slices(from_binary(texts)[1], SLICE_BYTES)) or [slice(0, 0)]
    return pa.concat_arrays(
        [function(texts[rows], *(col[rows] for col in other_cols)) for rows in slices]
    )
