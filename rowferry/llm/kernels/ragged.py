"""Ragged arrays: variable-length rows stored as a flat array of values plus row boundary `offsets`."""

from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def lengths_to_row_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def take_rows(
    values: np.ndarray, offsets: np.ndarray, row_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of the rows at `row_ids`, in that order."""
    starts = offsets.take(row_ids)
    lengths = offsets[1:].take(row_ids) - starts
    return values.take(concat_ranges(starts, lengths)), lengths_to_offsets(lengths)


def reduce_rows(ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Reduce each row to one value with `ufunc`. Empty rows reduce to 0."""
    non_empty = offsets[1:] > offsets[:-1]
    reduced = ufunc.reduceat(values, offsets[:-1][non_empty])
    result = np.zeros(len(non_empty), reduced.dtype)
    result[non_empty] = reduced
    return result


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return reduce_rows(np.add, values, offsets)


def run_offsets(values: np.ndarray, split_points: np.ndarray | int = 0) -> np.ndarray:
    """Return the offsets of runs of equal values, with additional boundaries at `split_points`."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    is_boundary[split_points] = True
    return np.flatnonzero(is_boundary)


def find_runs(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find runs of equal values within rows. Return run offsets into the values and row offsets into the runs."""
    bounds = run_offsets(values, offsets)
    return bounds, np.searchsorted(bounds, offsets)


def distinct(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's distinct values in ascending order, their counts, and the new row offsets."""
    sorted_values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        sorted_values[start:end].sort()
    bounds, row_offsets = find_runs(sorted_values, offsets)
    return sorted_values[bounds[:-1]], np.diff(bounds), row_offsets


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the values and offsets of an Arrow list array. Null lists become empty rows."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_binaries(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each row into a binary value, which Spark transfers much faster than an array."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def from_binaries(
    binaries: pa.Array, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow binary or string array, without copying the values."""
    large_binaries = binaries.cast(pa.large_binary())
    if not len(large_binaries):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    bounds = np.frombuffer(
        large_binaries.buffers()[1],
        np.int64,
        len(large_binaries) + 1,
        large_binaries.offset * 8,
    )
    values = np.frombuffer(large_binaries.buffers()[2] or b"", np.uint8)[
        bounds[0] : bounds[-1]
    ].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize
