"""Ragged array helpers: sequences stored in one flat array, delimited by ``bounds`` offsets."""

import numpy as np
import pyarrow as pa


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each sequence, or 0 for an empty one."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    totals = np.zeros(len(bounds) - 1, dtype)
    non_empty = np.diff(bounds) > 0
    totals[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=dtype)
    return totals


def sliding_windows(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and sequence index of every ``width``-element window within a sequence."""
    window_counts = np.maximum(np.diff(bounds) - width + 1, 0)
    return concat_ranges(bounds[:-1], window_counts), parent_indices(
        lengths_to_bounds(window_counts)
    )


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def as_binary(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Return the raw bytes of each sequence as an Arrow binary array."""
    offsets = pa.array(bounds * values.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
