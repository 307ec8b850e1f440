"""Conversions between Arrow list columns and NumPy arrays inside tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def flatten_values(lists: ArrowColumn) -> np.ndarray:
    """Flatten a list column into a one-dimensional array, in row order."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def list_lengths(lists: ArrowColumn) -> np.ndarray:
    """Return the length of each row of a list column, or 0 for a null row."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def to_matrix(lists: ArrowColumn, width: int) -> np.ndarray:
    """Convert a column of lists of length ``width`` to a matrix. Null elements become NaN."""
    return flatten_values(lists).reshape(len(lists), width)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert an array to a list column with one flattened list per index of the first axis."""
    width = int(np.prod(matrix.shape[1:]))
    offsets = pa.array(np.arange(len(matrix) + 1) * width, pa.int32())
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values in a sorted array."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_start)
