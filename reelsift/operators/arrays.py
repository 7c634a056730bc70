"""Conversions between Arrow columns and NumPy matrices inside tasks, and indexing helpers for flat arrays."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_values(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a numeric column without nulls to a NumPy array."""
    return _combine_chunks(column).to_numpy(zero_copy_only=False)


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return to_values(_combine_chunks(column).flatten()).reshape(len(column), -1)


def to_entries(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a column of variable-length lists into row indices and values. Null lists are treated as empty."""
    lists = _combine_chunks(column)
    return np.repeat(
        np.arange(len(lists)), to_values(lists.value_lengths().fill_null(0))
    ), to_values(lists.flatten())


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, np.ascontiguousarray(matrix).ravel())


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by ``starts`` and ``lengths``."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - np.cumsum(lengths) + lengths, lengths
    )


def iter_group_slices(
    groups: np.ndarray, weights: np.ndarray, max_weight: int
) -> Iterator[slice]:
    """Iterate over batch slices that never split a run of equal ``groups``.

    The total weight of each batch, excluding its last run, is less than ``max_weight``.
    """
    group_starts = np.flatnonzero(run_start_mask(groups))
    batch_starts = group_starts[
        run_start_mask((np.cumsum(weights) - weights)[group_starts] // max_weight)
    ]
    return itertools.starmap(slice, itertools.pairwise([*batch_starts, len(groups)]))


def top_k_indices_per_group(
    groups: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the top ``k`` scores per group. ``groups`` must be sorted; ties go to the lower index."""
    return np.lexsort((-scores, groups))[
        np.arange(len(groups)) - np.searchsorted(groups, groups) < k
    ]
