"""NumPy and Arrow helpers shared by executor-side code."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def count_pairs(rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted, distinct (row, column) pairs and their counts.

    Values must be small enough for each pair to be packed into one int64.
    """
    pairs, counts = np.unique(rows.astype(np.int64) << 32 | columns, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def find_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is absent."""
    return pc.index_in(values, value_set).fill_null(-1).to_numpy()


def make_struct_array(**fields: object) -> pa.StructArray:
    """Build a struct array from equal-length arrays, one per field."""
    return pa.RecordBatch.from_pydict(fields).to_struct_array()


def group_into_lists(
    parent_indices: np.ndarray, values: pa.Array, num_lists: int
) -> pa.ListArray:
    """Group ``values`` into ``num_lists`` lists by ``parent_indices``, which must be ascending."""
    offsets = np.searchsorted(parent_indices, np.arange(num_lists + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
