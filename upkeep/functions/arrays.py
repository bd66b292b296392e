"""Conversions between Arrow columns and NumPy arrays, for use inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def vector(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of numbers without nulls as an array."""
    return column.to_numpy(zero_copy_only=False)


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a matrix with one row per list."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return vector(column.flatten()).reshape(len(column), -1 if len(column) else 0)


def to_ragged_column(
    values: np.ndarray | pa.Array, lengths: np.ndarray
) -> pa.ListArray:
    """Consecutive runs of `values`, of the given lengths, as a column of lists."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def to_matrix_column(rows: np.ndarray) -> pa.ListArray:
    """A matrix as a column with one list per row."""
    return to_ragged_column(rows.ravel(), np.full(len(rows), rows.shape[1]))


def sort_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two arrays of 64-bit integers, none negative, in ascending order of the first and then of the second."""
    low_bits = int(second.max(initial=0)).bit_length()
    bits = low_bits + int(first.max(initial=0)).bit_length()
    if bits > 63:
        order = np.lexsort((second, first))
        return first[order], second[order]
    # NumPy sorts plain numbers several times faster than it finds their order.
    packed = (first << low_bits | second).astype(
        np.uint32 if bits <= 32 else np.int64, copy=False
    )
    packed.sort()
    packed = packed.astype(np.int64, copy=False)
    return packed >> low_bits, packed & (2**low_bits - 1)
