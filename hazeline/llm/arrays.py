"""Helpers for ragged arrays, stored as a flat NumPy array of values with per-row counts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def row_indices(counts: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for all rows."""
    row_offsets = offsets(counts)
    return np.arange(row_offsets[-1]) + np.repeat(starts - row_offsets[:-1], counts)


def row_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum each row's values, preserving the dtype. Empty rows sum to zero."""
    sums = np.zeros((len(counts), *values.shape[1:]), values.dtype)
    non_empty = counts > 0
    sums[non_empty] = np.add.reduceat(values, offsets(counts)[:-1][non_empty], axis=0)
    return sums


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest unsigned dtype that holds them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))), copy=False)


def positions_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct value with its ascending indices. Intended for small, low-cardinality integers."""
    values = downcast_unsigned(values)
    order = np.argsort(values, kind="stable")
    starts = run_starts(values[order])
    return zip(values[order[starts]].tolist(), np.split(order, starts[1:]))


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and per-row counts."""
    return pa.ListArray.from_arrays(pa.array(offsets(counts), pa.int32()), values)
