"""NumPy helpers for ragged arrays, stored as a flat array of values plus row start offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# An odd constant with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers beginning at each ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values of each row. Empty rows sum to 0."""
    is_nonempty = offsets[:-1] < offsets[1:]
    sums = np.zeros(len(is_nonempty), np.int64)
    sums[is_nonempty] = np.add.reduceat(
        values[: offsets[-1]], offsets[:-1][is_nonempty], dtype=np.int64
    )
    return sums


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive elements with equal keys."""
    if not len(keys[0]):
        return np.zeros(1, np.int64)
    is_boundary = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(np.concatenate([[True], is_boundary, [True]]))


def dense_ids(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode values as zero-based IDs, in order of first occurrence."""
    values = values if isinstance(values, pa.Array) else pa.array(values)
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def first_positions(ids: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each ID produced by ``dense_ids``."""
    return np.flatnonzero(np.diff(np.maximum.accumulate(ids), prepend=-1))


def pair_ids(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return ``dense_ids`` for pairs of integers, each of which must be below 2**31."""
    return dense_ids(left << 32 | right)


def window_ids(ids: np.ndarray, width: int) -> np.ndarray:
    """Assign an ID to each sliding window of ``width`` IDs by prefix doubling. IDs match iff the windows do."""
    prefix_length = 1
    while prefix_length < width:
        step = min(prefix_length, width - prefix_length)
        ids = pair_ids(ids[:-step], ids[step:])
        prefix_length = prefix_length + step
    return ids


def row_hashes(matrix: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each row of an unsigned integer matrix."""
    hashes = np.full(len(matrix), matrix.shape[1], np.uint64) * _HASH_MULTIPLIER
    for column in matrix.T:
        hashes ^= column
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes


def sliding_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Return a zero-copy matrix view with one row per sliding window of ``width`` values."""
    if len(values) < width:
        return np.empty((0, width), values.dtype)
    return np.lib.stride_tricks.sliding_window_view(values, width)


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by at least one half-open range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def bounded_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with total weight at most ``limit``. A row over the limit gets its own slice."""
    offsets, start = counts_to_offsets(weights), 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end
