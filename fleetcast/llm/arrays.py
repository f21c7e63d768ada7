"""Shared NumPy helpers for hashing, run detection and span operations in executor tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits using the bijective SplitMix64 mixing function."""
    hashes = values.astype(np.uint64) + HASH_MULTIPLIER
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(multiplier)
    return hashes ^ (hashes >> np.uint64(31))


BYTE_HASHES = mix64(np.arange(256))


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the polynomial hash of each sliding window in O(log(window_size)) passes."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    result, offset, span = None, 0, 1
    while True:
        multiplier = np.uint64(pow(int(HASH_MULTIPLIER), span, 2**64))
        if window_size & span:
            partial_hashes = hashes[offset : offset + num_windows]
            result = (
                partial_hashes
                if result is None
                else result * multiplier + partial_hashes
            )
            offset += span
        if offset == window_size:
            return result
        hashes = hashes[:-span] * multiplier + hashes[span:]
        span *= 2


def row_hashes(columns: np.ndarray) -> np.ndarray:
    """Compute one hash per row across the given integer columns."""
    hashes = mix64(columns[0])
    for column in columns[1:]:
        hashes = mix64(hashes + column.astype(np.uint64))
    return hashes


def sliding_extreme(
    reduce_func: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Compute the minimum or maximum of each sliding window of ``window_size`` values."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = reduce_func(values[:-step], values[step:])
        span += step
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths of contiguous ranges to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_range_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the range containing each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def iter_chunks(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive ranges up to ``max_size``; a larger range gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1, int(find_range_indices(offsets, offsets[start] + max_size))
        )
        yield slice(start, stop)
        start = stop


def merge_spans(
    row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping half-open spans per row, sorting them by row and start."""
    if not len(row_indices):
        return row_indices, starts, ends
    row_prefixes = row_indices.astype(np.int64) << 32
    starts = np.sort(row_prefixes + starts)
    ends = np.sort(row_prefixes + ends)
    has_gap = starts[1:] > ends[:-1]
    starts = starts[np.append(True, has_gap)]
    ends = ends[np.append(has_gap, True)]
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest unsigned dtype that can hold them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)), copy=False)


def softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)
