"""NumPy helpers for sequences of bytes or words: window hashes, minimisers and runs."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import xxhash

# The odd number nearest to 2**64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)
_UPPER_HALF = np.uint64(0xFFFFFFFF00000000)


class MinimiserRuns(NamedTuple):
    """Runs of consecutive windows that share the same minimiser occurrence."""

    sequence: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    minimiser: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers. The mapping is bijective."""
    mixed = values * _MULTIPLIER
    mixed ^= mixed >> _HALF
    return mixed


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, width: int, hashed_width: int = 1) -> np.ndarray:
    """Hash each window of ``width`` symbols by combining hashes of ``hashed_width`` symbols."""
    while hashed_width < width:
        shift = min(hashed_width, width - hashed_width)
        hashes = mix64(hashes[:-shift] + np.uint64(hashed_width)) + hashes[shift:]
        hashed_width += shift
    return mix64(hashes)


def byte_windows(data: bytes, dtype: str) -> np.ndarray:
    """Return a strided view with one ``dtype`` value starting at each byte offset."""
    count = max(len(data) - np.dtype(dtype).itemsize + 1, 0)
    return np.ndarray((count,), dtype, data, strides=(1,))


def byte_window_hashes(data: bytes, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` bytes."""
    itemsize = 8 if width >= 8 else 1
    return window_hashes(
        byte_windows(data, f"<u{itemsize}").astype(np.uint64), width, itemsize
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated part, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and zero-based index within its group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - lengths_to_offsets(counts)[group_ids]


def minimiser_runs(
    hashes: np.ndarray, k: int, width: int, offsets: np.ndarray
) -> MinimiserRuns:
    """Group windows of ``width`` symbols into runs by minimiser, the k-mer with the lowest hash.

    ``hashes`` holds the k-mer hashes of the sequences concatenated at ``offsets``. Windows never
    cross sequence boundaries, and ``start`` is relative to the run's sequence. Identical windows
    have the same minimiser and are never in the same run.
    """
    minima = hashes & _UPPER_HALF | np.arange(len(hashes), dtype=np.uint64)
    current_width = k
    while current_width < width:
        shift = min(current_width - k + 1, width - current_width)
        minima = np.minimum(minima[:-shift], minima[shift:])
        current_width += shift

    window_ends = np.maximum(offsets[1:] - width + 1, offsets[:-1])
    is_boundary = np.zeros(offsets[-1] + 1, bool)
    is_boundary[1 : len(minima)] = minima[1:] != minima[:-1]
    is_boundary[offsets] = is_boundary[window_ends] = True
    bounds = np.flatnonzero(is_boundary)
    seq_idx = np.searchsorted(offsets, bounds[:-1], "right") - 1
    is_valid = bounds[:-1] < window_ends[seq_idx]
    starts = bounds[:-1][is_valid]
    seq_idx = seq_idx[is_valid]
    minimisers = hashes[minima[starts].astype(np.uint32)]
    return MinimiserRuns(
        seq_idx, starts - offsets[seq_idx], np.diff(bounds)[is_valid], minimisers
    )


def merge_ranges(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge consecutive ranges in the same group that overlap or are adjacent.

    Both ``starts`` and ``ends`` must be ascending within each group.
    """
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (group_ids[1:] != group_ids[:-1]) | (starts[1:] > ends[:-1])
    return group_ids[is_boundary[:-1]], starts[is_boundary[:-1]], ends[is_boundary[1:]]
