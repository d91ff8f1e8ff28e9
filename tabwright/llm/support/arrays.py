"""NumPy helpers for hashing, run-length encoding and ragged ranges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to uniformly distributed 64-bit hashes (the SplitMix64 finaliser)."""
    mixed = values.astype(np.uint64) + _GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def extend_hash(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the hash of each sequence after appending one value to it."""
    return splitmix64(hashes * _GOLDEN_GAMMA + values.astype(np.uint64, copy=False))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return every pair ``(i, k)`` with ``k < counts[i]``, in order, as two arrays."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - lengths_to_offsets(counts)[group_indices],
    )


def expand_counts_in_batches(
    counts: np.ndarray, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``expand_counts`` output in batches of at most ``batch_size`` rows, for any counts."""
    offsets = lengths_to_offsets(counts)
    for start in range(0, offsets[-1], batch_size):
        flat_indices = np.arange(start, min(start + batch_size, offsets[-1]))
        group_indices = np.searchsorted(offsets, flat_indices, side="right") - 1
        yield group_indices, flat_indices - offsets[group_indices]


def find_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in a sorted array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.searchsorted(sorted_values, targets).clip(max=len(sorted_values) - 1)
    return np.where(sorted_values[indices] == targets, indices, -1)
