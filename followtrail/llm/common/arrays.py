"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array.

`offsets` always holds the start index of each sequence, followed by the end index of the last.
"""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_32_BITS_MASK = np.uint64(2**32 - 1)
_NO_WINDOW = np.uint64(2**64 - 1)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_sequence_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of run starts: the first element and each position where any key changes."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal keys."""
    return np.append(np.flatnonzero(run_start_mask(*keys)), len(keys[0]))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def sliding_byte_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return overlapping `dtype` values starting at each byte offset, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def find_minimizers(
    hashes: np.ndarray, offsets: np.ndarray, num_candidates: int, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each sliding window's minimizer: the lowest hash of its first `num_candidates` elements.

    Identical windows select the same minimizer regardless of position, and adjacent windows usually
    share one. For each run of windows sharing a minimizer, returns the first window's start index,
    the window count and the minimizer's index. Windows never cross sequence boundaries.
    """
    minimizers = (hashes & ~_LOW_32_BITS_MASK) | np.arange(len(hashes), dtype=np.uint64)
    num_covered = 1
    while num_covered < num_candidates:
        step = min(num_covered, num_candidates - num_covered)
        minimizers[:-step] = np.minimum(minimizers[:-step], minimizers[step:])
        num_covered += step
    tail_lengths = np.minimum(np.diff(offsets), window_size - 1)
    minimizers[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = _NO_WINDOW
    runs = run_offsets(minimizers)
    run_minimizers = minimizers[runs[:-1]]
    is_valid = run_minimizers != _NO_WINDOW
    return (
        runs[:-1][is_valid],
        np.diff(runs)[is_valid],
        (run_minimizers[is_valid] & _LOW_32_BITS_MASK).astype(np.int64),
    )
