"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

A difference cover is a set of residues such that any two positions can be shifted into it by the
same small offset. Once the suffixes starting in the cover are ranked, two suffixes that match for
one period can be ordered by a single rank comparison, regardless of their common prefix length.
The suffix array is then built one bucket at a time and is never fully materialized.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from followtrail.llm.common.arrays import sliding_byte_view, run_start_mask

# Every residue modulo PERIOD is the difference of two elements of COVER.
PERIOD = 64
COVER = np.array([0, 1, 2, 5, 14, 16, 34, 42, 59])

_RESIDUES = np.arange(PERIOD)
_SHIFT_IN_COVER = np.isin((_RESIDUES[:, None] + _RESIDUES) % PERIOD, COVER)
_COMMON_SHIFT = (_SHIFT_IN_COVER[:, None] & _SHIFT_IN_COVER).argmax(axis=2)
_PLACE_IN_COVER = np.searchsorted(COVER, _RESIDUES)

_SAMPLES_PER_BUCKET = 32


class SuffixSorter:
    """Sorts any subset of a text's suffixes, storing ranks for only about 1/7 of its positions."""

    def __init__(self, text: np.ndarray) -> None:
        self._prefixes = sliding_byte_view(text, f"S{PERIOD}")
        self._leads = sliding_byte_view(text, ">u8")
        sample = (np.arange(0, len(text) + PERIOD, PERIOD)[:, None] + COVER).ravel()
        in_bounds = sample < len(text)
        # Past the end of the text, ranks decrease with position so shorter suffixes sort first.
        self._ranks = len(text) - sample
        self._ranks[in_bounds] = self._rank_sample(sample[in_bounds], len(text))

    def _rank_sample(self, sample: np.ndarray, size: int) -> np.ndarray:
        """Assign 1-based ranks to the cover's suffixes by prefix doubling.

        This works because a cover position shifted by one period is also in the cover.
        """
        lengths = np.minimum(size - sample, PERIOD)
        prefix_ids = np.unique(self._prefixes[sample], return_inverse=True)[1]
        ranks = (
            np.unique(prefix_ids * (PERIOD + 1) + lengths, return_inverse=True)[1] + 1
        )
        step = len(COVER)
        while ranks.max(initial=0) < len(ranks):
            rank_pairs = ranks * (len(ranks) + 1)
            rank_pairs[:-step] += ranks[step:]
            ranks = np.unique(rank_pairs, return_inverse=True)[1] + 1
            step *= 2
        return ranks

    def _rank_at(self, positions: np.ndarray) -> np.ndarray:
        return self._ranks[
            positions // PERIOD * len(COVER) + _PLACE_IN_COVER[_residue(positions)]
        ]

    def buckets(self, positions: np.ndarray, size: int = 4096) -> Iterator[np.ndarray]:
        """Yield `positions` in suffix order, in buckets of roughly `size` elements."""
        sort_keys = self._leads[positions].astype(np.uint64)
        sample = np.sort(sort_keys[:: max(size // _SAMPLES_PER_BUCKET, 1)])
        splitters = np.unique(sample[_SAMPLES_PER_BUCKET::_SAMPLES_PER_BUCKET])
        bucket_ids = np.searchsorted(splitters, sort_keys).astype(
            np.min_scalar_type(len(splitters))
        )
        for bucket_id in range(len(splitters) + 1):
            yield self._sort(positions[bucket_ids == bucket_id])

    def _sort(self, positions: np.ndarray) -> np.ndarray:
        """Sort by the first `PERIOD` bytes, then quicksort all tied groups at once by cover rank."""
        prefixes = self._prefixes[positions]
        order = np.argsort(prefixes, kind="stable")
        positions = positions[order]
        is_group_start = run_start_mask(prefixes[order])
        while len(
            tied := np.flatnonzero(
                ~(is_group_start & np.append(is_group_start[1:], True))
            )
        ):
            tied_positions = positions[tied]
            group_starts = np.flatnonzero(is_group_start[tied])
            sizes = np.diff(group_starts, append=len(tied))
            pivots = np.repeat(tied_positions[group_starts + sizes // 2], sizes)
            shift = _COMMON_SHIFT[_residue(tied_positions), _residue(pivots)]
            comparison = np.sign(
                self._rank_at(tied_positions + shift) - self._rank_at(pivots + shift)
            )
            partition_keys = 3 * np.repeat(group_starts, sizes) + comparison
            order = np.argsort(partition_keys, kind="stable")
            positions[tied], is_group_start[tied] = tied_positions[
                order
            ], run_start_mask(partition_keys[order])
        return positions


def _residue(positions: np.ndarray) -> np.ndarray:
    return positions & (PERIOD - 1)


def find_repeated_windows(
    text: np.ndarray, positions: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask over `text` marking the `positions` that share a `length`-byte window.

    Matching suffixes are adjacent in the suffix array, and are in the same bucket if `length` >= 8.
    """
    windows = sliding_byte_view(text, f"S{length}")
    is_repeated = np.zeros(len(text), bool)
    for bucket in SuffixSorter(text).buckets(positions):
        duplicates = np.flatnonzero(~run_start_mask(windows[bucket]))
        is_repeated[bucket[duplicates]] = is_repeated[bucket[duplicates - 1]] = True
    return is_repeated
