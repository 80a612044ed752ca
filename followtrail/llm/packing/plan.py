"""Build a packing plan from a length histogram: round the fitted patterns, then pack the remainder.

Sequences with the same piece lengths are grouped into one `Layout` with a count. Each step exhausts
a pattern, a length or a layout, so plan size is bounded by the capacity, not the corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

from followtrail.llm.packing.patterns import fit_patterns


class Layout(NamedTuple):
    """A count of `sequences` with the same free capacity (`room`) and (length, count) `contents`."""

    room: int
    sequences: int
    contents: tuple[tuple[int, int], ...]


class PlacementRun(NamedTuple):
    """The sequence assignment for pieces of one length with index in [`first_place`, `stop_place`)."""

    length: int
    first_place: int
    stop_place: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def build_pattern_layouts(
    remaining: Counter[int], capacity: int, num_buckets: int, max_depth: int
) -> list[Layout]:
    """Fill the rounded patterns with pieces, subtracting them from the `remaining` histogram in place.

    Each length goes to the nearest bucket, so a pattern's longer pieces offset its shorter ones.
    All pattern counts are rounded down first, then rounded up in order of largest remainder while
    the required pieces are still available.
    """
    bucket_lengths: list[list[int]] = [[] for _ in range(num_buckets + 1)]
    for length in remaining:
        bucket_lengths[
            max((length * num_buckets + capacity // 2) // capacity, 1)
        ].append(length)
    counts = np.array(
        [sum(remaining[length] for length in lengths) for lengths in bucket_lengths]
    )
    patterns, repeats = fit_patterns(counts, max_depth)
    pattern_counts = [*zip(patterns, repeats.astype(np.int64).tolist())]
    pattern_counts += [
        (pattern, 1) for pattern in patterns[np.argsort(-(repeats % 1), kind="stable")]
    ]

    def select_lengths(pattern: np.ndarray) -> Counter[int] | None:
        """Select each bucket's shortest piece, then swap in the longest that still fits."""
        buckets, selected = pattern[pattern > 0][::-1], []

        def iter_available_lengths(bucket: int) -> Iterator[int]:
            return (
                length
                for length in bucket_lengths[bucket]
                if remaining[length] > selected.count(length)
            )

        for bucket in buckets:
            selected.append(min(iter_available_lengths(bucket), default=0))
        if not all(selected) or sum(selected) > capacity:
            return None
        for index, bucket in enumerate(buckets):
            selected[index] = 0
            free_capacity = capacity - sum(selected)
            selected[index] = max(
                length
                for length in iter_available_lengths(bucket)
                if length <= free_capacity
            )
        return Counter(selected)

    layouts = []
    for pattern, num_needed in pattern_counts:
        while num_needed and (selected := select_lengths(pattern)):
            num_sequences = min(
                num_needed,
                *(remaining[length] // count for length, count in selected.items()),
            )
            remaining.subtract(
                {length: count * num_sequences for length, count in selected.items()}
            )
            free_capacity = capacity - sum(selected.elements())
            layouts.append(
                Layout(free_capacity, num_sequences, tuple(selected.items()))
            )
            num_needed -= num_sequences
    return layouts


def pack_best_fit_decreasing(
    layouts: list[Layout], remaining: Mapping[int, int], capacity: int
) -> list[Layout]:
    """Pack the remaining pieces, longest first, each where it leaves the least free capacity."""
    layouts = sorted(layouts)
    for length, count in sorted(remaining.items(), reverse=True):
        while count:
            index = bisect_left(layouts, (length,))
            best_fit = (
                layouts.pop(index)
                if index < len(layouts)
                else Layout(capacity, count, ())
            )
            per_sequence = min(best_fit.room // length, count)
            num_sequences = min(best_fit.sequences, count // per_sequence)
            contents = (*best_fit.contents, (length, per_sequence))
            insort(
                layouts,
                Layout(best_fit.room - per_sequence * length, num_sequences, contents),
            )
            if best_fit.contents and num_sequences < best_fit.sequences:
                insort(
                    layouts,
                    best_fit._replace(sequences=best_fit.sequences - num_sequences),
                )
            count -= num_sequences * per_sequence
    return layouts


def plan_runs(
    histogram: Mapping[int, int], capacity: int, num_buckets: int, max_depth: int
) -> Iterator[PlacementRun]:
    """Yield placement runs covering every piece in the histogram."""
    remaining = Counter(histogram)
    layouts = build_pattern_layouts(
        remaining, capacity, min(num_buckets, capacity), max_depth
    )
    placed_counts: Counter[int] = Counter()
    sequence_id = 0
    for layout in pack_best_fit_decreasing(layouts, remaining, capacity):
        offset = 0
        for length, per_sequence in layout.contents:
            stop = placed_counts[length] + per_sequence * layout.sequences
            yield PlacementRun(
                length, placed_counts[length], stop, sequence_id, per_sequence, offset
            )
            placed_counts[length] = stop
            offset += per_sequence * length
        sequence_id += layout.sequences
