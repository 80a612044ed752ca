"""A prefix tree of ordered token sets for batched similarity search.

Sets with a common prefix share a path, so a probe's overlap with that path is computed once for all
of them. Below any node, the overlap can grow by no more than the remaining tokens of the probe or
of the longest set in the subtree, whichever is fewer. If that upper bound cannot reach the
threshold, the subtree is pruned for that probe.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from followtrail.llm.common.arrays import lengths_to_offsets, offsets_to_sequence_ids

# Non-branching paths are traversed in spans of at least this many tokens, pruning after each.
_MIN_SPAN_LENGTH = 96
# Probes are batched so that the token membership matrix has at most this many cells.
_MAX_CELLS = 1 << 25


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    return int(np.append(a[: len(b)] != b[: len(a)], True).argmax())


class PrefixTree:
    """A path-compressed trie, stored as a lexicographically sorted list of sets.

    A node is a range of those sets, and it branches where adjacent sets have the shortest common
    prefix. A set's size may exceed its token count, as elements unique to it can be omitted.
    """

    def __init__(self, sets: Sequence[np.ndarray], sizes: np.ndarray) -> None:
        order = sorted(
            range(len(sets)), key=lambda index: sets[index].astype(">i8").tobytes()
        )
        self._order = order
        self._sizes = sizes[order].tolist()
        self._vocabulary = np.unique(np.concatenate(sets), return_counts=True)[0]
        self._paths = [
            np.searchsorted(self._vocabulary, sets[index]) for index in order
        ]
        self._lengths = [len(path) for path in self._paths]
        self._shared = [_common_prefix_length(a, b) for a, b in pairwise(self._paths)]

    def join(
        self, probes: Sequence[np.ndarray], sizes: np.ndarray, percent: int
    ) -> np.ndarray:
        """Return a mask of (stored set, probe) pairs with Jaccard similarity at least `percent`."""
        is_match = np.zeros((len(self._order), len(probes)), bool)
        batch_size = max(_MAX_CELLS // len(self._vocabulary), 1)
        for start in range(0, len(probes), batch_size):
            batch = slice(start, start + batch_size)
            for leaf, matched_probes in self._search(
                probes[batch], sizes[batch], percent
            ):
                is_match[self._order[leaf], start + matched_probes] = True
        return is_match

    def _search(
        self, probes: Sequence[np.ndarray], sizes: np.ndarray, percent: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        tokens = np.concatenate(probes)
        vocab_size = len(self._vocabulary)
        probe_ids = offsets_to_sequence_ids(
            lengths_to_offsets([len(probe) for probe in probes])
        )
        token_ids = np.searchsorted(self._vocabulary[:-1], tokens)
        in_vocab = self._vocabulary[token_ids] == tokens
        membership = np.zeros((vocab_size, len(probes)), np.uint8)
        membership[token_ids[in_vocab], probe_ids[in_vocab]] = 1
        probe_token_keys = probe_ids[in_vocab] * vocab_size + token_ids[in_vocab]
        all_probes = np.arange(len(probes))
        probe_ends = np.searchsorted(probe_token_keys, (all_probes + 1) * vocab_size)

        stack = [(0, len(self._paths), 0, all_probes, np.zeros_like(all_probes))]
        while stack:
            low, high, depth, active, overlap = stack.pop()
            path, prefix_lengths = self._paths[low], self._shared[low : high - 1]
            max_length = max(self._lengths[low:high])
            min_size = min(self._sizes[low:high])
            branch_depth = min(prefix_lengths, default=len(path))
            while depth < branch_depth and len(active):
                stop = min(
                    branch_depth, depth + max(_MIN_SPAN_LENGTH, max_length // 3 + 1)
                )
                overlap = overlap + membership[path[depth:stop]][:, active].sum(
                    axis=0, dtype=np.int32
                )
                remaining = probe_ends[active] - np.searchsorted(
                    probe_token_keys, active * vocab_size + path[stop - 1], "right"
                )
                max_overlap = overlap + np.minimum(remaining, max_length - stop)
                is_candidate = (100 + percent) * max_overlap >= percent * (
                    sizes[active] + min_size
                )
                depth, active, overlap = (
                    stop,
                    active[is_candidate],
                    overlap[is_candidate],
                )
            if len(active) and prefix_lengths:
                splits = [
                    low + 1 + index
                    for index, length in enumerate(prefix_lengths)
                    if length == branch_depth
                ]
                stack += [
                    (*child, depth, active, overlap)
                    for child in pairwise([low, *splits, high])
                ]
            elif len(active):
                yield low, active[
                    (100 + percent) * overlap >= percent * (sizes[active] + min_size)
                ]
