"""Fit packing patterns to a length histogram by non-negative least squares (Krell et al., 2021).

A pattern is a combination of lengths that fills a sequence exactly. If each column of A counts one
pattern's lengths, the repeat counts x >= 0 that minimise |Ax - histogram| pack nearly everything
without padding. Lengths are grouped into classes numbered from 1; class 0 marks an unused slot.
The problem size depends only on the number of classes, not on the corpus size.
"""

from __future__ import annotations

import numpy as np

_TOLERANCE = 1e-7
# Stop when no pattern's residual exceeds this many pieces, since rounding would discard the gain.
_NEGLIGIBLE_PIECES = 0.25
_STEPS_PER_PASS = 64


def enumerate_short_patterns(is_present: np.ndarray, depth: int) -> np.ndarray:
    """Return all patterns of up to three present length classes, padded to `depth` slots."""
    capacity = len(is_present) - 1
    low, middle = np.triu_indices(capacity + 1)
    patterns = np.column_stack([low, middle, capacity - low - middle])
    patterns = patterns[patterns[:, 2] >= middle]
    return np.pad(patterns[is_present[patterns].all(axis=1)], ((0, 0), (depth - 3, 0)))


def find_max_gain_patterns(gains: np.ndarray, depth: int) -> np.ndarray:
    """For each class, find the highest-gain pattern of up to `depth` slots that contains it.

    There are too many patterns to enumerate, so this uses knapsack dynamic programming.
    """
    classes = np.arange(len(gains))
    remainder = classes[:, None] - classes
    best_gains = np.where(classes == 0, 0.0, -np.inf)
    choices = []
    for _ in range(depth - 1):
        candidate_gains = np.where(
            remainder >= 0, best_gains[remainder] + gains, -np.inf
        )
        choices.append(candidate_gains.argmax(axis=1))
        best_gains = candidate_gains.max(axis=1)
    slots = [classes[np.isfinite(gains + best_gains[::-1])]]
    remaining_capacity = classes[-1] - slots[0]
    for choice in reversed(choices):
        slots.append(choice[remaining_capacity])
        remaining_capacity = remaining_capacity - slots[-1]
    return np.unique(np.sort(np.column_stack(slots)), axis=0)


class _ActiveSet:
    """Lawson-Hanson NNLS solver that incrementally updates the inverse of the normal matrix."""

    def __init__(self, target_counts: np.ndarray, depth: int) -> None:
        self.wanted = target_counts
        self.patterns = np.zeros((0, depth), np.int64)
        self.repeats = np.zeros(0)
        self._inverse = np.zeros((0, 0))

    def residual(self) -> np.ndarray:
        """Return the target count minus the fitted count for each class."""
        weights = np.repeat(self.repeats, self.patterns.shape[1])
        residual = self.wanted - np.bincount(
            self.patterns.ravel(), weights, len(self.wanted)
        )
        residual[0] = 0
        return residual

    def improve(self, candidates: np.ndarray) -> bool:
        """Add the steepest-gradient candidate if it reduces the residual; return whether it did."""
        gradients = self.residual()[candidates].sum(axis=1)
        if (
            gradients.max(initial=0)
            <= _NEGLIGIBLE_PIECES + _TOLERANCE * self.wanted.max()
        ):
            return False
        if not self._add(candidates[gradients.argmax()]):
            return False
        while True:
            step = self._inverse @ self.residual()[self.patterns].sum(axis=1)
            infeasible = np.flatnonzero(self.repeats + step < 0)
            if not len(infeasible):
                self.repeats += step
                return True
            step_sizes = self.repeats[infeasible] / -step[infeasible]
            self.repeats = np.maximum(self.repeats + step_sizes.min() * step, 0)
            self._drop(infeasible[step_sizes.argmin()])

    def _add(self, pattern: np.ndarray) -> bool:
        column = np.bincount(pattern[pattern > 0], minlength=len(self.wanted))
        inner_products = column[self.patterns].sum(axis=1)
        coefficients = self._inverse @ inner_products
        schur_complement = column @ column - inner_products @ coefficients
        if schur_complement <= _TOLERANCE:
            return False
        border = np.append(coefficients, -1)
        inverse = np.outer(border, border / schur_complement)
        inverse[:-1, :-1] += self._inverse
        self._inverse = inverse
        self.patterns = np.vstack([self.patterns, pattern])
        self.repeats = np.append(self.repeats, 0)
        return True

    def _drop(self, index: int) -> None:
        keep_mask = np.arange(len(self.repeats)) != index
        border = self._inverse[index, keep_mask]
        downdate = np.outer(border, border / self._inverse[index, index])
        self._inverse = np.delete(self._inverse[keep_mask], index, axis=1) - downdate
        self.patterns, self.repeats = self.patterns[keep_mask], self.repeats[keep_mask]


def fit_patterns(counts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns of up to `depth` classes (`depth` >= 3) and their fractional repeat counts.

    `counts[c]` is the number of pieces in class c; the last class fills a whole sequence. Each pass
    tries the short and deep patterns that best match the residual, until none improves the fit.
    """
    is_present = np.append(True, counts[1:] > 0)
    solver = _ActiveSet(counts.astype(float), depth)
    short_patterns = enumerate_short_patterns(is_present, depth)
    for _ in range(len(counts)):
        residual = solver.residual()
        best_short = short_patterns[
            np.argsort(residual[short_patterns].sum(axis=1))[-len(counts) :]
        ]
        best_deep = find_max_gain_patterns(
            np.where(is_present, residual, -np.inf), depth
        )
        candidates = np.vstack([best_short, best_deep])
        steps = 0
        while steps < _STEPS_PER_PASS and solver.improve(candidates):
            steps += 1
        if not steps:
            break
    return solver.patterns, solver.repeats
