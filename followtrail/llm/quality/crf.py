"""A linear-chain conditional random field with two labels, 0 and 1 (Lafferty et al., 2001).

A label sequence's score is the sum of the `emissions` of items labelled 1, plus `transitions[a, b]`
for each adjacent pair labelled (a, b). Chains are concatenated, and each inference step is
vectorized across all of them.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

from followtrail.llm.common.arrays import concat_ranges

_LBFGS_HISTORY_SIZE = 10


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


class LinearChains:
    """Batched CRF inference over chains delimited by `offsets`."""

    def __init__(self, offsets: np.ndarray) -> None:
        lengths = np.diff(offsets)
        positions = concat_ranges(0, lengths)
        self.followers = np.flatnonzero(positions)
        self._forward = self._steps(positions)
        self._backward = self._steps(np.repeat(lengths, lengths) - 1 - positions)

    @staticmethod
    def _steps(positions: np.ndarray) -> list[np.ndarray]:
        """Group item indices by position in their chain, starting from the second position."""
        return np.split(
            np.argsort(positions, kind="stable"), np.cumsum(np.bincount(positions))
        )[1:-1]

    def _messages(
        self, emissions: np.ndarray, transitions: np.ndarray
    ) -> list[np.ndarray]:
        """Return each item's forward and backward messages as log odds of label 1."""
        all_messages = []
        for steps, direction, t in (
            (self._forward, 1, transitions),
            (self._backward, -1, transitions.T),
        ):
            messages = np.zeros(len(emissions))
            for indices in steps:
                source_log_odds = (
                    messages[indices - direction] + emissions[indices - direction]
                )
                log_scores = np.logaddexp(t[0], source_log_odds[:, None] + t[1])
                messages[indices] = log_scores[:, 1] - log_scores[:, 0]
            all_messages.append(messages)
        return all_messages

    def marginals(self, emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        """Compute each item's probability of label 1 with the forward-backward algorithm."""
        return _sigmoid(emissions + sum(self._messages(emissions, transitions)))

    def loss(
        self, emissions: np.ndarray, transitions: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the negative log likelihood of `labels` and its emission and transition gradients."""
        forward, backward = self._messages(emissions, transitions)
        next_indices = self.followers
        prev_indices = self.followers - 1
        forward_log_odds = forward + emissions
        log_normalizers = np.logaddexp(
            transitions[0, 0], forward_log_odds[prev_indices] + transitions[1, 0]
        )
        log_partition = (
            log_normalizers.sum()
            + np.logaddexp(0, np.delete(forward_log_odds, prev_indices)).sum()
        )

        left = forward_log_odds[prev_indices]
        right = (emissions + backward)[next_indices]
        pair_scores = np.stack(
            [0 * left, right, left, left + right]
        ) + transitions.reshape(4, 1)
        pair_scores = np.exp(pair_scores - pair_scores.max(axis=0))
        expected_counts = (
            (pair_scores / pair_scores.sum(axis=0)).sum(axis=1).reshape(2, 2)
        )
        observed_counts = np.bincount(
            2 * labels[prev_indices] + labels[next_indices], minlength=4
        ).reshape(2, 2)
        loss = (
            log_partition - emissions @ labels - (observed_counts * transitions).sum()
        )
        return (
            loss,
            _sigmoid(forward_log_odds + backward) - labels,
            expected_counts - observed_counts,
        )


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iterations: int,
) -> np.ndarray:
    """Minimize a strictly convex objective using L-BFGS with backtracking line search.

    `objective` must return its value and gradient.
    """
    value, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_iterations):
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            step, grad_delta = history[-1]
            direction = direction * (step @ grad_delta) / (grad_delta @ grad_delta)
        else:
            direction = direction / max(np.linalg.norm(gradient), 1)
        for (step, grad_delta), alpha in zip(history, reversed(alphas)):
            direction = (
                direction
                + (alpha - grad_delta @ direction / (step @ grad_delta)) * step
            )
        if -(gradient @ direction) <= 1e-5 * max(abs(value), 1):
            break
        while (trial := objective(params + direction))[0] > value + 1e-4 * (
            gradient @ direction
        ):
            direction = direction / 2
        history.append((direction, trial[1] - gradient))
        params, (value, gradient) = params + direction, trial
    return params
