"""Scan a list of vectors a few dimensions at a time, pruning candidates early.

After a random rotation, the fraction of a squared distance in the first d of D dimensions follows
a Beta(d/2, (D-d)/2) distribution, regardless of the input vectors. A partial distance therefore
tests the hypothesis that a candidate is within the query's current k-th distance (Gao and Long,
2023). Vectors are stored in a columnar layout, so each step reads only the dimensions it needs
(Kuffo et al., 2025).
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

# Allows for rounding error when summing squared distances on the unit sphere in single precision.
ROUNDING_TOLERANCE = 1e-5
# Above this fraction of active pairs, a dense matrix multiply is faster than gathering those pairs.
_DENSE_FRACTION = 1 / 32


class DimensionScan(NamedTuple):
    """Tests candidates every `step` dimensions and prunes them at `sigmas` standard deviations."""

    step: int = 16
    sigmas: float = 3.0

    def plausible_share(self, scanned_dims: int, total_dims: int) -> float:
        """Return an upper confidence bound on the fraction of squared distance scanned so far."""
        mean = min(scanned_dims / total_dims, 1.0)
        return min(
            mean + self.sigmas * math.sqrt(2 * mean * (1 - mean) / (total_dims + 2)),
            1.0,
        )

    def within(
        self, queries: np.ndarray, limits: np.ndarray, columns: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the unpruned (query, vector) pairs within each query's squared distance limit.

        `columns` has one row per dimension. If the scan stays dense to the end, the result is
        limited to each query's `k` nearest vectors, plus any ties within the rounding tolerance.
        """
        total_dims, scanned_dims = len(columns), 0
        limits = (limits + ROUNDING_TOLERANCE).astype(np.float32)
        sq_dists = np.zeros((len(queries), columns.shape[1]), np.float32)
        active = np.ones(sq_dists.shape, bool)
        while (
            scanned_dims < total_dims
            and np.count_nonzero(active) > _DENSE_FRACTION * active.size
        ):
            left = queries[:, scanned_dims : scanned_dims + self.step]
            right = columns[scanned_dims : scanned_dims + self.step]
            sq_dists += (-2 * left) @ right
            sq_dists += np.square(right).sum(axis=0)
            sq_dists += np.square(left).sum(axis=1, keepdims=True)
            scanned_dims += self.step
            active &= (
                sq_dists
                <= self.plausible_share(scanned_dims, total_dims) * limits[:, None]
            )
        if scanned_dims >= total_dims and sq_dists.shape[1] > k:
            active &= (
                sq_dists
                <= np.partition(sq_dists, k - 1, axis=1)[:, [k - 1]]
                + ROUNDING_TOLERANCE
            )

        query_idx, vector_idx = np.nonzero(active)
        sq_dists = sq_dists[query_idx, vector_idx]
        while scanned_dims < total_dims and len(query_idx):
            dims = slice(scanned_dims, scanned_dims + self.step)
            sq_dists += np.square(
                queries[query_idx, dims] - columns[dims, vector_idx].T
            ).sum(axis=1)
            scanned_dims += self.step
            in_range = (
                sq_dists
                <= self.plausible_share(scanned_dims, total_dims) * limits[query_idx]
            )
            query_idx = query_idx[in_range]
            vector_idx = vector_idx[in_range]
            sq_dists = sq_dists[in_range]
        return query_idx, vector_idx
