"""Shared search utilities: vector validation, an inner-product-to-distance transform and top-k."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from followtrail.llm.common.arrays import concat_ranges, run_offsets
from followtrail.llm.common.layout import sample_fixed_size
from followtrail.llm.common.rows import deduplicate_by_id

_KMEANS_ITERATIONS = 8
_ROW_BATCH_SIZE = 4096


def select_valid_vectors(df: DataFrame) -> DataFrame:
    """Select `vec_id` as `id` and `embedding` as a `vector` of doubles, keeping finite vectors.

    Rows with a null id are dropped. The rest are deduplicated by id, keeping the greatest vector.
    """
    vectors_df = df.select(
        F.col("vec_id").cast("bigint").alias("id"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < float("inf"))
    return deduplicate_by_id(
        vectors_df.filter("id IS NOT NULL"), "id", "vector"
    ).filter(is_finite)


class SphereTransform(NamedTuple):
    """Reduces maximum inner product search to nearest neighbour search (Bachrach et al., 2014).

    Data vectors are divided by the maximum norm and given an extra coordinate that puts them on the
    unit sphere. Queries are normalized to unit length, with the extra coordinate set to zero.
    """

    dimensions: int
    radius: float
    count: int

    @classmethod
    def around(cls, vectors_df: DataFrame) -> SphereTransform:
        """Fit the transform to a DataFrame of data vectors."""
        squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x)
        stats = vectors_df.agg(
            F.max(F.size("vector")), F.sqrt(F.max(squared_norm)), F.count("*")
        ).first()
        return cls(stats[0] or 1, stats[1] or 1.0, stats[2])

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Convert vectors to matrix rows, zero-padded or truncated to `dimensions`."""
        vectors = (
            vectors.combine_chunks()
            if isinstance(vectors, pa.ChunkedArray)
            else vectors
        )
        lengths = vectors.value_lengths().to_numpy()
        padded = np.zeros((len(vectors), lengths.max(initial=self.dimensions)))
        padded[np.arange(padded.shape[1]) < lengths[:, None]] = (
            vectors.flatten().to_numpy()
        )
        return padded[:, : self.dimensions]

    def data_points(self, vectors: np.ndarray) -> np.ndarray:
        """Map data vectors onto the unit sphere."""
        scaled = vectors / self.radius
        return np.column_stack(
            [scaled, np.sqrt((1 - np.square(scaled).sum(axis=1)).clip(min=0))]
        )

    def query_points(self, vectors: np.ndarray) -> np.ndarray:
        """Map queries onto the unit sphere.

        A zero vector maps to the origin, which is equidistant from all data points.
        """
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.pad(vectors / np.where(norms > 0, norms, 1), ((0, 0), (0, 1)))

    def centers(
        self, vectors_df: DataFrame, num_centers: int, sample_size: int
    ) -> np.ndarray:
        """Fit up to `num_centers` k-means centroids, collecting only a random sample."""
        sample = sample_fixed_size(vectors_df, "id", sample_size, self.count).toArrow()
        points = self.data_points(self.matrix(sample["vector"]))
        if not len(points):
            return np.zeros((1, self.dimensions + 1))
        centers = points[:num_centers]
        for _ in range(_KMEANS_ITERATIONS):
            labels = nearest_center(points, centers)
            order = np.argsort(labels, kind="stable")
            offsets = run_offsets(labels[order])
            centers = (
                np.add.reduceat(points[order], offsets[:-1]) / np.diff(offsets)[:, None]
            )
        return centers


def shifted_squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return squared point-to-centroid distances, minus each point's squared norm."""
    return np.square(centers).sum(axis=1) - 2 * points @ centers.T


def nearest_center(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid."""
    chunks = np.array_split(points, len(points) // _ROW_BATCH_SIZE + 1)
    return np.concatenate(
        [shifted_squared_distances(chunk, centers).argmin(axis=1) for chunk in chunks]
    )


def local_top_k(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the k highest-scoring pairs per query, breaking ties by the lower id."""
    order = np.lexsort((ids, -scores, query_ids))
    offsets = run_offsets(query_ids[order])
    top_idx = order[concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), k))]
    return query_ids[top_idx], ids[top_idx], scores[top_idx]


def merge_top_k(pairs_df: DataFrame, k: int) -> DataFrame:
    """Return the global top k pairs per query with their `rank`.

    Spark applies the per-query limit within each partition before the shuffle.
    """
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked_df = pairs_df.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )
    return ranked_df.select("query_id", "rank", *pairs_df.drop("query_id").columns)
