"""Exact top-k search as a kNN join over Voronoi cells (Lu et al., 2012).

Queries and data vectors are assigned to their nearest pivot. Per-cell statistics give each query
group an upper bound on its k-th neighbour distance, and hence a lower bound on a candidate's
distance from its own pivot. Only vectors that meet this bound are replicated to the group, where
they are scored by blocked matrix multiplication.

On clustered data, most vectors are sent to a single group. On data without cluster structure, the
bounds prune little and the join degrades to a tiled cross join of queries and data.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from followtrail.llm.common.batches import Columns, map_batches, map_buckets
from followtrail.llm.common.layout import assign_grid_buckets
from followtrail.llm.search.space import (
    SphereTransform,
    local_top_k,
    merge_top_k,
    nearest_center,
    select_valid_vectors,
)
from followtrail.sources.scratch import materialize

# Caps the broadcast bounds table, which has one entry per pair of pivots, at 8 MB.
MAX_PIVOTS = 1024
# Well above the rounding error of distances on the unit sphere.
_DISTANCE_TOLERANCE = 1e-6
_QUERY_BATCH_SIZE = 256


def _assign_batch_to_cells(
    batch: pa.RecordBatch, sphere: SphereTransform, pivots: np.ndarray, queries: bool
):
    vectors = sphere.matrix(batch["vector"])
    points = sphere.query_points(vectors) if queries else sphere.data_points(vectors)
    cells = nearest_center(points, pivots)
    yield batch["id"], batch["vector"], cells, np.linalg.norm(
        points - pivots[cells], axis=1
    )


def _assign_cells(
    vectors_df: DataFrame, sphere: SphereTransform, pivots: np.ndarray, queries: bool
) -> DataFrame:
    kernel = partial(
        _assign_batch_to_cells, sphere=sphere, pivots=pivots, queries=queries
    )
    schema = "id bigint, vector array<double>, cell int, distance double"
    return materialize(map_batches(vectors_df, kernel, schema))


def _compute_cell_bounds(
    queries: DataFrame, data: DataFrame, pivots: np.ndarray, k: int
) -> DataFrame:
    """Compute a candidate's minimum pivot distance (`least_distance`) per `group` and `cell`.

    By the triangle inequality, the distance from a query to a vector is at most the sum of the
    query group's radius, the distance between their pivots and the vector's distance to its pivot.
    The k + 1 smallest sums (allowing for a self-match) bound the k-th neighbour distance. Vectors
    too close to a distant pivot fall outside that bound and can be pruned.
    """
    nearest = (
        F.row_number().over(Window.partitionBy("cell").orderBy("distance")) <= k + 1
    )
    nearest = (
        data.select("cell", "distance", nearest.alias("inmost"))
        .filter("inmost")
        .toArrow()
    )
    cells = nearest["cell"].to_numpy()
    distances = nearest["distance"].to_numpy()
    cell_radii = np.full(len(pivots), -np.inf)
    for cell, cell_radius in data.groupBy("cell").max("distance").collect():
        cell_radii[cell] = cell_radius

    schema = pa.schema(
        {"group": pa.int32(), "cell": pa.int32(), "least_distance": pa.float64()}
    )
    bounds = [schema.empty_table()]
    for group, radius in queries.groupBy("cell").max("distance").collect():
        pivot_distances = np.linalg.norm(pivots - pivots[group], axis=1)
        knn_bound = radius + np.sort(pivot_distances[cells] + distances)[: k + 1].max(
            initial=0
        )
        min_distances = pivot_distances - radius - knn_bound - _DISTANCE_TOLERANCE
        candidate_cells = np.flatnonzero(min_distances <= cell_radii)
        bounds.append(
            pa.table(
                [
                    np.full(len(candidate_cells), group),
                    candidate_cells,
                    min_distances[candidate_cells],
                ],
                schema=schema,
            )
        )
    return queries.sparkSession.createDataFrame(pa.concat_tables(bounds))


def _inner_products(queries: np.ndarray, data: np.ndarray, whole: bool) -> np.ndarray:
    """Compute all pairwise inner products, exact within the int64 range for integers (`whole`)."""
    score_bound = np.abs(queries).sum(axis=1).max() * np.abs(data).max()
    if not whole or score_bound < 2**53:
        return (queries @ data.T).astype(np.int64 if whole else np.float64, copy=False)
    to_python_int = np.frompyfunc(int, 1, 1)
    return (
        (to_python_int(queries) @ to_python_int(data).T)
        .clip(1 - 2**63, 2**63 - 1)
        .astype(np.int64)
    )


def _tile_top_k(
    tile: pa.Table, sphere: SphereTransform, k: int, whole: bool
) -> Iterator[Columns]:
    tile = tile.sort_by("id")
    ids = tile["id"].to_numpy()
    vectors = sphere.matrix(tile["vector"])
    is_query = tile["asks"].to_numpy()
    data_ids = ids[~is_query]
    data = vectors[~is_query]
    query_rows = np.flatnonzero(is_query) if len(data) else []
    for start in range(0, len(query_rows), _QUERY_BATCH_SIZE):
        chunk = query_rows[start : start + _QUERY_BATCH_SIZE]
        scores = _inner_products(vectors[chunk], data, whole)
        cutoff_idx = max(len(data) - k - 1, 0)
        threshold = np.partition(scores, cutoff_idx, axis=1)[:, [cutoff_idx]]
        is_tied = scores == threshold
        query_idx, data_idx = np.nonzero(
            (scores > threshold) | (is_tied & (is_tied.cumsum(axis=1) <= k + 1))
        )
        not_self = ids[chunk][query_idx] != data_ids[data_idx]
        query_idx = query_idx[not_self]
        data_idx = data_idx[not_self]
        yield local_top_k(
            ids[chunk][query_idx], data_ids[data_idx], scores[query_idx, data_idx], k
        )


def _tiles(queries: DataFrame, routed: DataFrame, tile_rows: int) -> DataFrame:
    """Hash each group's queries and data into lanes, and pair every query lane with every data lane.

    The lane counts have at most one row per pivot, so they are small enough to broadcast.
    """
    lane_counts = [
        F.broadcast(
            materialize(
                df.groupBy("group").agg(
                    F.ceil(F.count("*") / tile_rows).alias(count_col)
                )
            )
        )
        for df, count_col in ((queries, "query_lanes"), (routed, "data_lanes"))
    ]

    def assign_lanes(df: DataFrame, count_col: str, other_count_col: str) -> DataFrame:
        lane_cols = F.pmod(F.xxhash64("id"), count_col).alias("lane"), F.col(
            other_count_col
        ).alias("other_lanes")
        joined_df = df.join(lane_counts[0], "group").join(lane_counts[1], "group")
        return joined_df.select(
            "group", "id", "vector", F.lit(df is queries).alias("asks"), *lane_cols
        )

    query_lanes_df = assign_lanes(queries, "query_lanes", "data_lanes")
    return assign_grid_buckets(
        query_lanes_df, assign_lanes(routed, "data_lanes", "query_lanes"), "group"
    )


def exact_top_k(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    *,
    pivots: int | None = None,
    sample_size: int = 20_000,
    tile_rows: int = 4096,
) -> DataFrame:
    """Return the k largest inner products per query: `query_id`, 1-based `rank`, `vec_id`, `score`.

    Both tables must have `vec_id` and `embedding` columns. Self-matches are excluded by id, ties
    are broken by the lower id, and all candidates are returned if there are fewer than k. If both
    embeddings are integer arrays, scores are exact and saturate at the 64-bit limits; otherwise
    they are doubles. Pivots are fitted on `sample_size` vectors, and by default their number grows
    with the query count. The pivots and `tile_rows` affect only performance, not the result.

    Vectors that are null, have no id, or contain null or non-finite components are excluded.
    Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the greatest vector.
    Other columns are ignored. The result is empty if either table is empty.
    """
    integer_types = {
        f"array<{dtype}>" for dtype in ("tinyint", "smallint", "int", "bigint")
    }
    is_integer = all(
        dict(df.dtypes)["embedding"] in integer_types for df in (queries, data)
    )
    queries, data = select_valid_vectors(queries), select_valid_vectors(data)
    sphere = SphereTransform.around(data)
    pivots = min(pivots or math.isqrt(queries.count()) // 4 + 1, MAX_PIVOTS)
    centers = sphere.centers(data, pivots, sample_size)
    queries = _assign_cells(queries, sphere, centers, queries=True)
    data = _assign_cells(data, sphere, centers, queries=False)

    bounds_df = F.broadcast(_compute_cell_bounds(queries, data, centers, k))
    candidates_df = data.join(bounds_df, "cell").filter("distance >= least_distance")
    tiles_df = _tiles(
        queries.withColumnRenamed("cell", "group"), candidates_df, tile_rows
    )
    schema = (
        f"query_id bigint, vec_id bigint, score {'bigint' if is_integer else 'double'}"
    )
    kernel = partial(_tile_top_k, sphere=sphere, k=k, whole=is_integer)
    return merge_top_k(map_buckets(tiles_df, kernel, schema), k)
