"""Approximate maximum inner product search over an inverted file (IVF) index of rotated vectors.

Each query first scans its nearest lists in full to establish a distance threshold. It then probes
additional lists with that threshold, and the adaptive scan prunes most of their vectors after a
few dimensions. The remaining candidates are reranked exactly using the original vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followtrail.llm.common.arrays import run_offsets, mix64
from followtrail.llm.common.batches import (
    BATCH_BYTES,
    Columns,
    map_batches,
    map_buckets,
    pack_binary,
    unpack_binary,
)
from followtrail.llm.common.layout import sample_fixed_size, assign_grid_buckets
from followtrail.llm.search.dimension_scan import DimensionScan
from followtrail.llm.search.space import (
    SphereTransform,
    local_top_k,
    merge_top_k,
    nearest_center,
    shifted_squared_distances,
    select_valid_vectors,
)
from followtrail.sources.scratch import materialize

MAX_LISTS = 4096

_BLOCK_SCHEMA = "list int, lane bigint, ids binary, originals binary, columns binary"
_PROBE_SCHEMA = "list int, lane bigint, other_lanes bigint, query_ids binary, queries binary, bars binary"
_PAIR_SCHEMA = "query_id bigint, vec_id bigint, score double"
_QUERIES_PER_LANE = 1 << 14
_QUERY_BATCH_SIZE = 256
_PAIR_BATCH_SIZE = 8192
_PROBE_BATCH_BYTES = 32 << 20


class _IndexMetadata(NamedTuple):
    """Lightweight index metadata that is serialized with every task."""

    sphere: SphereTransform
    centers: np.ndarray
    rotation: np.ndarray

    def list_order(self, queries: np.ndarray) -> np.ndarray:
        """Return the list ids for each query, sorted by ascending centroid distance."""
        points = self.sphere.query_points(queries)
        return np.argsort(
            shifted_squared_distances(points, self.centers), axis=1, kind="stable"
        )


def _nonzero_vectors(df: DataFrame) -> DataFrame:
    return select_valid_vectors(df).filter(F.exists("vector", lambda x: x != 0))


def _assign_lists(batch: pa.RecordBatch, geometry: _IndexMetadata) -> Iterator[Columns]:
    points = geometry.sphere.data_points(geometry.sphere.matrix(batch["vector"]))
    yield batch["id"], batch["vector"], nearest_center(points, geometry.centers)


def _build_block(members: pa.Table, geometry: _IndexMetadata) -> Iterator[Columns]:
    originals = geometry.sphere.matrix(members["vector"])
    columns = (geometry.sphere.data_points(originals) @ geometry.rotation).T.astype(
        np.float32
    )
    packed = (
        [array.tobytes()] for array in (members["id"].to_numpy(), originals, columns)
    )
    yield members["list"].to_numpy()[:1], members["lane"].to_numpy()[:1], *packed


class _QueryRouter(NamedTuple):
    """Routes queries to the inverted lists they should probe.

    If `probes` is None, selects the nearest lists that together hold more than k vectors.
    Otherwise, selects the remaining lists among the `probes` nearest.
    """

    geometry: _IndexMetadata
    sizes: np.ndarray
    k: int
    probes: int | None

    def _visits(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = self.geometry.list_order(queries)
        is_initial = np.cumsum(self.sizes[order], axis=1) - self.sizes[order] <= self.k
        query_idx, rank = np.nonzero(
            is_initial if self.probes is None else ~is_initial[:, : self.probes]
        )
        return query_idx, order[query_idx, rank]

    def count_rows(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        """Count the queries that probe each list."""
        _, list_ids = self._visits(self.geometry.sphere.matrix(batch["vector"]))
        yield np.unique(list_ids, return_counts=True)

    def visit_rows(
        self, batch: pa.RecordBatch, query_lanes: np.ndarray, block_lanes: np.ndarray
    ) -> Iterator[Columns]:
        """Pack the queries into one row per probed list and lane (hash sub-partition)."""
        ids = batch["id"].to_numpy()
        queries = self.geometry.sphere.matrix(batch["vector"])
        query_idx, list_ids = self._visits(queries)
        lanes = (
            mix64(ids.view(np.uint64)).view(np.int64)[query_idx] % query_lanes[list_ids]
        )
        order = np.lexsort((lanes, list_ids))
        offsets = run_offsets(list_ids[order], lanes[order])
        packed = (
            pack_binary(x[query_idx[order]], offsets)
            for x in (ids, queries, batch["bar"].to_numpy())
        )
        first_idx = order[offsets[:-1]]
        yield list_ids[first_idx], lanes[first_idx], block_lanes[
            list_ids[first_idx]
        ], *packed


def _rerank_pairs(
    query_ids: np.ndarray,
    queries: np.ndarray,
    block: dict,
    pairs: tuple[np.ndarray, ...],
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rerank (query, vector) pairs using the original vectors, summing in component order."""
    ids = np.frombuffer(block["ids"], np.int64)
    originals = np.frombuffer(block["originals"]).reshape(len(ids), -1)
    query_idx, vector_idx = (idx[query_ids[pairs[0]] != ids[pairs[1]]] for idx in pairs)
    scores = np.zeros(len(query_idx))
    for start in range(0, len(query_idx), _PAIR_BATCH_SIZE):
        chunk = slice(start, start + _PAIR_BATCH_SIZE)
        scores[chunk] = (
            queries[query_idx[chunk]] * originals[vector_idx[chunk]]
        ).cumsum(axis=1)[:, -1]
    return local_top_k(query_ids[query_idx], ids[vector_idx], scores, k)


def _scan_bucket(
    bucket: pa.Table, geometry: _IndexMetadata, scan: DimensionScan, k: int
) -> Iterator[Columns]:
    """Scan the bucket's single block for each routed query. `bars` holds the score thresholds."""
    [block] = bucket.filter(bucket["ids"].is_valid()).to_pylist()
    probe_rows = bucket.filter(bucket["ids"].is_null())
    sphere = geometry.sphere
    query_ids = unpack_binary(probe_rows["query_ids"], np.int64)
    queries = unpack_binary(probe_rows["queries"], np.float64).reshape(
        -1, sphere.dimensions
    )
    points = (sphere.query_points(queries) @ geometry.rotation).astype(np.float32)
    scale = np.linalg.norm(queries, axis=1).clip(min=1e-150) * sphere.radius
    limits = 2 - 2 * unpack_binary(probe_rows["bars"], np.float64) / scale
    columns = np.frombuffer(block["columns"], np.float32).reshape(points.shape[1], -1)
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        chunk = slice(start, start + _QUERY_BATCH_SIZE)
        pairs = scan.within(points[chunk], limits[chunk], columns, k + 1)
        yield _rerank_pairs(query_ids[chunk], queries[chunk], block, pairs, k)


def _brute_force_search(
    batch: pa.RecordBatch, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> Iterator[Columns]:
    for block in batch.to_pylist():
        scores = (
            queries @ np.frombuffer(block["originals"]).reshape(-1, queries.shape[1]).T
        )
        cutoff_idx = max(scores.shape[1] - k - 1, 0)
        pairs = np.nonzero(
            scores >= np.partition(scores, cutoff_idx, axis=1)[:, [cutoff_idx]]
        )
        top_k = _rerank_pairs(query_ids, queries, block, pairs, k)
        yield *top_k, np.full(len(top_k[0]), block["list"])


@dataclass(frozen=True)
class AdaptiveIndex:
    """An index of a table's vectors, stored as size-bounded `blocks` in shared scratch storage.

    Data and query tables must have `vec_id` and `embedding` columns. Vectors that are null or zero,
    have no id, or contain null or non-finite components are excluded. Shorter vectors are
    zero-padded. Rows are deduplicated by id, keeping the greatest vector. Other columns are
    ignored. The result is empty if either table is empty.
    """

    geometry: _IndexMetadata
    sizes: np.ndarray
    block_rows: int
    blocks: DataFrame

    @classmethod
    def build(
        cls,
        data: DataFrame,
        *,
        lists: int | None = None,
        sample_size: int = 50_000,
        block_rows: int = 2048,
    ) -> AdaptiveIndex:
        """Build an index over all rows, fitting the centroids on `sample_size` sampled vectors."""
        vectors_df = _nonzero_vectors(data)
        sphere = SphereTransform.around(vectors_df)
        lists = min(lists or math.isqrt(sphere.count) // 2 + 1, MAX_LISTS)
        gaussian_matrix = np.random.default_rng(0).normal(
            size=(sphere.dimensions + 1,) * 2
        )
        centers = sphere.centers(vectors_df, lists, sample_size)
        geometry = _IndexMetadata(sphere, centers, np.linalg.qr(gaussian_matrix)[0])

        schema = "id bigint, vector array<double>, list int"
        assigned_df = materialize(
            map_batches(vectors_df, partial(_assign_lists, geometry=geometry), schema)
        )
        counts = assigned_df.groupBy("list").count().toArrow()
        sizes = np.bincount(counts["list"], counts["count"], len(centers)).astype(
            np.int64
        )
        assigned_df = assigned_df.join(
            F.broadcast(data.sparkSession.createDataFrame(counts)), "list"
        )
        lane = F.pmod(F.xxhash64("id"), F.ceil(F.col("count") / block_rows))
        bucketed_df = assigned_df.withColumn("lane", lane).withColumn(
            "bucket", lane * lists + F.col("list")
        )
        blocks_df = map_buckets(
            bucketed_df, partial(_build_block, geometry=geometry), _BLOCK_SCHEMA
        )
        return cls(geometry, sizes, block_rows, materialize(blocks_df))

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        recall: float = 0.97,
        probes: int | None = None,
        scan: DimensionScan = DimensionScan(),
    ) -> DataFrame:
        """Return the top k matches per query: `query_id`, 1-based `rank`, `vec_id`, exact `score`.

        Self-matches are excluded by id, and ties are broken by the lower id. A query returns fewer
        than k rows only if there are not enough candidates. Unless `probes` is given, the number
        of lists to probe is tuned to reach the target `recall` on a sample of the queries.
        """
        queries = materialize(_nonzero_vectors(queries))
        probes = probes or self._probes_for(queries, k, recall)
        unbounded_df = queries.withColumn("bar", F.lit(float("-inf")))
        first_pass_df = materialize(
            merge_top_k(self._visit(unbounded_df, k, None, scan), k)
        )
        thresholds_df = (
            first_pass_df.filter(F.col("rank") == k)
            .select("query_id", "score")
            .toDF("id", "bar")
        )
        second_pass_df = self._visit(queries.join(thresholds_df, "id"), k, probes, scan)
        return merge_top_k(second_pass_df.unionByName(first_pass_df.drop("rank")), k)

    def measure_recall(
        self, queries: DataFrame, results_df: DataFrame, k: int, sample_size: int = 1000
    ) -> float:
        """Estimate the recall of `results_df` against a brute-force search on sampled queries."""
        queries = _nonzero_vectors(queries)
        sample_df = sample_fixed_size(
            queries, "id", sample_size, queries.count(), seed=2
        )
        ground_truth_df = self._true_neighbours(sample_df.toArrow(), k)
        joined_df = ground_truth_df.join(
            results_df.select("query_id", "vec_id", "rank"),
            ["query_id", "vec_id"],
            "left",
        )
        hits, total = joined_df.agg(F.count("rank"), F.count("*")).first()
        return hits / total if total else 1.0

    def _true_neighbours(self, query_sample: pa.Table, k: int) -> DataFrame:
        """Return the exact neighbours of a small query sample, with each neighbour's `list`."""
        queries = self.geometry.sphere.matrix(query_sample["vector"])
        kernel = partial(
            _brute_force_search,
            query_ids=query_sample["id"].to_numpy(),
            queries=queries,
            k=k,
        )
        pairs_df = map_batches(
            self.blocks.drop("columns"), kernel, f"{_PAIR_SCHEMA}, list int"
        )
        return merge_top_k(pairs_df, k).drop("rank")

    def _probes_for(
        self, queries: DataFrame, k: int, recall: float, sample_size: int = 200
    ) -> int:
        sample = (
            sample_fixed_size(queries, "id", sample_size, queries.count(), 1)
            .toArrow()
            .sort_by("id")
        )
        ground_truth = self._true_neighbours(sample, k).toArrow()
        order = self.geometry.list_order(self.geometry.sphere.matrix(sample["vector"]))
        query_idx = np.searchsorted(
            sample["id"].to_numpy(), ground_truth["query_id"].to_numpy()
        )
        list_ranks = np.argsort(order, axis=1)[
            query_idx, ground_truth["list"].to_numpy()
        ]
        return (
            int(np.quantile(list_ranks, recall, method="higher")) + 1
            if len(list_ranks)
            else 1
        )

    def _visit(
        self, queries: DataFrame, k: int, probes: int | None, scan: DimensionScan
    ) -> DataFrame:
        """Scan the probed lists, splitting both queries and vectors into lanes to handle skew."""
        router = _QueryRouter(self.geometry, self.sizes, k, probes)
        counts_df = map_batches(queries, router.count_rows, "list int, visitors bigint")
        counts_df = counts_df.groupBy("list").agg(
            F.ceil(F.sum("visitors") / _QUERIES_PER_LANE)
        )
        # Collects at most one row per list to the driver.
        lane_counts = counts_df.toDF("list", "other_lanes").toArrow()
        query_lanes = np.bincount(*lane_counts.columns, len(self.sizes)).astype(
            np.int64
        )
        block_lanes = -(-self.sizes // self.block_rows)
        pack_queries = partial(
            router.visit_rows, query_lanes=query_lanes, block_lanes=block_lanes
        )
        probes_df = map_batches(
            queries,
            pack_queries,
            _PROBE_SCHEMA,
            min(_PROBE_BATCH_BYTES // (probes or 1), BATCH_BYTES),
        )
        blocks_df = self.blocks.join(
            F.broadcast(queries.sparkSession.createDataFrame(lane_counts)), "list"
        )
        kernel = partial(_scan_bucket, geometry=self.geometry, scan=scan, k=k)
        return map_buckets(
            assign_grid_buckets(probes_df, blocks_df, "list"), kernel, _PAIR_SCHEMA
        )
