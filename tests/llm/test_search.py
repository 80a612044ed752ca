"""Tests for exact and approximate maximum inner product search."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from followtrail.llm.queries import approximate_neighbours, exact_neighbours
from followtrail.llm.search import voronoi_join
from followtrail.llm.search.adaptive_index import AdaptiveIndex
from followtrail.llm.search.dimension_scan import DimensionScan
from followtrail.llm.search.voronoi_join import exact_top_k
from followtrail.llm.tables import EMBEDDINGS
from tests.llm.support import table, with_conflicting_columns
from tests.support import assert_matches_spec, read_rows, sorted_rows

INVALID_VECTORS = [
    (-1, None),
    (-2, [None, 1.0]),
    (-3, [float("nan"), 1.0]),
    (-4, [float("-inf"), 1.0]),
]


def make_vectors(spark, rows, element_type="double"):
    return with_conflicting_columns(
        table(spark, f"vec_id bigint, embedding array<{element_type}>", rows)
    )


def brute_force_top_k(matrix, query_stride, k):
    for query_id in range(0, len(matrix), query_stride):
        scores = (matrix * matrix[query_id]).cumsum(axis=1)[:, -1]
        top_ids = [
            id for id in np.argsort(-scores, kind="stable").tolist() if id != query_id
        ][:k]
        yield from (
            (query_id, rank, id, scores[id].item())
            for rank, id in enumerate(top_ids, 1)
        )


def make_clusters(num_clusters, size, dimensions, noise):
    rng = np.random.default_rng(0)
    centers = rng.normal(size=(num_clusters, dimensions))
    centers /= np.linalg.norm(centers, axis=1, keepdims=True)
    return np.repeat(centers, size, axis=0) + noise * rng.normal(
        size=(num_clusters * size, dimensions)
    )


def assert_good_recall(actual, matrix, query_stride, k):
    expected = list(brute_force_top_k(matrix, query_stride, k))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert all(
        score == (matrix[q] * matrix[v]).cumsum()[-1] for q, _, v, score in actual
    )
    recall = len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )
    assert recall >= 0.9
    return recall


def test_exact_search_handles_ties_zero_vectors_and_varying_norms(spark):
    rng = np.random.default_rng(0)
    matrix = (make_clusters(6, 60, 3, 0.1) * rng.choice([2, 9, 30], (360, 1))).astype(
        np.int64
    )
    matrix[::3], matrix[7], matrix[14] = matrix[3], 0, 0
    vectors = make_vectors(spark, enumerate(matrix.tolist()), "bigint")
    result = exact_top_k(
        vectors.filter("vec_id % 7 = 0"), vectors, 5, pivots=20, tile_rows=16
    )
    assert sorted_rows(result) == list(brute_force_top_k(matrix, 7, 5))


def test_pruning_bounds_limit_replication_of_clustered_data(spark, monkeypatch):
    matrix = (1000 * make_clusters(12, 50, 8, 0.002)).astype(np.int64)
    vectors = make_vectors(spark, enumerate(matrix.tolist()), "int")
    original_tiles = voronoi_join._tiles
    replication_ratios = []

    def tiles_spy(queries, routed, tile_rows):
        replication_ratios.append(
            routed.count() / len(matrix) / queries.select("group").distinct().count()
        )
        return original_tiles(queries, routed, tile_rows)

    monkeypatch.setattr(voronoi_join, "_tiles", tiles_spy)
    result = exact_top_k(vectors.filter("vec_id % 5 = 0"), vectors, 3, pivots=48)
    assert sorted_rows(result) == list(brute_force_top_k(matrix, 5, 3))
    assert replication_ratios[0] < 0.25


def test_exact_search_handles_duplicate_invalid_and_empty_input(spark):
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (3, []),
        (None, [9.0, 9.0]),
        *INVALID_VECTORS,
    ]
    vectors = make_vectors(spark, rows)
    assert sorted_rows(exact_top_k(vectors.filter("vec_id < 2"), vectors, 5)) == [
        (1, 1, 2, 3.0),
        (1, 2, 3, 0.0),
    ]
    assert exact_top_k(vectors, make_vectors(spark, []), 5).count() == 0
    assert exact_top_k(make_vectors(spark, []), vectors, 5).count() == 0


def test_large_integer_scores_stay_exact(spark):
    large = 2**30 + 1
    vectors = make_vectors(
        spark,
        [(0, [large, 1]), (1, [large, 0]), (2, [large, 1]), (3, [2**50, 0])],
        "bigint",
    )
    expected = [(0, 1, 3, 2**63 - 1), (0, 2, 2, large**2 + 1), (0, 3, 1, large**2)]
    assert (
        sorted_rows(exact_top_k(vectors.filter("vec_id = 0"), vectors, 5)) == expected
    )


def test_scan_prunes_distant_vectors_early_and_keeps_neighbours():
    points = make_clusters(200, 5, 64, 0.03).astype(np.float32)
    columns = points.T.copy()
    thresholds = np.full(5, 0.25)
    columns[16:, 5:] = np.nan
    with np.errstate(invalid="raise"):
        query_indices, vector_indices = DimensionScan().within(
            points[:5], thresholds, columns, 10
        )
    assert sorted(zip(query_indices, vector_indices)) == [
        (a, b) for a in range(5) for b in range(5)
    ]
    partial_sums = np.square(np.random.default_rng(1).normal(size=(20_000, 64))).cumsum(
        axis=1
    )
    assert (
        partial_sums[:, 15] / partial_sums[:, -1]
        > DimensionScan().plausible_share(16, 64)
    ).mean() < 0.01


def test_index_handles_varying_norms_and_many_duplicates(spark, monkeypatch):
    monkeypatch.setattr("followtrail.llm.search.adaptive_index._QUERIES_PER_LANE", 40)
    matrix = make_clusters(30, 50, 40, 0.1) * np.random.default_rng(1).lognormal(
        0, 0.5, (1500, 1)
    )
    matrix[::3] = matrix[0]
    vectors = make_vectors(spark, enumerate(matrix.tolist()))
    index = AdaptiveIndex.build(vectors, sample_size=400, block_rows=64)
    queries = vectors.filter("vec_id % 10 = 0")
    result = index.search(queries, 10).cache()
    assert (
        index.sizes.sum() == 1500
        and index.blocks.agg(F.max(F.length("ids"))).first()[0] < 8 * 100
    )
    recall = assert_good_recall(sorted_rows(result), matrix, 10, 10)
    assert index.measure_recall(queries, result, 10) == pytest.approx(recall, abs=0.01)


def test_index_handles_duplicate_invalid_and_empty_input(spark):
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (3, [0.0, -0.0]),
        (4, [-1.0, 0.0]),
        (5, []),
    ]
    vectors = make_vectors(spark, [*rows, (None, [9.0, 9.0]), *INVALID_VECTORS])
    result = AdaptiveIndex.build(vectors, lists=3).search(
        vectors.filter("vec_id != 2"), 20, probes=1
    )
    assert sorted_rows(result) == [
        (1, 1, 2, 3.0),
        (1, 2, 4, -1.0),
        (4, 1, 1, -1.0),
        (4, 2, 2, -3.0),
    ]
    assert AdaptiveIndex.build(make_vectors(spark, [])).search(vectors, 5).count() == 0
    assert AdaptiveIndex.build(vectors).search(make_vectors(spark, []), 5).count() == 0


def test_sample_embeddings(spark, data_root):
    data_dir = data_root / "sf0.1"
    assert_matches_spec(
        exact_neighbours(spark, str(data_dir)), "exact_neighbours", data_dir
    )
    matrix = np.array([row[1] for row in sorted(read_rows(data_dir, EMBEDDINGS))])
    assert_good_recall(
        sorted_rows(approximate_neighbours(spark, str(data_dir))), matrix, 20, 20
    )
