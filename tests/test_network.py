"""Tests for graph algorithms and nearest-neighbour search against exact solutions."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from followtrail.network import queries
from followtrail.operators import similarity
from followtrail.operators.graph import (
    communities,
    connected_components,
    pagerank,
    to_undirected,
)
from followtrail.operators.similarity import find_nearest_neighbours
from followtrail.sources.tables import ACCOUNTS
from tests import naive
from tests.support import assert_same_rows, read_rows, sorted_rows, run_spec


def make_graph(spark, nodes, edges):
    return (
        spark.createDataFrame([(node,) for node in nodes], "node bigint"),
        spark.createDataFrame(list(edges), "source bigint, target bigint"),
    )


def make_ring_edges(start, size):
    return [(start + n, start + (n + 1) % size) for n in range(size)]


def mention_edges(data_dir):
    mentions = run_spec("biography_mentions", data_dir)
    return {
        (source, target)
        for source, _, target in mentions
        if target not in (None, source)
    }


def assert_near_optimal(matches, ids, similarities):
    np.fill_diagonal(similarities, -1)
    index_by_id = {id: n for n, id in enumerate(ids)}
    max_similarity = similarities.max(axis=1)
    assert len({row[0] for row in matches}) == len(matches)
    for id, neighbour, score in matches:
        assert (
            0.9
            <= score
            == pytest.approx(
                similarities[index_by_id[id], index_by_id[neighbour]], abs=1e-9
            )
        )
    near_optimal_count = sum(
        score >= max_similarity[index_by_id[id]] - 0.02 for id, _, score in matches
    )
    assert near_optimal_count >= 0.95 * (max_similarity >= 0.9).sum()


def test_connected_components_of_long_chain_star_and_isolated_nodes(spark):
    chain = random.Random(0).sample(range(-100, 300), 400)
    edges = [
        *pairwise(chain),
        *((399, leaf) for leaf in range(300, 399)),
        (400, 400),
        (399, 300),
    ]
    nodes = range(-100, 402)
    result = connected_components(*make_graph(spark, nodes, edges))
    assert_same_rows(result, naive.components(nodes, edges))


def test_pagerank_handles_cycles_hub_and_dangling_nodes(spark):
    rng = random.Random(0)
    edges = {
        *make_ring_edges(0, 2),
        *make_ring_edges(2, 5),
        *make_ring_edges(7, 8),
        *((source, 2) for source in range(20, 60)),
    }
    edges |= {(rng.randrange(15, 90), rng.randrange(100)) for _ in range(150)}
    nodes = list(range(110))
    scores = dict(sorted_rows(pagerank(*make_graph(spark, nodes, edges))))
    assert scores == pytest.approx(naive.pagerank(nodes, edges), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)


def test_communities_recover_loosely_connected_cliques(spark):
    cliques = [
        edge for n in range(0, 36, 6) for edge in combinations(range(n, n + 6), 2)
    ]
    _, edges = make_graph(spark, [], cliques + [(n, n + 7) for n in range(0, 30, 6)])
    assert sorted_rows(communities(to_undirected(edges))) == [
        (n, n - n % 6, 6) for n in range(36)
    ]


def test_communities_converge_on_dense_graph(spark):
    cliques = [
        edge for n in range(0, 1200, 300) for edge in combinations(range(n, n + 300), 2)
    ]
    edges = spark.createDataFrame(pa.table(list(zip(*cliques)), ["source", "target"]))
    assert sorted_rows(communities(to_undirected(edges))) == [
        (n, n - n % 300, 300) for n in range(1200)
    ]


def test_neighbour_search_splits_dense_cluster_just_below_early_stop_threshold(
    spark, monkeypatch
):
    points = 1 + 0.24 * np.random.default_rng(0).normal(size=(2000, 28))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors = spark.createDataFrame(
        enumerate(points.tolist()), "id bigint, vector array<double>"
    )
    original_search = similarity._search
    comparison_counts = []

    def search_spy(bucketed_df, tile_rows, whole_buckets):
        sizes = (
            bucketed_df.groupBy("bucket")
            .agg(F.count_if("seeks") * F.count("*"))
            .collect()
        )
        comparison_counts.append(whole_buckets * sum(size for _, size in sizes))
        return original_search(bucketed_df, tile_rows, whole_buckets=whole_buckets)

    monkeypatch.setattr(similarity, "_search", search_spy)
    matches = sorted_rows(find_nearest_neighbours(vectors, 0.9, 0.02, tile_rows=64))
    assert_near_optimal(matches, range(len(points)), points @ points.T)
    assert sum(comparison_counts) < 2.5 * len(points) ** 2


def test_neighbour_search_handles_many_duplicate_vectors(spark, split_groups):
    rng = np.random.default_rng(0)
    base_points = rng.normal(size=(400, 28))
    noisy_copies = base_points[:200] + rng.normal(size=(200, 28)) * 0.4
    points = np.vstack(
        [base_points, noisy_copies, np.repeat(base_points[:1], 300, axis=0)]
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors = spark.createDataFrame(
        enumerate(points.tolist()), "id bigint, vector array<double>"
    )
    matches = sorted_rows(find_nearest_neighbours(vectors, 0.9, 0.02, tile_rows=16))
    assert_near_optimal(matches, range(len(points)), points @ points.T)


def test_mention_rank(spark, data_dir):
    nodes = [row[0] for row in read_rows(data_dir, ACCOUNTS)]
    edges = mention_edges(data_dir)
    result = sorted_rows(queries.mention_rank(spark, str(data_dir)))
    in_degree = Counter(target for _, target in edges)
    exact_scores = naive.pagerank(nodes, edges)
    assert result == [
        (n, in_degree[n], pytest.approx(exact_scores[n], rel=1e-3))
        for n in sorted(nodes)
    ]


def test_mention_communities_are_connected_with_high_modularity(spark, data_dir):
    edges = {(min(edge), max(edge)) for edge in mention_edges(data_dir)}
    result = sorted_rows(queries.mention_communities(spark, str(data_dir)))
    community = {node: group for node, _, group in result}
    assert {node: degree for node, degree, _ in result} == Counter(
        n for e in edges for n in e
    )
    internal_edges = [(a, b) for a, b in edges if community[a] == community[b]]
    assert {
        node: group for node, group, _ in naive.components(community, internal_edges)
    } == community
    assert naive.modularity(edges, community) >= (0.7 if len(edges) >= 100 else 0)


def test_co_moving_accounts(spark, data_dir):
    days = [date(2024, 3, 3) + timedelta(days=n) for n in range(29)]
    counts_by_account = naive.daily_count_vectors(
        run_spec("daily_closes", data_dir), days
    )
    deltas = {
        id: np.diff(row)
        for id, row in counts_by_account.items()
        if np.ptp(np.diff(row))
    }
    matches = sorted_rows(queries.co_moving_accounts(spark, str(data_dir)))
    assert_near_optimal(matches, deltas, np.corrcoef(list(deltas.values())))
