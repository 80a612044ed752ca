"""Graph algorithms over edge lists of `source` and `target` ids.

Each round is materialized to shared storage, which truncates lineage and limits recomputation after
an executor loss to one round. High-degree nodes are pre-aggregated or salted in joins with edges.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followtrail.operators.skew import (
    find_hot_groups,
    join_with_hot_groups,
    salted_join,
)
from followtrail.sources.scratch import materialize, materialized_alone

# A multiple of the lengths of short cycles (2, 3, 4 and 6), which extrapolation solves exactly.
_PAGERANK_ITERATIONS = 12


class _Graph:
    """A weighted undirected graph. `links` holds both directions of each edge and its `weight`."""

    def __init__(self, links: DataFrame) -> None:
        self.links = materialize(links)
        self._hubs = find_hot_groups(self.links, ["source"])

    def join(
        self, edge_rows: DataFrame, nodes: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Join edge rows to a node table on `source`, handling skew from high-degree nodes."""
        return join_with_hot_groups(
            self._hubs, edge_rows, nodes, ["source"], how, spread_by="target"
        )

    def with_both_ends(self, node_values: DataFrame) -> DataFrame:
        """Return the edges with `of_source` and `of_target` looked up in a (node, value) table."""
        reversed_edges = _reverse_edges(
            self.join(self.links, node_values.toDF("source", "of_target"))
        )
        return self.join(reversed_edges, node_values.toDF("source", "of_source"))

    def contracted(self, assignments: DataFrame) -> DataFrame:
        """Return the edges after contracting each assigned `node` into its `group`."""
        return (
            self.with_both_ends(assignments.select("node", "group"))
            .groupBy(
                F.coalesce("of_source", "source").alias("source"),
                F.coalesce("of_target", "target").alias("target"),
            )
            .agg(F.sum("weight").alias("weight"))
        )


def _reverse_edges(links: DataFrame) -> DataFrame:
    renames = {"source": "target", "target": "source"}
    return links.toDF(*(renames.get(name, name) for name in links.columns))


def _is_self_loop() -> Column:
    return F.col("source") == F.col("target")


def to_undirected(edges: DataFrame) -> DataFrame:
    """Return both directions of each edge, without self-loops; `weight` counts its input rows."""
    endpoints = F.stack(F.lit(2), "source", "target", "target", "source").alias(
        "source", "target"
    )
    symmetric_edges = edges.filter(~_is_self_loop()).select(endpoints)
    return symmetric_edges.groupBy("source", "target").agg(F.count("*").alias("weight"))


def _resolve_final_groups(nodes: DataFrame, rounds: Sequence[DataFrame]) -> DataFrame:
    """Compose the assignments from all rounds, then label each group with its lowest node id.

    Rounds are joined in reverse order, starting with the last because it is the smallest.
    """
    groups, *earlier_rounds = reversed(
        [nodes.select("node", F.col("node").alias("group")), *rounds]
    )
    for assignments in earlier_rounds:
        final_groups = groups.select(
            F.col("node").alias("group"), F.col("group").alias("final")
        )
        resolved = salted_join(
            assignments, final_groups, ["group"], "left", spread_by="node"
        )
        groups = resolved.select("node", F.coalesce("final", "group").alias("group"))
    groups = materialize(groups)
    labels = groups.groupBy("group").agg(
        F.min("node").alias("name"), F.count("*").alias("size")
    )
    labelled = salted_join(groups, labels, ["group"], spread_by="node")
    return labelled.select("node", F.col("name").alias("group"), "size")


@materialized_alone
def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each `node` with its component's lowest node id as `group`, and the component `size`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is relabelled to the
    lowest-hash node among itself and its neighbours, which shrinks even a long path by a constant
    factor per round.
    """
    graph, rounds = _Graph(to_undirected(edges)), []
    while not graph.links.isEmpty():
        source_key, target_key = (
            F.struct(
                F.xxhash64(endpoint, F.lit(len(rounds))).alias("lot"),
                F.col(endpoint).alias("node"),
            )
            for endpoint in ("source", "target")
        )
        representative = F.min(F.least(source_key, target_key))["node"].alias("group")
        rounds.append(
            materialize(
                graph.links.groupBy(F.col("source").alias("node")).agg(representative)
            )
        )
        graph = _Graph(graph.contracted(rounds[-1]).filter(~_is_self_loop()))
    return _resolve_final_groups(nodes, rounds)


def _community_moves(graph: _Graph, total_weight: float) -> DataFrame:
    """Assign each community its `group` for the next round.

    Each community selects its most densely connected neighbour and merges into it only if that
    neighbour is larger and proposes no merge of its own, so communities only merge along an edge.
    """
    volumes = graph.links.groupBy("source").agg(F.sum("weight") / total_weight)
    observed = F.col("weight") / total_weight
    expected = F.col("of_source") * F.col("of_target")
    tiebreaker = F.xxhash64(F.least("source", "target"), F.greatest("source", "target"))
    source_key, target_key = (
        F.struct(
            F.col(f"of_{endpoint}").alias("volume"), F.xxhash64(endpoint).alias("lot")
        )
        for endpoint in ("source", "target")
    )
    candidate = F.struct(
        (observed / expected).alias("density"),
        tiebreaker.alias("lot"),
        F.when(source_key < target_key, F.col("target")).alias("host"),
    )
    proposals = (
        graph.with_both_ends(volumes)
        .groupBy(F.col("source").alias("target"))
        .agg(
            F.max(F.when(~_is_self_loop() & (observed > expected), candidate)).alias(
                "best"
            )
        )
        .select("target", F.coalesce("best.host", "target").alias("source"))
    )
    proposing_nodes = proposals.filter(~_is_self_loop()).select(
        F.col("target").alias("source"), F.lit(True)
    )
    can_merge = ~_is_self_loop() & F.col("restless").isNull()
    return graph.join(proposals, proposing_nodes.toDF("source", "restless")).select(
        F.col("target").alias("node"),
        F.when(can_merge, F.col("source")).otherwise(F.col("target")).alias("group"),
    )


@materialized_alone
def communities(links: DataFrame) -> DataFrame:
    """Return each linked `node` with its community's lowest node id (`group`) and `size`.

    `links` is the output of `to_undirected`. Adjacent communities are merged greedily, many per
    round, until no merge would increase modularity. Every community is connected, and the result
    is deterministic.
    """
    graph, rounds = _Graph(links), []
    nodes = graph.links.select(F.col("source").alias("node")).distinct()
    total_weight = graph.links.agg(F.sum("weight")).first()[0]
    while total_weight:
        assignments = materialize(_community_moves(graph, total_weight))
        rounds.append(assignments)
        if assignments.filter("node != group").isEmpty():
            break
        graph = _Graph(graph.contracted(assignments))
    return _resolve_final_groups(nodes, rounds)


@materialized_alone
def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute the PageRank `score` of each `node` to within the relative `tolerance`.

    Dangling nodes distribute their rank uniformly, which only scales the result. Each node
    therefore starts at 1, only contributions along edges are iterated, and scores are normalised
    at the end. The convergence test relies on this bound: if another iteration changes no node by
    more than e, every node's relative error is at most e. `edges` is read three times.
    """
    hot_nodes = find_hot_groups(edges, ["source"])
    source_weights = edges.groupBy("source").agg(
        (damping / F.count("*")).alias("share")
    )
    transitions = materialize(
        join_with_hot_groups(
            hot_nodes, edges, source_weights, ["source"], spread_by="target"
        )
    )
    rank = 1 + F.coalesce("received", F.lit(0.0))

    def propagate(contribs: DataFrame) -> DataFrame:
        sources = contribs.toDF("source", "received").hint("merge")
        joined = join_with_hot_groups(
            hot_nodes, transitions, sources, ["source"], "left", spread_by="target"
        )
        contrib_sum = F.sum(F.col("share") * rank).alias("received")
        return joined.groupBy(F.col("target").alias("node")).agg(contrib_sum)

    def join_previous(current: DataFrame, previous: DataFrame) -> DataFrame:
        return current.join(previous.toDF("node", "before"), "node")

    delta = F.col("received") - F.col("before")
    contribs = transitions.groupBy(F.col("target").alias("node")).agg(
        F.sum("share").alias("received")
    )
    for round_number in count():
        updated = contribs
        for _ in range(_PAGERANK_ITERATIONS):
            updated = propagate(updated)
        if round_number % 2:
            # Rank in closed cycles decays at exactly the damping rate, so extrapolate the remaining
            # geometric series (Haveliwala et al., 2003). The next round corrects any overshoot.
            decay = damping**_PAGERANK_ITERATIONS
            extrapolated = F.col("received") + delta * decay / (1 - decay)
            updated = join_previous(updated, contribs).select(
                "node", extrapolated.alias("received")
            )
        contribs = materialize(updated)
        residual = (
            join_previous(propagate(contribs), contribs)
            .agg(F.max(F.abs(delta)))
            .first()[0]
        )
        if residual is None or residual <= tolerance / (2 + tolerance):
            break
    scored = nodes.join(contribs, "node", "left")
    return scored.select(
        "node", (rank / scored.agg(F.sum(rank)).scalar()).alias("score")
    )
