"""Build and analyse the graph of biography mentions between accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followtrail.content.biographies import get_biography_mentions
from followtrail.operators.graph import communities, pagerank, to_undirected
from followtrail.sources.scratch import materialize


def mention_edges(accounts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build an edge from each active account to every other registered account it mentions."""
    non_self_mentions = get_biography_mentions(accounts, profiles).filter(
        F.col("account_id") != F.col("mentioned_id")
    )
    return materialize(
        non_self_mentions.select("account_id", "mentioned_id").toDF("source", "target")
    )


def mention_rank(accounts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute each account's PageRank and in-degree in the mention graph."""
    edges = mention_edges(accounts, profiles)
    in_degrees = edges.groupBy(F.col("target").alias("node")).agg(
        F.count("*").alias("mentioned_by")
    )
    return (
        pagerank(accounts.select(F.col("id").alias("node")), edges)
        .join(in_degrees, "node", "left")
        .fillna(0, ["mentioned_by"])
        .select(F.col("node").alias("account_id"), "mentioned_by", "score")
    )


def mention_communities(accounts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Detect communities in the mention graph, counting a mutual mention as one edge."""
    edges = to_undirected(mention_edges(accounts, profiles)).withColumn(
        "weight", F.lit(1)
    )
    degrees = edges.groupBy(F.col("source").alias("node")).agg(
        F.count("*").alias("degree")
    )
    return degrees.join(communities(edges), "node").select(
        F.col("node").alias("account_id"),
        "degree",
        F.col("group").alias("community_id"),
    )
