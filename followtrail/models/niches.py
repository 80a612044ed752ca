"""Assign accounts to niches learned from their biographies.

A word is a topic if any account uses it as a hashtag, which filters out filler words in any
language without a stop word list. Niches are communities of frequently adjacent topics, and each
account is assigned a niche by a weighted vote of its topics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from followtrail.content.biographies import get_current_biographies
from followtrail.functions.text import extract_hashtags, extract_words
from followtrail.operators.graph import communities, to_undirected
from followtrail.operators.keyed import last_per_group
from followtrail.operators.ordered import group_sum, with_window_columns, row_number
from followtrail.operators.skew import salted_join
from followtrail.sources.scratch import materialize

NO_NICHE = "none"
MIN_USERS = 2
TOPICS_IN_NAME = 3


def _extract_account_topics(biographies: DataFrame) -> DataFrame:
    """Return each account's topics with their `position` in its biography."""
    topics = biographies.select(
        F.explode(extract_hashtags("biography")).alias("topic")
    ).distinct()
    words = biographies.select(
        "account_id",
        F.posexplode(extract_words("biography")).alias("position", "topic"),
    )
    return salted_join(words, topics, ["topic"], spread_by="account_id")


def _learn_niches(account_topics: DataFrame) -> DataFrame:
    """Return each shared topic's `users` count and its `niche`, named after the niche's top topics.

    Only adjacent topics in a biography share an edge, so the graph grows linearly with the text.
    """
    node = F.xxhash64("topic")
    position_window = Window.partitionBy("account_id").orderBy("position")
    edges = account_topics.select(
        node.alias("source"), F.lag(node).over(position_window).alias("target")
    )
    topics = materialize(
        account_topics.groupBy("topic", node.alias("node"))
        .agg(F.count("*").alias("users"))
        .filter(F.col("users") >= MIN_USERS)
        .join(communities(to_undirected(edges)), "node", "left")
        .select("topic", "users", F.coalesce("group", "node").alias("group"))
    )
    frequency_window = Window.partitionBy("group").orderBy(F.desc("users"), "topic")
    top_topics = F.sort_array(F.collect_list(F.struct("place", "topic")))["topic"]
    niche_names = (
        topics.withColumn("place", F.row_number().over(frequency_window))
        .filter(F.col("place") <= TOPICS_IN_NAME)
        .groupBy("group")
        .agg(F.array_join(top_topics, ", ").alias("niche"))
    )
    return salted_join(topics, niche_names, ["group"], spread_by="topic").drop("group")


def assign_niches(accounts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each leaderboard account's niche, fit score and follower rank within the niche.

    Topic votes are weighted by inverse document frequency. Accounts without topics get `NO_NICHE`.
    """
    biographies = materialize(get_current_biographies(accounts, profiles))
    account_topics = materialize(_extract_account_topics(biographies))
    # Decimal sums do not depend on row order, which keeps tie-breaking deterministic.
    idf_weight = F.log1p(biographies.count() / F.col("users")).cast("decimal(12,6)")
    votes = (
        salted_join(
            account_topics,
            _learn_niches(account_topics),
            ["topic"],
            spread_by="account_id",
        )
        .groupBy("account_id", "niche")
        .agg(F.sum(idf_weight).alias("votes"))
        .withColumn(
            "fit",
            F.col("votes") / F.sum("votes").over(Window.partitionBy("account_id")),
        )
    )
    best_niches = last_per_group(votes, ["account_id"], ["votes", "niche"])
    assignments = biographies.join(best_niches, "account_id", "left").select(
        "account_id",
        "username",
        F.coalesce("niche", F.lit(NO_NICHE)).alias("niche"),
        F.col("fit").cast("double"),
        "follower_count",
    )
    return with_window_columns(
        materialize(assignments),
        ["niche"],
        [F.desc_nulls_last("follower_count"), "account_id"],
        place=row_number(),
        niche_size=group_sum(F.lit(1)),
    )
