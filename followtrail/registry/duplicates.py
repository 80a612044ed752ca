"""Find and merge accounts with duplicate usernames in an imported registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followtrail.operators.skew import with_size_stats, salted_join
from followtrail.registry.accounts import is_active


def duplicate_usernames(accounts: DataFrame) -> DataFrame:
    """Return the usernames shared by two or more accounts."""
    username_stats = accounts.groupBy("username").agg(
        F.count("*").alias("n"),
        F.count_if(is_active()).alias("n_active"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    )
    return username_stats.filter(F.col("n") > 1)


def plan_account_merges(accounts: DataFrame) -> DataFrame:
    """Map each duplicate `account_id` to its `survivor_id`, the lowest id for that username."""
    survivors = with_size_stats(
        duplicate_usernames(accounts).select("username", "first_id")
    )
    return (
        salted_join(accounts, survivors, ["username"], spread_by="id")
        .filter(F.col("id") != F.col("first_id"))
        .select(F.col("id").alias("account_id"), F.col("first_id").alias("survivor_id"))
    )


def reassign_snapshots(profiles: DataFrame, merges: DataFrame) -> DataFrame:
    """Reassign the snapshots of each duplicate account to its surviving account."""
    joined = salted_join(profiles, merges, ["account_id"], "left", spread_by="id")
    reassigned = joined.withColumn(
        "account_id", F.coalesce("survivor_id", "account_id")
    )
    return reassigned.select(profiles.columns)
