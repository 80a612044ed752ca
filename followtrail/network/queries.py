"""Account relationship queries over a data directory."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from followtrail import defaults
from followtrail.network import mentions, ownership
from followtrail.sources.datasets import load, load_period
from followtrail.sources.tables import ACCOUNTS, PROFILES


def mention_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account's influence using PageRank over biography mentions."""
    return mentions.mention_rank(
        load(spark, data_dir, ACCOUNTS), load(spark, data_dir, PROFILES)
    )


def mention_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of accounts that mostly mention one another."""
    accounts = load(spark, data_dir, ACCOUNTS)
    return mentions.mention_communities(accounts, load(spark, data_dir, PROFILES))


def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that have ever shared a picture or a link."""
    return ownership.find_linked_groups(
        load(spark, data_dir, ACCOUNTS), load(spark, data_dir, PROFILES)
    )


def co_moving_accounts(
    spark: SparkSession, data_dir: str, *, start: date = defaults.FOUR_WEEKS_AFTER
) -> DataFrame:
    """Match each account to another with correlated daily follower changes, if any."""
    profiles = load_period(spark, data_dir, PROFILES, last=start + timedelta(weeks=4))
    return ownership.co_moving_accounts(profiles, start)
