"""Queries on the names, biographies and pictures in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from followtrail import defaults
from followtrail.content import biographies, changes, jobs
from followtrail.sources.datasets import load, create_scratch_store
from followtrail.sources.scratch import scratch_location
from followtrail.sources.tables import ACCOUNTS, DELETE_REQUESTS, PROFILES


def profile_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse consecutive unchanged snapshots into profile versions with validity periods."""
    return jobs.rebuild_versions(create_scratch_store(spark, data_dir, PROFILES))


def profile_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every change to an account's name, biography or picture."""
    return changes.profile_changes(load(spark, data_dir, PROFILES))


def profile_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the follower gain in the week before and the week after each profile change."""
    return changes.compute_change_impact(load(spark, data_dir, PROFILES))


def biography_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts and their followers per biography hashtag and week."""
    return biographies.aggregate_weekly_hashtags(load(spark, data_dir, PROFILES))


def biography_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the mentions in the current biographies of active accounts."""
    mentions = biographies.get_biography_mentions(
        load(spark, data_dir, ACCOUNTS), load(spark, data_dir, PROFILES)
    )
    return mentions.drop("follower_count")


def discover_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate accounts to track: unregistered handles mentioned by tracked accounts."""
    return jobs.propose_accounts(
        create_scratch_store(spark, data_dir, ACCOUNTS, PROFILES),
        load(spark, data_dir, DELETE_REQUESTS),
        scratch_location(spark, "batches"),
        defaults.RUN_TIME,
    )
