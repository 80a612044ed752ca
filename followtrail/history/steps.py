"""Individual steps of the leaderboard pipeline, for debugging an account's rank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from followtrail.functions.time import format_iso_timestamp
from followtrail.history import latest
from followtrail.history.lookup import build_profile_document
from followtrail.sources.datasets import load
from followtrail.sources.tables import ACCOUNTS, PROFILES


def scan_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the profile history as the jobs read it."""
    return load(spark, data_dir, PROFILES)


def latest_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot for each account id, including unregistered ones."""
    return latest.get_latest_snapshots(scan_profiles(spark, data_dir))


def join_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join active accounts to their latest snapshot, dropping accounts that have none."""
    accounts = load(spark, data_dir, ACCOUNTS)
    return latest.get_current_profiles(accounts, latest_per_account(spark, data_dir))


def sort_by_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current profiles in leaderboard order."""
    return join_latest(spark, data_dir).orderBy(latest.leaderboard_sort_keys())


def iso_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each snapshot's timestamp as the ISO string used in published listings."""
    return scan_profiles(spark, data_dir).select(
        "id", format_iso_timestamp("checked_at").alias("checked_at")
    )


def export_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each current profile as a JSON record."""
    return join_latest(spark, data_dir).select(
        "account_id", build_profile_document().alias("document")
    )
