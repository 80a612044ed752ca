"""Snapshot counts per account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _count_snapshots_by_account(profiles: DataFrame) -> DataFrame:
    account_snapshots = profiles.filter(F.col("account_id").isNotNull())
    return account_snapshots.groupBy(F.col("account_id").alias("id")).agg(
        F.count("*").alias("snapshots")
    )


def with_snapshot_count(accounts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add a `snapshots` column with each account's snapshot count."""
    return accounts.join(_count_snapshots_by_account(profiles), "id", "left").fillna(
        0, ["snapshots"]
    )


def build_account_inventory(accounts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return every account ID in either table with its registry entry and snapshot count."""
    joined = accounts.join(_count_snapshots_by_account(profiles), "id", "full").fillna(
        0, ["snapshots"]
    )
    return joined.select(
        F.col("id").alias("account_id"), "username", "status", "snapshots"
    )
