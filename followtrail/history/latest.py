"""Select each account's latest snapshot and build the leaderboard.

The latest snapshot is selected as a whole row, including nulls. A null timestamp sorts as the
most recent, and ties are broken by the highest ID.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followtrail.functions.time import timestamp_literal, format_iso_timestamp
from followtrail.operators.keyed import last_per_group
from followtrail.operators.ordered import with_global_row_number
from followtrail.registry.accounts import active_accounts
from followtrail.sources.tables import PROFILE_FIELDS


def _recency_sort_keys() -> list[Column | str]:
    return [F.col("checked_at").isNull().alias("undated"), "checked_at", "id"]


def get_latest_snapshots(profiles: DataFrame) -> DataFrame:
    """Return the latest snapshot for each account ID, including unregistered accounts."""
    account_snapshots = profiles.filter(F.col("account_id").isNotNull())
    return last_per_group(account_snapshots, ["account_id"], _recency_sort_keys())


def get_snapshot_upserts(latest_snapshots: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return incoming snapshots that are an account's first or newer than its stored one.

    Expects at most one incoming row per account. Adds `action`: "inserted" or "replaced".
    """
    recency = F.struct(*_recency_sort_keys())
    existing = latest_snapshots.select("account_id", recency.alias("held"))
    is_insert = F.col("held").isNull()
    action = F.when(is_insert, "inserted").otherwise("replaced")
    return (
        incoming.join(existing, "account_id", "left")
        .filter(is_insert | (recency > F.col("held")))
        .select(*incoming.columns, action.alias("action"))
    )


def get_current_profiles(accounts: DataFrame, latest_snapshots: DataFrame) -> DataFrame:
    """Join active accounts to their latest snapshot, dropping accounts without one."""
    joined = active_accounts(accounts).join(latest_snapshots, "account_id")
    return joined.select("account_id", "username", *PROFILE_FIELDS, "checked_at")


def leaderboard_sort_keys() -> list[Column]:
    """Return the leaderboard sort keys. Null follower counts sort first."""
    return [
        F.desc_nulls_first("follower_count"),
        F.asc("username"),
        F.asc("account_id"),
    ]


def _rank_profiles(accounts: DataFrame, latest_snapshots: DataFrame) -> DataFrame:
    return with_global_row_number(
        get_current_profiles(accounts, latest_snapshots),
        leaderboard_sort_keys(),
        "list_position",
    )


def leaderboard(accounts: DataFrame, latest_snapshots: DataFrame) -> DataFrame:
    """Return current profiles with their `list_position` and `checked_at` as an ISO 8601 string."""
    return _rank_profiles(accounts, latest_snapshots).withColumn(
        "checked_at", format_iso_timestamp("checked_at")
    )


def build_leaderboard_as_of(
    accounts: DataFrame, profiles: DataFrame, as_of: datetime
) -> DataFrame:
    """Rank currently active accounts using snapshots taken at or before `as_of`."""
    snapshots_as_of = profiles.filter(F.col("checked_at") <= timestamp_literal(as_of))
    return _rank_profiles(accounts, get_latest_snapshots(snapshots_as_of))
