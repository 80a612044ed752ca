"""Detect username changes by matching on the platform's user id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followtrail.operators.skew import salted_join
from followtrail.sources.scratch import materialize


def find_username_changes(lookups: DataFrame) -> DataFrame:
    """Map each missing `username` to the `new_username` of its last known `platform_id`.

    A username is missing if its latest successful lookup returned no user. If several usernames
    still resolve to the same user, the most recently looked up one is used.
    """
    lookup = F.struct("looked_up_at", "lookup_id", "platform_id")
    last_resolved_lookup = F.max(F.when(F.col("platform_id").isNotNull(), lookup))
    latest_lookups = materialize(
        lookups.filter(
            (F.col("http_status") == 200) & F.col("looked_up_at").isNotNull()
        )
        .groupBy("username")
        .agg(
            F.max(lookup).alias("last"),
            last_resolved_lookup["platform_id"].alias("platform_id"),
        )
        .dropna(subset="platform_id")
    )
    is_resolved = F.col("last.platform_id").isNotNull()
    by_platform_id = latest_lookups.filter(is_resolved).groupBy("platform_id")
    current_usernames = by_platform_id.agg(
        F.max_by("username", "last").alias("new_username")
    )
    missing_usernames = latest_lookups.filter(~is_resolved).drop("last")
    return salted_join(
        missing_usernames, current_usernames, ["platform_id"], spread_by="username"
    )


def renamed_accounts(accounts: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return the accounts whose username changed, with the surviving account's id as `kept_id`.

    The survivor is the lowest id that already has the new username, or else the lowest id among
    the accounts being renamed to it.
    """
    renamed = materialize(
        salted_join(
            accounts, find_username_changes(lookups), ["username"], spread_by="id"
        )
    )
    min_old_ids = renamed.groupBy("new_username").agg(F.min("id").alias("old_id"))
    min_new_ids = (
        accounts.groupBy("username").agg(F.min("id")).toDF("new_username", "new_id")
    )
    survivor_candidates = min_old_ids.join(min_new_ids, "new_username", "left")
    return salted_join(
        renamed, survivor_candidates, ["new_username"], spread_by="id"
    ).select(
        F.col("id").alias("account_id"),
        F.col("username").alias("old_username"),
        "new_username",
        "platform_id",
        F.coalesce("new_id", "old_id").alias("kept_id"),
    )


def with_new_names(accounts: DataFrame, new_usernames: DataFrame) -> DataFrame:
    """Set `username` to `new_username` for each account whose `id` is in `new_usernames`."""
    username = F.coalesce("new_username", "username")
    return (
        accounts.join(new_usernames, "id", "left")
        .withColumn("username", username)
        .drop("new_username")
    )
