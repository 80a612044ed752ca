"""Extract hashtags and mentions from biographies and discover untracked accounts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followtrail.functions.ids import derive_id
from followtrail.functions.json import json_object
from followtrail.functions.text import ascii_lower, extract_hashtags, extract_mentions
from followtrail.functions.time import timestamp_literal, truncate_to_week
from followtrail.history.latest import get_latest_snapshots
from followtrail.operators.keyed import last_per_group
from followtrail.operators.ordered import with_global_row_number
from followtrail.operators.skew import salted_join
from followtrail.registry.accounts import active_accounts
from followtrail.sources.scratch import materialize

ENTRIES_PER_BATCH = 1_000

_SNAPSHOT_COLUMNS = ["account_id", "checked_at", "id", "follower_count", "biography"]


def _non_negative_follower_count() -> Column:
    return F.greatest("follower_count", F.lit(0))


def get_current_biographies(accounts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each active account's username with its latest biography and follower count."""
    latest_snapshots = get_latest_snapshots(profiles.select(_SNAPSHOT_COLUMNS))
    return (
        active_accounts(accounts)
        .join(latest_snapshots, "account_id")
        .drop("checked_at", "id")
    )


def aggregate_weekly_hashtags(profiles: DataFrame) -> DataFrame:
    """Count accounts and sum followers by week and hashtag.

    Uses each account's last snapshot of the week.
    """
    valid_snapshots = profiles.dropna(subset=["account_id", "checked_at"])
    weekly_snapshots = valid_snapshots.select(
        *_SNAPSHOT_COLUMNS, truncate_to_week("checked_at").alias("week_start")
    )
    return (
        last_per_group(
            weekly_snapshots, ["account_id", "week_start"], ["checked_at", "id"]
        )
        .withColumn("hashtag", F.explode(extract_hashtags("biography")))
        .groupBy("week_start", "hashtag")
        .agg(
            F.count("*").alias("accounts"),
            F.sum(_non_negative_follower_count()).alias("followers"),
        )
    )


def get_biography_mentions(accounts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return one row per active account and `handle` mentioned in its current biography.

    `follower_count` belongs to the mentioning account. `mentioned_id` is the lowest account ID
    whose username matches the handle, ignoring ASCII case, or null if there is no match.
    """
    handle = F.explode(extract_mentions("biography")).alias("handle")
    mentions = materialize(
        get_current_biographies(accounts, profiles).select(
            "account_id", "follower_count", handle
        )
    )
    handle_lookup = accounts.groupBy(ascii_lower("username").alias("handle")).agg(
        F.min("id").alias("mentioned_id")
    )
    resolved_mentions = salted_join(
        mentions, handle_lookup, ["handle"], "left", spread_by="account_id"
    )
    return resolved_mentions.select(
        "account_id", "handle", "mentioned_id", "follower_count"
    )


def discover_accounts(
    accounts: DataFrame, profiles: DataFrame, delete_requests: DataFrame
) -> DataFrame:
    """Return mentioned handles that are not registered and have no delete request."""
    excluded_handles = delete_requests.select(
        ascii_lower("username").alias("handle")
    ).distinct()
    return (
        get_biography_mentions(accounts, profiles)
        .filter(F.col("mentioned_id").isNull())
        .groupBy("handle")
        .agg(
            F.count("*").alias("mentioned_by"),
            F.sum(_non_negative_follower_count()).alias("audience"),
            F.min_by(
                "account_id", F.struct(-_non_negative_follower_count(), "account_id")
            ).alias("top_account_id"),
        )
        .join(excluded_handles, "handle", "left_anti")
    )


def build_account_batches(handles: DataFrame, received_at: datetime) -> DataFrame:
    """Build account registration batches for the given handles.

    The batch ID is a hash of the JSON body, so resubmitting a batch is idempotent.
    """
    batch_index = F.floor((F.col("position") - 1) / ENTRIES_PER_BATCH)
    entries = F.sort_array(F.collect_list(F.struct(F.col("handle").alias("username"))))
    return (
        with_global_row_number(handles.select("handle"), ["handle"], "position")
        .groupBy(batch_index)
        .agg(json_object(entries.alias("accounts")).alias("body"))
        .select(
            derive_id("body").alias("batch_id"),
            timestamp_literal(received_at).alias("received_at"),
            "body",
        )
    )
