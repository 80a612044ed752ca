"""Look up snapshot history by username or serialize the full history as JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followtrail.functions.json import json_object
from followtrail.functions.time import format_iso_timestamp
from followtrail.operators.keyed import filter_to_id_range
from followtrail.operators.ordered import with_window_columns, row_number
from followtrail.operators.skew import with_size_stats, salted_join
from followtrail.registry.accounts import lookup_account
from followtrail.sources.tables import PROFILE_FIELDS


def get_account_history(
    accounts: DataFrame, profiles: DataFrame, username: str
) -> DataFrame:
    """Return all snapshots of accounts matching `username`, numbered newest first in `recency`.

    An account without snapshots yields one row with null snapshot columns.
    """
    matched_accounts = lookup_account(accounts, username)
    account_lookup = with_size_stats(
        matched_accounts.select(F.col("id").alias("account_id"), "status")
    )
    candidate_snapshots = filter_to_id_range(
        profiles, account_lookup, "account_id"
    ).withColumnRenamed("id", "snapshot_id")
    ranked_snapshots = with_window_columns(
        salted_join(
            candidate_snapshots, account_lookup, ["account_id"], spread_by="snapshot_id"
        ),
        ["account_id"],
        [F.desc_nulls_first("checked_at"), F.desc("snapshot_id")],
        sized_like=candidate_snapshots,
        recency=row_number(),
    )
    accounts_without_snapshots = account_lookup.join(
        candidate_snapshots.select("account_id").distinct(), "account_id", "left_anti"
    )
    return ranked_snapshots.unionByName(
        accounts_without_snapshots.withColumn("recency", F.lit(1)),
        allowMissingColumns=True,
    ).select(
        "account_id", "recency", "status", "snapshot_id", *PROFILE_FIELDS, "checked_at"
    )


def build_profile_document() -> Column:
    """Serialize a snapshot and its username as a JSON document for export."""
    return json_object(
        "username",
        *PROFILE_FIELDS,
        format_iso_timestamp("checked_at").alias("checked_at"),
    )


def build_history_documents(accounts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each snapshot's `id` and JSON `document`, including the username if known."""
    usernames = accounts.select(F.col("id").alias("account_id"), "username")
    enriched_snapshots = salted_join(
        profiles, usernames, ["account_id"], "left", spread_by="id"
    )
    return enriched_snapshots.select("id", build_profile_document().alias("document"))
