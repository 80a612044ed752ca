"""Detect active accounts whose profile no longer exists, to avoid the cost of fetching them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followtrail.ingest.extract import NO_USER, is_http_ok, get_response_outcomes
from followtrail.operators.ordered import with_window_columns, running_count
from followtrail.operators.skew import salted_join
from followtrail.registry.accounts import active_accounts

PAUSED = "paused"
MIN_CONSECUTIVE_MISSES = 3


def find_missing_accounts(
    accounts: DataFrame, responses: DataFrame, min_misses: int = MIN_CONSECUTIVE_MISSES
) -> DataFrame:
    """Return the active accounts whose latest `min_misses` or more responses all found no user.

    HTTP errors say nothing about the profile, so they neither extend nor reset a streak of misses.
    """
    ok_responses = responses.filter(is_http_ok() & F.col("fetched_at").isNotNull())
    outcomes = with_window_columns(
        get_response_outcomes(ok_responses),
        ["username"],
        [F.desc("fetched_at"), F.desc("response_id")],
        sized_like=ok_responses,
        other_answers_since=running_count(F.col("outcome") != NO_USER),
    )
    missing_usernames = (
        outcomes.filter(F.col("other_answers_since") == 0)
        .groupBy("username")
        .agg(
            F.count("*").alias("missing_count"),
            F.min("fetched_at").alias("missing_since"),
        )
        .filter(F.col("missing_count") >= min_misses)
    )
    missing_accounts = salted_join(
        active_accounts(accounts),
        missing_usernames,
        ["username"],
        spread_by="account_id",
    )
    return missing_accounts.select(
        "account_id",
        "username",
        "missing_count",
        "missing_since",
        F.lit(PAUSED).alias("new_status"),
    )


def with_new_status(accounts: DataFrame, missing_accounts: DataFrame) -> DataFrame:
    """Return the registry with the missing accounts paused."""
    status_updates = missing_accounts.select(
        F.col("account_id").alias("id"), "new_status"
    )
    joined = accounts.join(status_updates, "id", "left")
    return joined.withColumn("status", F.coalesce("new_status", "status")).select(
        accounts.columns
    )
