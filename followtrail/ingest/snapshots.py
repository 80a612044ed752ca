"""Join responses to tracked accounts and build snapshots from the successful ones."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followtrail.functions.time import timestamp_literal
from followtrail.ingest.extract import (
    NO_RESPONSE,
    is_ok,
    get_response_outcomes,
    with_profile,
)
from followtrail.operators.keyed import (
    near_keys,
    split_by_bloom_filter,
    filter_to_id_range,
)
from followtrail.operators.skew import can_broadcast, with_size_stats, salted_join
from followtrail.registry.accounts import active_accounts
from followtrail.sources.scratch import materialize
from followtrail.sources.tables import PROFILE_FIELDS, PROFILES

_SMALL_INPUT_TASKS = 4


def extract_distinct_fetches(responses: DataFrame) -> DataFrame:
    """Extract profiles and deduplicate. Only failed responses keep their body, for quarantine."""
    return (
        with_profile(responses)
        .withColumn("body", F.when(~is_ok(), F.col("body")))
        .distinct()
    )


def extract_tracked_fetches(accounts: DataFrame, responses: DataFrame) -> DataFrame:
    """Extract distinct fetches for active usernames, each with its lowest active `account_id`.

    Untracked usernames are filtered out before parsing, unless that would shuffle response bodies.
    Small inputs would run as a single task, so their one shuffle is done up front for parallelism.
    """
    active = active_accounts(accounts)
    account_lookup = active.groupBy("username").agg(
        F.min("account_id").alias("account_id")
    )
    if can_broadcast(responses):
        responses = responses.repartition(_SMALL_INPUT_TASKS, "response_id")
    if can_broadcast(account_lookup):
        return extract_distinct_fetches(
            responses.join(F.broadcast(account_lookup), "username")
        )
    fetches = extract_distinct_fetches(responses)
    return salted_join(
        fetches,
        account_lookup,
        ["username"],
        spread_by="response_id",
        sized_like=responses,
    )


def get_account_outcomes(accounts: DataFrame, responses: DataFrame) -> DataFrame:
    """Join active accounts to their response outcomes. Unmatched accounts get `NO_RESPONSE`."""
    active = active_accounts(accounts)
    outcomes = get_response_outcomes(responses).drop("fetched_at")
    matched = salted_join(
        outcomes, active, ["username"], spread_by="response_id", sized_like=responses
    )
    response_usernames = responses.select("username").distinct()
    unmatched = salted_join(
        active, response_usernames, ["username"], "left_anti", spread_by="account_id"
    )
    unmatched = unmatched.withColumn("outcome", F.lit(NO_RESPONSE))
    return matched.unionByName(unmatched, allowMissingColumns=True)


def build_snapshots(fetches: DataFrame, run_time: datetime) -> DataFrame:
    """Build history rows from the successful fetches.

    Each snapshot takes its id and timestamp from its response, so a replay produces the same rows.
    A missing timestamp falls back to `run_time`.
    """
    return fetches.filter(is_ok()).select(
        F.col("response_id").alias("id"),
        "account_id",
        *PROFILE_FIELDS,
        F.coalesce("fetched_at", timestamp_literal(run_time)).alias("checked_at"),
    )


def compare_with_history(snapshots: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add each snapshot's upsert `action`: inserted, unchanged or corrected.

    An id-only join runs first, so the full-row shuffle is mostly limited to matching rows.
    `snapshots` is scanned several times, and again each time the result is evaluated.
    """
    row_struct = F.struct(*PROFILES.columns)
    in_range = filter_to_id_range(profiles, snapshots, "id")
    ids = snapshots.select("id")
    existing_ids = materialize(
        near_keys(in_range.select("id"), ids).join(ids, "id", "left_semi")
    )
    existing_rows = near_keys(in_range, existing_ids).select(
        "id", row_struct.alias("stored")
    )
    possible_matches, new_rows = split_by_bloom_filter(
        snapshots.select(PROFILES.columns), existing_ids
    )
    action = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(F.col("stored") == row_struct, "unchanged")
        .otherwise("corrected")
    )
    compared = possible_matches.join(with_size_stats(existing_rows), "id", "left")
    compared = materialize(compared.select(*PROFILES.columns, action.alias("action")))
    return compared.unionByName(new_rows.withColumn("action", F.lit("inserted")))


def ingest_summary(accounts: DataFrame, responses: DataFrame) -> DataFrame:
    """Count active accounts' responses by outcome, plus the active accounts with no response."""
    account_counts = (
        active_accounts(accounts)
        .groupBy("username")
        .agg(F.count("*").alias("accounts"))
    )
    outcome_counts = (
        get_response_outcomes(responses).groupBy("username", "outcome").count()
    )
    return (
        account_counts.join(outcome_counts, "username", "left")
        .groupBy(F.coalesce("outcome", F.lit(NO_RESPONSE)).alias("outcome"))
        .agg(F.sum(F.coalesce("count", "accounts")).alias("n"))
    )
