"""Build the worklist of vendor requests for the fetcher."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followtrail.functions.json import json_object
from followtrail.functions.time import truncate_to_day
from followtrail.ingest.extract import NO_RESPONSE, is_ok, get_response_outcomes
from followtrail.operators.keyed import filter_to_id_range
from followtrail.operators.skew import salted_join
from followtrail.registry.accounts import active_accounts
from followtrail.sources.datasets import load, load_period
from followtrail.sources.tables import ACCOUNTS, RESPONSES, SCRAPE_RUNS

DEFAULT_TARGET = "profile"


def with_payload(accounts: DataFrame, target: str = DEFAULT_TARGET) -> DataFrame:
    """Add the JSON `payload` of the vendor request for each row's username."""
    payload = json_object(
        F.lit(target).alias("target"), F.col("username").alias("query")
    )
    return accounts.withColumn("payload", payload)


def load_unfetched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `find_unfetched_accounts` on a data directory.

    If the directory is a store, response partitions before the last run's start date are pruned.
    """
    runs = load(spark, data_dir, SCRAPE_RUNS)
    first_day = runs.agg(truncate_to_day(F.max("triggered_at"))).first()[0]
    responses = load_period(spark, data_dir, RESPONSES, first=first_day)
    return find_unfetched_accounts(load(spark, data_dir, ACCOUNTS), responses, runs)


def find_unfetched_accounts(
    accounts: DataFrame, responses: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return active accounts with no successful response since the last run was triggered."""
    last_run = F.max(F.struct("triggered_at", "run_id"))
    run_id, triggered_at = runs.agg(
        last_run["run_id"], last_run["triggered_at"].cast("string")
    ).first()
    is_in_run = F.col("fetched_at") >= F.lit(triggered_at).cast("timestamp_ntz")
    # timestamp_ntz predicates are not pushed down to Parquet; filter by id range to skip old bodies.
    run_responses = filter_to_id_range(
        responses, responses.filter(is_in_run), "response_id"
    ).filter(is_in_run)
    progress = (
        get_response_outcomes(run_responses)
        .groupBy("username")
        .agg(
            F.count("*").alias("attempts"),
            F.bool_or(is_ok()).alias("fetched"),
            F.max_by("outcome", F.struct("fetched_at", "response_id")).alias(
                "last_outcome"
            ),
        )
    )
    active = active_accounts(accounts)
    return (
        salted_join(active, progress, ["username"], "left", spread_by="account_id")
        .fillna({"attempts": 0, "fetched": False, "last_outcome": NO_RESPONSE})
        .filter(~F.col("fetched"))
        .withColumn("run_id", F.lit(run_id).cast("bigint"))
        .select("account_id", "username", "run_id", "attempts", "last_outcome")
    )
