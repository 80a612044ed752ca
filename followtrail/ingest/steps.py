"""Individual scrape run steps, for debugging why a response did or did not produce a snapshot."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from followtrail import defaults
from followtrail.functions import json
from followtrail.ingest import extract, jobs, snapshots
from followtrail.sources.datasets import load, create_scratch_store
from followtrail.sources.tables import ACCOUNTS, PROFILES, RESPONSES


def _select_from_parsed_users(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    parsed = extract.with_raw_profile(load(spark, data_dir, RESPONSES))
    has_user = ~F.col("outcome").isin(
        extract.HTTP_ERROR, extract.BAD_JSON, extract.NO_USER
    )
    return parsed.filter(has_user).select("response_id", *columns).distinct()


def _select_from_ok_responses(
    spark: SparkSession, data_dir: str, column: Column | str
) -> DataFrame:
    ok_responses = load(spark, data_dir, RESPONSES).filter(extract.is_http_ok())
    return extract.with_user(ok_responses).select("response_id", column).distinct()


def http_ok(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each response's HTTP status counts as a success."""
    is_ok = extract.is_http_ok().alias("is_ok")
    return (
        load(spark, data_dir, RESPONSES)
        .select("response_id", "http_status", is_ok)
        .distinct()
    )


def parse_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the body of each successful call is valid JSON."""
    return _select_from_ok_responses(spark, data_dir, "is_json")


def envelope_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the body of each successful call has a user object at the expected path."""
    return _select_from_ok_responses(
        spark, data_dir, json.is_object("user").alias("has_user")
    )


def first_result_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user in each response's first result as compact JSON with sorted keys."""
    return _select_from_parsed_users(
        spark, data_dir, F.to_json("user").alias("user_json")
    )


def follower_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's follower count: -1 if missing, null if null or invalid."""
    is_missing = F.col("outcome") == extract.NO_COUNT
    count = F.when(is_missing, extract.FAILED_COUNT).otherwise(F.col("follower_count"))
    return _select_from_parsed_users(spark, data_dir, count.alias("follower_count"))


def picture_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's HD picture URL if its key exists, otherwise the standard URL."""
    return _select_from_parsed_users(spark, data_dir, "profile_pic_url")


def text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's full name and biography, using an empty string for missing keys."""
    return _select_from_parsed_users(spark, data_dir, "full_name", "biography")


def validate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's validation outcome and full name length."""
    return _select_from_parsed_users(
        spark, data_dir, "outcome", F.length("full_name").alias("name_length")
    )


def drop_failed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the extracted profiles that passed validation."""
    extracted = extract.extract_profiles(load(spark, data_dir, RESPONSES))
    return extracted.filter(extract.is_ok()).drop("outcome")


def join_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join active accounts to their response outcomes. Unmatched accounts get `NO_RESPONSE`."""
    accounts = load(spark, data_dir, ACCOUNTS)
    responses = load(spark, data_dir, RESPONSES)
    outcomes = snapshots.get_account_outcomes(accounts, responses)
    return outcomes.select("response_id", "account_id", "username", "outcome")


def stamp_time(
    spark: SparkSession, data_dir: str, *, run_time: datetime = defaults.RUN_TIME
) -> DataFrame:
    """Return each snapshot's timestamp: its response's fetch time, falling back to `run_time`."""
    accounts = load(spark, data_dir, ACCOUNTS)
    responses = load(spark, data_dir, RESPONSES)
    snapshot_rows = snapshots.build_snapshots(
        snapshots.extract_tracked_fetches(accounts, responses), run_time
    )
    return snapshot_rows.select("id", "account_id", "checked_at")


def append_snapshots(
    spark: SparkSession, data_dir: str, *, run_time: datetime = defaults.RUN_TIME
) -> DataFrame:
    """Run ingestion and return the appended snapshots, read back from their new directories."""
    store = create_scratch_store(spark, data_dir, ACCOUNTS, PROFILES)
    return jobs.ingest(store, load(spark, data_dir, RESPONSES), run_time)
