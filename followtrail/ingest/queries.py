"""Ingest queries over a data directory. Queries that modify tables use a scratch store."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from followtrail import defaults
from followtrail.ingest import extract, jobs, snapshots
from followtrail.ingest.worklist import DEFAULT_TARGET, load_unfetched
from followtrail.registry.accounts import active_accounts
from followtrail.sources.datasets import load, create_scratch_store
from followtrail.sources.scratch import materialize, scratch_location
from followtrail.sources.tables import (
    ACCOUNTS,
    DELETE_REQUESTS,
    FETCH_CALLS,
    PROFILE_DUMP,
    PROFILES,
    RESPONSE_LINES,
    RESPONSES,
)


def request_manifest(
    spark: SparkSession, data_dir: str, *, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Publish a run's worklist, with one vendor request per active account."""
    accounts = active_accounts(load(spark, data_dir, ACCOUNTS))
    return jobs.publish_worklist(accounts, scratch_location(spark, "worklist"), target)


def resume_stopped_run(
    spark: SparkSession, data_dir: str, *, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Publish a worklist of the active accounts that the last run has yet to fetch."""
    unfetched = load_unfetched(spark, data_dir)
    output_path = scratch_location(spark, "worklist")
    return jobs.publish_worklist(materialize(unfetched), output_path, target).drop(
        "payload"
    )


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed lines into the responses table and return each line's outcome."""
    store = create_scratch_store(spark, data_dir, RESPONSES)
    return jobs.load_response_lines(store, load(spark, data_dir, RESPONSE_LINES))


def extract_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a flat profile or a failure reason for each raw response."""
    return extract.extract_profiles(load(spark, data_dir, RESPONSES))


def ingest_snapshots(
    spark: SparkSession, data_dir: str, *, run_time: datetime = defaults.RUN_TIME
) -> DataFrame:
    """Ingest the successful responses of active accounts and return the updated history."""
    store = create_scratch_store(spark, data_dir, ACCOUNTS, PROFILES)
    jobs.ingest(store, load(spark, data_dir, RESPONSES), run_time)
    return store.read(PROFILES)


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetch results for active accounts by outcome."""
    accounts = load(spark, data_dir, ACCOUNTS)
    return snapshots.ingest_summary(accounts, load(spark, data_dir, RESPONSES))


def reprocess_responses(
    spark: SparkSession, data_dir: str, *, run_time: datetime = defaults.RUN_TIME
) -> DataFrame:
    """Rebuild snapshots from raw responses, labeling each as inserted, corrected or unchanged."""
    store = create_scratch_store(spark, data_dir, ACCOUNTS, PROFILES)
    return jobs.reprocess(store, load(spark, data_dir, RESPONSES), run_time)


def import_profile_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import a database dump into the history and return each line's outcome."""
    store = create_scratch_store(spark, data_dir, ACCOUNTS, PROFILES)
    return jobs.import_dump(store, load(spark, data_dir, PROFILE_DUMP))


def erase_deleted_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply delete requests and count erased and retained responses and calls per username."""
    store = create_scratch_store(spark, data_dir, RESPONSES, FETCH_CALLS)
    return jobs.erase(store, load(spark, data_dir, DELETE_REQUESTS))
