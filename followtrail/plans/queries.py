"""End-to-end pipelines over a data directory, run in a scratch store."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from followtrail import defaults
from followtrail.plans import replay, retention
from followtrail.plans.cycle import run_cycle
from followtrail.sources.datasets import load, create_scratch_store
from followtrail.sources.scratch import scratch_location
from followtrail.sources.tables import (
    ACCOUNT_BATCHES,
    ACCOUNTS,
    DELETE_REQUESTS,
    FETCH_CALLS,
    PROFILES,
    RESPONSES,
)


def tracking_cycle(
    spark: SparkSession, data_dir: str, *, run_time: datetime = defaults.RUN_TIME
) -> DataFrame:
    """Return the leaderboard after applying all batches, delete requests and responses."""
    return run_cycle(
        create_scratch_store(spark, data_dir, ACCOUNTS, PROFILES),
        load(spark, data_dir, ACCOUNT_BATCHES),
        load(spark, data_dir, DELETE_REQUESTS),
        load(spark, data_dir, RESPONSES),
        scratch_location(spark, "leaderboard"),
        run_time,
    )


def replay_history(
    spark: SparkSession, data_dir: str, *, run_time: datetime = defaults.RUN_TIME
) -> DataFrame:
    """Return the history after replaying batches, deletes and responses in event-time order."""
    store = create_scratch_store(spark, data_dir, ACCOUNTS, PROFILES)
    logs = (
        load(spark, data_dir, table)
        for table in (ACCOUNT_BATCHES, DELETE_REQUESTS, RESPONSES)
    )
    replay.replay_history(store, *logs, run_time)
    return store.read(PROFILES)


def retention_cycle(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = defaults.RUN_TIME,
    cutoff: datetime = defaults.RETAIN_FROM,
) -> DataFrame:
    """Return the history after ingestion, deletes, erasure, downsampling, compaction and re-ingestion."""
    store = create_scratch_store(
        spark, data_dir, ACCOUNTS, PROFILES, RESPONSES, FETCH_CALLS
    )
    retention.enforce_retention(
        store, load(spark, data_dir, DELETE_REQUESTS), run_time, cutoff
    )
    return store.read(PROFILES)
