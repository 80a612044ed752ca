"""Stream tables from a plain data directory into a scratch store and return the final state."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followtrail import defaults
from followtrail.history.counts import with_snapshot_count
from followtrail.registry.accounts import max_account_id
from followtrail.sources.datasets import plain_table_path, create_scratch_store
from followtrail.sources.scratch import scratch_location
from followtrail.sources.tables import (
    ACCOUNT_BATCHES,
    ACCOUNTS,
    DELETE_REQUESTS,
    FETCH_CALLS,
    PROFILES,
    RESPONSES,
    Table,
)
from followtrail.streaming import (
    alerts,
    bursts,
    health,
    registry,
    snapshots,
    unanswered,
)
from followtrail.streaming.runner import read_parquet_stream


def _read_table_stream(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return read_parquet_stream(spark, table, plain_table_path(data_dir, table))


def incremental_ingest(
    spark: SparkSession, data_dir: str, *, run_time: datetime = defaults.RUN_TIME
) -> DataFrame:
    """Ingest responses as the scheduled scrape run does and return the appended snapshots."""
    store = create_scratch_store(spark, data_dir, ACCOUNTS, PROFILES)
    existing_locations = set(store.current().locations(PROFILES))
    snapshots.stream_ingest(
        store, _read_table_stream(spark, data_dir, RESPONSES), run_time
    )
    return PROFILES.read(
        spark, *sorted(set(store.current().locations(PROFILES)) - existing_locations)
    )


def incremental_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot per account, computed incrementally from the snapshot stream."""
    store = create_scratch_store(spark, data_dir)
    snapshots.stream_latest(store, _read_table_stream(spark, data_dir, PROFILES))
    return store.read(snapshots.STREAMED_LATEST)


def stream_leaderboard(
    spark: SparkSession, data_dir: str, *, run_time: datetime = defaults.RUN_TIME
) -> DataFrame:
    """Publish and return the 100 most-followed active accounts from the response stream."""
    store = create_scratch_store(spark, data_dir, ACCOUNTS, PROFILES)
    output_dir = scratch_location(spark, "leaderboard")
    snapshots.stream_leaderboard(
        store, _read_table_stream(spark, data_dir, RESPONSES), output_dir, run_time
    )
    return snapshots.top_accounts(store.current())


def stream_account_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed batches and return the registry, with `old_id` -1 for inserted accounts."""
    store = create_scratch_store(spark, data_dir, ACCOUNTS)
    old_id = F.when(
        F.col("id") <= max_account_id(store.read(ACCOUNTS)), F.col("id")
    ).otherwise(-1)
    registry.stream_batches(store, _read_table_stream(spark, data_dir, ACCOUNT_BATCHES))
    merged = store.read(ACCOUNTS)
    return merged.select(
        "username", old_id.alias("old_id"), "id", "status", "created_at"
    )


def stream_account_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply streamed deletes and return each account's `removed` flag and final snapshot count."""
    store = create_scratch_store(spark, data_dir, ACCOUNTS, PROFILES)
    original_accounts = store.read(ACCOUNTS)
    registry.stream_deletes(store, _read_table_stream(spark, data_dir, DELETE_REQUESTS))
    remaining_accounts = store.read(ACCOUNTS).select(
        "id", F.lit(False).alias("removed")
    )
    return with_snapshot_count(
        original_accounts.join(remaining_accounts, "id", "left"), store.read(PROFILES)
    ).select(
        F.col("id").alias("account_id"),
        "username",
        F.col("removed").isNull().alias("removed"),
        F.col("snapshots").alias("snapshots_left"),
    )


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fetch health metrics over one-hour windows that slide every 15 minutes."""
    store = create_scratch_store(spark, data_dir)
    health.stream_health(store, _read_table_stream(spark, data_dir, RESPONSES))
    return store.read(health.FETCH_HEALTH)


def stream_follower_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current alerts on large day-over-day changes in follower count."""
    store = create_scratch_store(spark, data_dir)
    alerts.stream_alerts(store, _read_table_stream(spark, data_dir, PROFILES))
    return store.read(alerts.FOLLOWER_ALERTS)


def stream_fetch_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bursts of vendor calls per username, which indicate retries and overlapping runs."""
    store = create_scratch_store(spark, data_dir)
    bursts.stream_bursts(store, _read_table_stream(spark, data_dir, FETCH_CALLS))
    return bursts.read_bursts(store.current())


def stream_unanswered_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calls that received no response within the timeout."""
    store = create_scratch_store(spark, data_dir)
    calls = _read_table_stream(spark, data_dir, FETCH_CALLS)
    unanswered.stream_unanswered(
        store, calls, _read_table_stream(spark, data_dir, RESPONSES)
    )
    return store.read(unanswered.UNANSWERED_CALLS)
