"""History queries over a data directory. Queries that modify tables use a scratch store."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from followtrail import defaults
from followtrail.history import audits, jobs, latest
from followtrail.history.export import export_tables
from followtrail.history.lookup import get_account_history
from followtrail.history.retention import summarize_by_day
from followtrail.ingest.jobs import ingest
from followtrail.sources.datasets import load, load_period, create_scratch_store
from followtrail.sources.scratch import scratch_location
from followtrail.sources.tables import ACCOUNTS, PROFILES, RESPONSES


def _load_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, ACCOUNTS), load(spark, data_dir, PROFILES)


def latest_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the leaderboard: the latest snapshot per active account, most followed first."""
    accounts = load(spark, data_dir, ACCOUNTS)
    output_path = scratch_location(spark, "leaderboard")
    return jobs.publish_leaderboard(
        accounts, jobs.load_latest(spark, data_dir), output_path
    )


def leaderboard_as_of(
    spark: SparkSession, data_dir: str, *, moment: datetime = defaults.LOOKBACK_TIME
) -> DataFrame:
    """Return the leaderboard as of `moment`, limited to currently active accounts."""
    profiles = load_period(spark, data_dir, PROFILES, last=moment.date())
    return latest.build_leaderboard_as_of(
        load(spark, data_dir, ACCOUNTS), profiles, moment
    )


def refresh_latest_table(
    spark: SparkSession, data_dir: str, *, run_time: datetime = defaults.RUN_TIME
) -> DataFrame:
    """Merge one run into the latest-snapshots table and return each row with its merge action."""
    store = create_scratch_store(spark, data_dir, ACCOUNTS, PROFILES)
    jobs.refresh_latest(store)
    ingest(store, load(spark, data_dir, RESPONSES), run_time)
    actions = jobs.refresh_latest(store).select("account_id", "action")
    latest_snapshots = store.read(jobs.LATEST_SNAPSHOTS).join(
        actions, "account_id", "left"
    )
    return latest_snapshots.fillna("kept", ["action"]).select(
        *PROFILES.columns, "action"
    )


def lookup_account_history(
    spark: SparkSession, data_dir: str, *, username: str = defaults.USERNAME
) -> DataFrame:
    """Return the full history for a username, newest first."""
    return get_account_history(*_load_tables(spark, data_dir), username)


def export_history_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every snapshot as a JSON record."""
    return jobs.export_history(
        *_load_tables(spark, data_dir), scratch_location(spark, "export")
    )


def export_database_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each account and snapshot as a database dump line, or report why it was rejected."""
    return export_tables(
        *_load_tables(spark, data_dir), scratch_location(spark, "dump")
    )


def store_history_by_day(
    spark: SparkSession, data_dir: str, *, compact_day: date = defaults.COMPACT_DAY
) -> DataFrame:
    """Partition the history by day, recompact `compact_day`, and summarize each partition."""
    store = create_scratch_store(spark, data_dir, PROFILES)
    jobs.compact(store, PROFILES)
    jobs.compact(store, PROFILES, [compact_day.isoformat()])
    return summarize_by_day(store.read(PROFILES))


def thin_history(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = defaults.DOWNSAMPLE_BEFORE
) -> DataFrame:
    """Return the history, downsampled before `cutoff` to one snapshot per account per week."""
    store = create_scratch_store(spark, data_dir, PROFILES)
    jobs.downsample(store, cutoff)
    return store.read(PROFILES)


def orphan_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots whose account is missing from the registry."""
    return audits.find_orphan_snapshots(*_load_tables(spark, data_dir))


def stale_accounts(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = defaults.REPORT_TIME,
    hours: int = 48,
) -> DataFrame:
    """Return active accounts whose leaderboard entry is stale or missing."""
    accounts = load(spark, data_dir, ACCOUNTS)
    profiles = load_period(spark, data_dir, PROFILES, last=now.date())
    return audits.stale_accounts(accounts, profiles, now, timedelta(hours=hours))


def history_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count snapshots that conform to the schema but fail data quality checks."""
    return audits.history_quality(*_load_tables(spark, data_dir))
