"""Model queries over a data directory. Saved models and evaluation reports go to scratch space."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from followtrail import defaults
from followtrail.models import jobs, niches
from followtrail.models.polling import build_poll_schedule
from followtrail.sources.datasets import load, load_period
from followtrail.sources.scratch import scratch_location
from followtrail.sources.tables import ACCOUNT_REVIEWS, ACCOUNTS, PROFILES, RESPONSES


def forecast_followers(
    spark: SparkSession, data_dir: str, *, first_day: date = defaults.FORECAST_FROM
) -> DataFrame:
    """Return each account's predicted and actual follower counts for seven days."""
    report_path = scratch_location(spark, "report")
    return jobs.run_forecast(load(spark, data_dir, PROFILES), first_day, report_path)


def predict_fetch_failure(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = defaults.FAILURES_KNOWN_UNTIL,
) -> DataFrame:
    """Return each username's predicted fetch failure probability and outcomes since `cutoff`."""
    report_path = scratch_location(spark, "report")
    return jobs.predict_failures(load(spark, data_dir, RESPONSES), cutoff, report_path)


def detect_bought_followers(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = defaults.REVIEWS_KNOWN_UNTIL,
) -> DataFrame:
    """Score each account for bought followers with a model trained on verdicts before `cutoff`."""
    return jobs.train_detector(
        load(spark, data_dir, ACCOUNTS),
        load(spark, data_dir, PROFILES),
        load(spark, data_dir, ACCOUNT_REVIEWS),
        cutoff,
        scratch_location(spark, "model"),
        scratch_location(spark, "report"),
    )


def growth_segments(
    spark: SparkSession, data_dir: str, *, start: date = defaults.FOUR_WEEKS_AFTER
) -> DataFrame:
    """Cluster accounts by their growth pattern over four weeks."""
    profiles = load_period(spark, data_dir, PROFILES, last=start + timedelta(weeks=4))
    return jobs.segment_accounts(profiles, start, scratch_location(spark, "report"))


def biography_niches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign active accounts to niches by biography and rank them within each niche."""
    return niches.assign_niches(
        load(spark, data_dir, ACCOUNTS), load(spark, data_dir, PROFILES)
    )


def adaptive_poll_schedule(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = defaults.RUN_TIME,
    daily_calls: float | None = None,
) -> DataFrame:
    """Build a polling schedule for the active accounts within a daily budget of vendor calls."""
    return build_poll_schedule(
        load(spark, data_dir, ACCOUNTS),
        load(spark, data_dir, PROFILES),
        load(spark, data_dir, RESPONSES),
        now,
        daily_calls,
    )
