"""Trend queries over a data directory."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from followtrail import defaults
from followtrail.sources.datasets import load, load_period, create_scratch_store
from followtrail.sources.tables import ACCOUNTS, PROFILES
from followtrail.trends import audience, growth, jobs, sequence, series, standings
from followtrail.trends.turning_points import turning_points


def follower_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in follower count between each account's consecutive snapshots."""
    return sequence.follower_deltas(load(spark, data_dir, PROFILES))


def misread_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots whose follower count is an isolated spike or dip, likely a data error."""
    return sequence.misread_counts(load(spark, data_dir, PROFILES))


def follower_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's maximum drawdown from a previous peak and when it recovered."""
    return sequence.follower_drawdown(load(spark, data_dir, PROFILES))


def smoothed_followers(
    spark: SparkSession, data_dir: str, *, half_life_days: float = 7.0
) -> DataFrame:
    """Return a smoothed follower count per snapshot, adjusted for irregular sampling intervals."""
    half_life = timedelta(days=half_life_days)
    return sequence.smoothed_followers(load(spark, data_dir, PROFILES), half_life)


def daily_follower_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily series of follower counts for each account."""
    return series.daily_series(load(spark, data_dir, PROFILES))


def weekly_follower_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first, last, min and max follower count and the gain per account and week."""
    return series.weekly_summary(load(spark, data_dir, PROFILES))


def follower_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's daily follower count with trailing 7-day and 28-day moving averages."""
    return series.moving_averages(load(spark, data_dir, PROFILES))


def follower_growth(
    spark: SparkSession, data_dir: str, *, now: datetime = defaults.REPORT_TIME
) -> DataFrame:
    """Return each active account's follower count and gains over the last 1, 7 and 30 days."""
    profiles = load_period(spark, data_dir, PROFILES, last=now.date())
    return growth.follower_growth(load(spark, data_dir, ACCOUNTS), profiles, now)


def follower_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's linear regression slope, in followers per day, and its R-squared."""
    return growth.follower_trend(load(spark, data_dir, PROFILES))


def follower_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each account first reached 1,000 followers and each higher power of ten."""
    return growth.follower_milestones(load(spark, data_dir, PROFILES))


def growth_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's longest streak of consecutive days with follower growth."""
    return growth.growth_streaks(load(spark, data_dir, PROFILES))


def follower_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days whose follower gain or loss is an outlier for the account."""
    return growth.follower_anomalies(load(spark, data_dir, PROFILES))


def trend_turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each account's follower time series to its turning points."""
    return turning_points(load(spark, data_dir, PROFILES))


def rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active account's weekly leaderboard rank."""
    return standings.rank_history(
        load(spark, data_dir, ACCOUNTS), load(spark, data_dir, PROFILES)
    )


def top_movers(spark: SparkSession, data_dir: str, *, places: int = 10) -> DataFrame:
    """Return the accounts with the largest follower gains and losses each week."""
    accounts = load(spark, data_dir, ACCOUNTS)
    return standings.top_movers(accounts, load(spark, data_dir, PROFILES), places)


def peer_growth_percentile(
    spark: SparkSession, data_dir: str, *, month: date = defaults.PEER_MONTH
) -> DataFrame:
    """Rank each active account's growth in `month` against accounts of similar size."""
    profiles = load_period(
        spark, data_dir, PROFILES, last=month.replace(day=1) + timedelta(days=30)
    )
    return standings.peer_growth(load(spark, data_dir, ACCOUNTS), profiles, month)


def tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts per month-over-month transition between audience tiers."""
    return audience.tier_transitions(load(spark, data_dir, PROFILES))


def cohort_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed account count and median growth by registration month and cohort age."""
    return audience.cohort_growth(
        load(spark, data_dir, ACCOUNTS), load(spark, data_dir, PROFILES)
    )


def follower_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily total followers and their concentration among the largest accounts."""
    return audience.follower_concentration(load(spark, data_dir, PROFILES))


def approx_follower_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate follower count quantiles for each day."""
    return audience.follower_quantiles(load(spark, data_dir, PROFILES))


def approx_accounts_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct accounts checked over trailing 1-, 7- and 30-day windows."""
    sketches = jobs.refresh_sketches(create_scratch_store(spark, data_dir, PROFILES))
    return audience.estimate_accounts_checked(sketches)
