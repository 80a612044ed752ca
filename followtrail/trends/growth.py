"""Per-account growth metrics: gains, linear trends, milestones, streaks and anomalies."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from followtrail.functions.time import truncate_to_day, timestamp_literal
from followtrail.registry.accounts import active_accounts
from followtrail.trends.readings import (
    READING_ORDER,
    account_period_window,
    daily_closes,
    daily_gains,
    count_difference,
    last_count,
    valid_readings,
    audience_tier,
)

GAIN_DAYS = (1, 7, 30)
FIRST_MILESTONE_POWER = 3
MIN_GAINS_FOR_ANOMALIES = 14
ANOMALY_THRESHOLD = 10


def follower_growth(
    accounts: DataFrame, profiles: DataFrame, now: datetime
) -> DataFrame:
    """Return each active account's follower count as of `now` and its 1-, 7- and 30-day gains."""
    baseline_counts = [
        last_count(
            F.col("checked_at") <= timestamp_literal(now - timedelta(days=days))
        ).alias(f"ago_{days}")
        for days in GAIN_DAYS
    ]
    gains = [
        count_difference("followers", f"ago_{days}").alias(f"gain_{days}d")
        for days in GAIN_DAYS
    ]
    growth_rate = F.try_divide(count_difference("followers", "ago_30"), "ago_30")
    return (
        valid_readings(profiles)
        .filter(F.col("checked_at") <= timestamp_literal(now))
        .groupBy("account_id")
        .agg(last_count().alias("followers"), *baseline_counts)
        .join(active_accounts(accounts), "account_id")
        .select(
            "account_id",
            "username",
            "followers",
            *gains,
            growth_rate.alias("growth_30d"),
        )
    )


def follower_trend(profiles: DataFrame) -> DataFrame:
    """Return the least-squares slope and R-squared of each account's daily closing counts."""
    epoch_day = F.unix_date("day")
    has_variance = F.min("followers") < F.max("followers")
    by_account = daily_closes(profiles).groupBy("account_id")
    trends = by_account.agg(
        F.count("*").alias("days"),
        F.when(has_variance, F.regr_slope("followers", epoch_day))
        .otherwise(0.0)
        .alias("slope"),
        F.when(has_variance, F.regr_r2("followers", epoch_day)).alias("r_squared"),
    )
    return trends.filter(F.col("days") >= 2)


def follower_milestones(profiles: DataFrame) -> DataFrame:
    """Return when each account first reached each power of ten above its initial count.

    Milestones start at 1,000. A count is at least 10^p if and only if it has more than p digits, so
    only the earliest reading for each number of digits is needed: at most ten per account.
    """
    first_readings = (
        valid_readings(profiles)
        .groupBy("account_id", audience_tier("follower_count").alias("digits"))
        .agg(F.min(F.struct(*READING_ORDER)).alias("reading"))
    )
    baseline = F.min(F.struct("reading", "digits")).over(
        Window.partitionBy("account_id")
    )
    min_power = F.greatest("start.digits", F.lit(FIRST_MILESTONE_POWER))
    max_power = F.col("digits") - 1
    return (
        first_readings.withColumn("start", baseline)
        .filter(min_power <= max_power)
        .withColumn("power", F.explode(F.sequence(min_power, max_power)))
        .groupBy(
            "account_id",
            "power",
            truncate_to_day("start.reading.checked_at").alias("first_day"),
        )
        .agg(F.min("reading").alias("reading"))
        .select(
            "account_id",
            F.pow(10.0, "power").cast("bigint").alias("milestone"),
            F.col("reading.id").alias("snapshot_id"),
            F.col("reading.checked_at").alias("reached_at"),
            F.datediff(truncate_to_day("reading.checked_at"), "first_day").alias(
                "days_taken"
            ),
        )
    )


def growth_streaks(profiles: DataFrame) -> DataFrame:
    """Return each account's longest streak of daily gains, breaking ties by the most recent."""
    # Gaps and islands: the date minus the row number is constant across consecutive growth days.
    streak_key = F.date_sub("day", F.row_number().over(account_period_window()))
    return (
        daily_gains(profiles)
        .filter(F.col("gain") > 0)
        .withColumn("streak", streak_key)
        .groupBy("account_id", "streak")
        .agg(
            F.count("*").alias("days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.sum("gain").alias("gain"),
        )
        .groupBy("account_id")
        .agg(F.max(F.struct("days", "first_day", "last_day", "gain")).alias("best"))
        .select(
            "account_id", "best.first_day", "best.last_day", "best.days", "best.gain"
        )
    )


def follower_anomalies(
    profiles: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return the days whose gain deviates from the account's median by more than `threshold`.

    Deviation is measured in units of the median absolute deviation (MAD), which is floored at 1.
    """
    account_window = Window.partitionBy("account_id")
    deviation = F.col("gain") - F.col("usual_gain")
    return (
        daily_gains(profiles)
        .filter(F.col("gain").isNotNull())
        .withColumn("gains", F.count("*").over(account_window))
        .withColumn("usual_gain", F.median("gain").over(account_window))
        .filter(F.col("gains") >= MIN_GAINS_FOR_ANOMALIES)
        .withColumn("spread", F.median(F.abs(deviation)).over(account_window))
        .withColumn("score", deviation / F.greatest("spread", F.lit(1.0)))
        .filter(F.abs("score") > threshold)
        .select("account_id", "day", "gain", "usual_gain", "spread", "score")
    )
