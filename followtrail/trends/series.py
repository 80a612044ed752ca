"""Resample irregular follower snapshots into regular time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from followtrail.functions.time import truncate_to_day, truncate_to_week
from followtrail.trends.readings import (
    account_period_window,
    daily_closes,
    first_count,
    count_difference,
    last_count,
    previous_period_value,
    valid_readings,
)

MOVING_AVERAGE_DAYS = (7, 28)


def daily_series(profiles: DataFrame) -> DataFrame:
    """Return daily counts from each account's first reading to its last, forward-filling gaps."""
    days_until_next = F.datediff(F.lead("day").over(account_period_window()), "day")
    days_carried = F.col("days_carried")
    return (
        valid_readings(profiles)
        .groupBy("account_id", truncate_to_day("checked_at").alias("day"))
        .agg(last_count().alias("followers"), F.count("*").alias("readings"))
        .withColumn("missed", F.coalesce(days_until_next - 1, F.lit(0)))
        .withColumn("days_carried", F.explode(F.sequence(F.lit(0), "missed")))
        .select(
            "account_id",
            F.date_add("day", days_carried).alias("day"),
            "followers",
            F.when(days_carried == 0, F.col("readings")).otherwise(0).alias("readings"),
            days_carried,
        )
    )


def weekly_summary(profiles: DataFrame) -> DataFrame:
    """Return each account's weekly first, last, min and max counts and week-over-week gain."""
    return (
        valid_readings(profiles)
        .groupBy("account_id", truncate_to_week("checked_at").alias("week_start"))
        .agg(
            first_count().alias("first_count"),
            last_count().alias("last_count"),
            F.min("follower_count").alias("min_count"),
            F.max("follower_count").alias("max_count"),
            F.count("*").alias("readings"),
        )
        .withColumn(
            "gain",
            count_difference(
                "last_count", previous_period_value("last_count", "week_start", 7)
            ),
        )
    )


def moving_averages(profiles: DataFrame) -> DataFrame:
    """Compute unweighted trailing averages of daily closing counts, skipping missing days."""
    day_window = Window.partitionBy("account_id").orderBy("day_number")
    windows = {
        days: day_window.rangeBetween(1 - days, 0) for days in MOVING_AVERAGE_DAYS
    }
    means = {
        f"mean_{days}d": F.avg("followers").over(window)
        for days, window in windows.items()
    }
    day_counts = {
        f"days_{days}d": F.count("*").over(window) for days, window in windows.items()
    }
    daily = daily_closes(profiles).withColumn("day_number", F.unix_date("day"))
    return daily.withColumns(means | day_counts).drop("day_number")
