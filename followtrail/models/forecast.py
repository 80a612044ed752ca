"""Forecast follower counts from each account's median daily drift.

Counts behave like a random walk with rare spikes and measurement errors. Unlike a linear fit, the
median daily change is robust to both.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followtrail.trends.readings import (
    account_period_window,
    daily_closes,
    count_difference,
)

HORIZON_DAYS = 7
MIN_CLOSES = 14
MAX_STALENESS_DAYS = 7
DRIFT_DAYS = 56
LEVEL_DAYS = 10

# The last closing count is an outlier if it differs from the recent median by over this factor.
_OUTLIER_FACTOR = 3.0


def fit_drift(daily_counts: DataFrame, first_day: date) -> DataFrame:
    """Estimate each account's `drift` and its `level` on the last observed day before `first_day`.

    Accounts with too little history or only stale counts are excluded.
    """
    age_days = F.datediff(F.lit(first_day), "day")
    rate = count_difference(
        "followers", F.lag("followers").over(account_period_window())
    ) / F.datediff("day", F.lag("day").over(account_period_window()))
    last_count = F.col("last_known")
    median = F.col("usual")
    is_plausible = last_count.between(
        median / _OUTLIER_FACTOR, median * _OUTLIER_FACTOR
    )
    return (
        daily_counts.filter(age_days > 0)
        .withColumn("rate", rate)
        .groupBy("account_id")
        .agg(
            F.count("*").alias("closes"),
            F.max("day").alias("last_day"),
            F.max_by("followers", "day").alias("last_known"),
            F.median(F.when(age_days <= LEVEL_DAYS, F.col("followers"))).alias("usual"),
            F.median(F.when(age_days <= DRIFT_DAYS, F.col("rate"))).alias("drift"),
        )
        .filter(F.col("closes") >= MIN_CLOSES)
        .filter(F.datediff(F.lit(first_day), "last_day") <= MAX_STALENESS_DAYS)
        .withColumn("level", F.when(is_plausible, last_count).otherwise(median))
        .drop("closes", "usual")
    )


def forecast_followers(
    profiles: DataFrame, first_day: date, days: int = HORIZON_DAYS
) -> DataFrame:
    """Return daily `predicted` counts starting at `first_day`, with `actual` counts where known."""
    daily_counts = daily_closes(profiles)
    projected_count = F.col("level") + F.col("drift") * F.datediff("day", "last_day")
    horizon = F.sequence(F.lit(first_day), F.date_add(F.lit(first_day), days - 1))
    return (
        fit_drift(daily_counts, first_day)
        .withColumn("day", F.explode(horizon))
        .join(
            daily_counts.filter(F.col("day") >= F.lit(first_day)),
            ["account_id", "day"],
            "left",
        )
        .select(
            "account_id",
            "day",
            "last_known",
            F.col("followers").alias("actual"),
            F.greatest(projected_count, F.lit(0.0)).alias("predicted"),
        )
    )


def _median_error(prediction_col: str) -> Column:
    return F.percentile_approx(
        F.abs(F.col(prediction_col) - F.col("actual")) / F.col("actual"), 0.5
    )


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Compute the median relative error of the forecast and of a last-known-count baseline."""
    return forecast.filter(F.col("actual") > 0).agg(
        F.count("*").alias("days_compared"),
        _median_error("predicted").alias("forecast_error"),
        _median_error("last_known").alias("last_known_error"),
    )
