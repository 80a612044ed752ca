"""Select valid follower readings and aggregate them to one count per account and period.

Most analyses start from closing counts, the last count in each period. These are partially
aggregated before the shuffle and limited to one row per account and period, so a plain window over
them is safe from skew however often an account is checked.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from followtrail.functions.time import truncate_to_day

READING_ORDER = ["checked_at", "id"]


def valid_readings(profiles: DataFrame) -> DataFrame:
    """Return snapshots with an account, timestamp and non-negative count, dropping text columns."""
    has_required_fields = (
        F.col("account_id").isNotNull() & F.col("checked_at").isNotNull()
    )
    valid_profiles = profiles.filter(
        has_required_fields & (F.col("follower_count") >= 0)
    )
    return valid_profiles.select("id", "account_id", "checked_at", "follower_count")


def first_count() -> Column:
    """Return an aggregate expression for the earliest follower count."""
    return F.min_by("follower_count", F.struct(*READING_ORDER))


def last_count(condition: Column | None = None) -> Column:
    """Return an aggregate expression for the latest follower count.

    If `condition` is given, only matching readings are considered.
    """
    sort_key = F.struct(*READING_ORDER)
    return F.max_by(
        "follower_count", sort_key if condition is None else F.when(condition, sort_key)
    )


def closing_counts(profiles: DataFrame, period: Column) -> DataFrame:
    """Return each account's last count per period as `followers`, omitting empty periods."""
    return (
        valid_readings(profiles)
        .groupBy("account_id", period)
        .agg(last_count().alias("followers"))
    )


def daily_closes(profiles: DataFrame) -> DataFrame:
    """Return the last follower count per account and `day`."""
    return closing_counts(profiles, truncate_to_day("checked_at").alias("day"))


def account_period_window(period: str = "day") -> WindowSpec:
    """Return a window partitioned by account and ordered by `period`."""
    return Window.partitionBy("account_id").orderBy(period)


def previous_period_value(
    column: str, period: str = "day", period_days: int = 1
) -> Column:
    """Return `column` from the account's immediately preceding period, or null if it is missing."""
    is_adjacent = (
        F.datediff(period, F.lag(period).over(account_period_window(period)))
        == period_days
    )
    return F.when(is_adjacent, F.lag(column).over(account_period_window(period)))


def count_difference(current: Column | str, previous: Column | str) -> Column:
    """Return `current` minus `previous` as a bigint."""
    return F.try_subtract(current, previous).cast("bigint")


def daily_gains(profiles: DataFrame) -> DataFrame:
    """Return daily closing counts with a day-over-day `gain`, null if the prior day is missing."""
    gain = count_difference("followers", previous_period_value("followers"))
    return daily_closes(profiles).withColumn("gain", gain)


def audience_tier(count_col: str) -> Column:
    """Return the audience tier, defined as the number of decimal digits in the follower count."""
    return F.length(F.col(count_col).cast("string"))


def daily_count_vectors(profiles: DataFrame, start_date: date, days: int) -> DataFrame:
    """Return each account's forward-filled daily follower counts as the array column `levels`.

    The array covers `start_date` and the following `days` days. Accounts with no reading on or
    before `start_date` are excluded.
    """
    in_range = profiles.filter(
        truncate_to_day("checked_at") <= F.lit(start_date + timedelta(days=days))
    )
    offset = F.greatest(
        F.datediff(truncate_to_day("checked_at"), F.lit(start_date)), F.lit(0)
    ).alias("offset")
    run_length = F.lead("offset", default=days + 1).over(
        account_period_window("offset")
    ) - F.col("offset")
    sorted_runs = F.sort_array(F.collect_list(F.struct("offset", "stretch")))
    return (
        closing_counts(in_range, offset)
        .withColumn("stretch", F.array_repeat("followers", run_length))
        .groupBy("account_id")
        .agg(F.flatten(sorted_runs["stretch"]).alias("levels"))
        .filter(F.size("levels") == days + 1)
    )
