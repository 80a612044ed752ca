"""Alerts on large day-over-day changes in follower count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followtrail.functions.time import truncate_to_day
from followtrail.operators.keyed import last_per_group
from followtrail.sources.scratch import materialize
from followtrail.sources.store import Transaction, Store, day_partition
from followtrail.sources.tables import Table
from followtrail.streaming.runner import apply_exactly_once
from followtrail.trends.readings import (
    READING_ORDER,
    count_difference,
    previous_period_value,
    valid_readings,
)

# A change must meet both the absolute and the percentage threshold to raise an alert.
MIN_CHANGE = 100
MIN_CHANGE_PERCENT = 10

CLOSING_READINGS = Table(
    "closing_readings",
    {
        "account_id": "bigint",
        "day": "date",
        "id": "bigint",
        "checked_at": "timestamp_ntz",
        "follower_count": "int",
    },
    by_day_of="day",
)
FOLLOWER_ALERTS = Table(
    "follower_alerts",
    {
        "account_id": "bigint",
        "day": "date",
        "snapshot_id": "bigint",
        "previous_followers": "int",
        "followers": "int",
    },
    by_day_of="day",
)


def detect_sharp_changes(closing_readings: DataFrame) -> DataFrame:
    """Return closing readings whose change from the previous calendar day meets both thresholds."""
    abs_change = F.abs(count_difference("followers", "previous_followers"))
    threshold = F.col("previous_followers").cast("bigint") * MIN_CHANGE_PERCENT
    return closing_readings.select(
        "account_id",
        "day",
        F.col("id").alias("snapshot_id"),
        previous_period_value("follower_count").alias("previous_followers"),
        F.col("follower_count").alias("followers"),
    ).filter((abs_change >= MIN_CHANGE) & (abs_change * 100 >= threshold))


def _merge_readings(draft: Transaction, arrived: DataFrame) -> None:
    arrived = materialize(arrived, draft.spark)
    partition_cols = [day_partition(F.date_add("day", n)) for n in (-1, 0, 1)]
    partition_rows = arrived.select(partition_cols).distinct().collect()
    previous_days, days, next_days = (
        {row[n] for row in partition_rows} for n in range(3)
    )
    candidates = draft.read(CLOSING_READINGS, days).unionByName(arrived)
    closing_readings = last_per_group(candidates, ["account_id", "day"], READING_ORDER)
    draft.replace_days(CLOSING_READINGS, days, closing_readings)

    affected_days = days | next_days
    alerts = detect_sharp_changes(
        draft.read(CLOSING_READINGS, affected_days | previous_days)
    )
    draft.replace_days(
        FOLLOWER_ALERTS,
        affected_days,
        alerts.filter(day_partition("day").isin(affected_days)),
    )


def stream_alerts(store: Store, profiles: DataFrame) -> None:
    """Update alerts incrementally. A late-arriving reading can insert, update or delete an alert.

    Each micro-batch processes only the day partitions of its readings and the adjacent days.
    """
    readings = valid_readings(profiles).withColumn("day", truncate_to_day("checked_at"))
    apply_exactly_once(readings, store, "alerts", _merge_readings)
