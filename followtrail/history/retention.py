"""Downsample old snapshots to limit history growth, and summarize daily partitions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followtrail.functions.time import timestamp_literal, truncate_to_week
from followtrail.operators.keyed import last_per_group
from followtrail.sources.store import day_partition, collect_day_partitions


def is_eligible_for_downsampling(cutoff: datetime) -> Column:
    """Return whether a snapshot has an account id and predates the cutoff; never null."""
    is_before_cutoff = F.coalesce(
        F.col("checked_at") < timestamp_literal(cutoff), F.lit(False)
    )
    return is_before_cutoff & F.col("account_id").isNotNull()


def find_days_to_downsample(profiles: DataFrame, cutoff: datetime) -> set[str]:
    """Return the pre-cutoff days of weeks in which an account has multiple eligible snapshots."""
    eligible = profiles.filter(is_eligible_for_downsampling(cutoff))
    weekly_counts = eligible.groupBy(
        "account_id", truncate_to_week("checked_at").alias("week")
    ).count()
    days = F.explode(F.array(*(F.date_add("week", n) for n in range(7))))
    candidate_days = weekly_counts.filter("count > 1").select(days.alias("day"))
    return collect_day_partitions(
        candidate_days.filter(
            F.col("day").cast("timestamp_ntz") < timestamp_literal(cutoff)
        ),
        "day",
    )


def downsample_history(
    profiles: DataFrame, cutoff: datetime, *, all_old: bool = False
) -> DataFrame:
    """Downsample snapshots before the cutoff to the latest one per account per week.

    Set `all_old` if every snapshot predates the cutoff, so only null account ids are exempt.
    Spark can skip files using that null filter, but not using a `timestamp_ntz` predicate.
    """
    eligible = profiles.filter(is_eligible_for_downsampling(cutoff)).withColumn(
        "week", truncate_to_week("checked_at")
    )
    weekly = last_per_group(
        eligible, ["account_id", "week"], ["checked_at", "id"]
    ).drop("week")
    is_exempt = (
        F.col("account_id").isNull()
        if all_old
        else ~is_eligible_for_downsampling(cutoff)
    )
    return profiles.filter(is_exempt).unionByName(weekly)


def summarize_by_day(profiles: DataFrame) -> DataFrame:
    """Return snapshot and account counts, id range and follower total per daily partition."""
    return profiles.groupBy(day_partition("checked_at").alias("day")).agg(
        F.count("*").alias("snapshots"),
        F.count_distinct("account_id").alias("accounts"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.sum("follower_count").alias("follower_sum"),
    )
