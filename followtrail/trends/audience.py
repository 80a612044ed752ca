"""Aggregate metrics across tracked accounts: audience tiers, cohorts, concentration and reach."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from followtrail.functions.time import truncate_to_day, truncate_to_month
from followtrail.operators.ranks import value_distribution, median
from followtrail.trends.readings import (
    account_period_window,
    closing_counts,
    daily_closes,
    first_count,
    count_difference,
    last_count,
    valid_readings,
    audience_tier,
)

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
REACH_DAYS = (1, 7, 30)

# Limits the relative rank error of approximate quantiles to 1/10,000.
_QUANTILE_ACCURACY = 10_000
# 2^14 registers: at most 16 KB per daily sketch, with a standard error under 1%.
_HLL_LG_CONFIG_K = 14


def tier_transitions(profiles: DataFrame) -> DataFrame:
    """Count accounts per month-over-month tier transition. Tier 0 means no reading that month."""
    tier = audience_tier("followers")
    unobserved = F.lit(0)
    transition_cols = F.stack(
        F.lit(2), "month", unobserved, tier, F.add_months("month", 1), tier, unobserved
    ).alias("month_start", "from_tier", "to_tier")
    # After aggregation, each window partition has at most one row per pair of tiers.
    month_window = Window.partitionBy("month_start")
    both_observed = (F.max("from_tier").over(month_window) > 0) & (
        F.max("to_tier").over(month_window) > 0
    )
    return (
        closing_counts(profiles, truncate_to_month("checked_at").alias("month"))
        .select("account_id", transition_cols)
        .groupBy("account_id", "month_start")
        .agg(F.max("from_tier").alias("from_tier"), F.max("to_tier").alias("to_tier"))
        .groupBy("month_start", "from_tier", "to_tier")
        .agg(F.count("*").alias("accounts"))
        .withColumn("both_observed", both_observed)
        .filter("both_observed")
        .drop("both_observed")
    )


def cohort_growth(accounts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the observed account count and median growth by registration month and cohort age."""
    account_cohorts = accounts.filter(F.col("created_at").isNotNull()).select(
        F.col("id").alias("account_id"),
        truncate_to_month("created_at").alias("cohort_month"),
    )
    growth_rates = (
        valid_readings(profiles)
        .groupBy("account_id", truncate_to_month("checked_at").alias("month"))
        .agg(first_count().alias("first"), last_count().alias("last"))
        .withColumn("first_ever", F.first("first").over(account_period_window("month")))
        .join(account_cohorts, "account_id")
        .filter(F.col("month") >= F.col("cohort_month"))
        .select(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("age_months"),
            F.try_divide(count_difference("last", "first_ever"), "first_ever").alias(
                "growth"
            ),
        )
    )
    cohort_sizes = account_cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    return (
        value_distribution(growth_rates, ["cohort_month", "age_months"], "growth")
        .groupBy("cohort_month", "age_months")
        .agg(
            F.sum("occurrences").alias("observed"),
            median("growth").alias("median_growth"),
        )
        .join(cohort_sizes, "cohort_month")
        .select(
            "cohort_month", "age_months", "cohort_size", "observed", "median_growth"
        )
    )


def follower_concentration(profiles: DataFrame) -> DataFrame:
    """Return daily total followers, the share held by the top 1% of accounts, and the Gini index.

    The sum of pairwise differences adds each closing count once per smaller count and subtracts it
    once per larger count, which avoids a self-join.
    """
    followers = F.col("followers").cast("decimal(10,0)")
    frequency = F.col("occurrences")
    accounts_above = F.col("total") - F.col("below") - frequency
    remaining_top_ranks = F.greatest(
        F.expr("(total + 99) div 100") - accounts_above, F.lit(0)
    )
    total_followers = F.sum(followers * frequency)
    top_followers = F.sum(followers * F.least(frequency, remaining_top_ranks))
    pairwise_diff_sum = F.sum(followers * frequency * (F.col("below") - accounts_above))
    return (
        value_distribution(daily_closes(profiles), ["day"], "followers")
        .groupBy("day")
        .agg(
            F.sum(frequency).alias("accounts"),
            total_followers.cast("bigint").alias("total_followers"),
            F.try_divide(top_followers.cast("double"), total_followers).alias(
                "top_share"
            ),
            F.try_divide(
                pairwise_diff_sum.cast("double"), F.sum(frequency) * total_followers
            ).alias("gini"),
        )
    )


def follower_quantiles(profiles: DataFrame) -> DataFrame:
    """Return approximate quantiles of each day's closing counts, using mergeable sketches."""
    estimates = F.percentile_approx(
        "followers", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantile_cols = [
        estimates[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return (
        daily_closes(profiles)
        .groupBy("day")
        .agg(F.count("*").alias("accounts"), *quantile_cols)
    )


def daily_sketches(profiles: DataFrame) -> DataFrame:
    """Return each day's snapshot count and a HyperLogLog `sketch` of the accounts checked."""
    return (
        profiles.dropna(subset=["account_id", "checked_at"])
        .groupBy(truncate_to_day("checked_at").alias("day"))
        .agg(
            F.count("*").alias("snapshots"),
            F.hll_sketch_agg("account_id", _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )


def estimate_accounts_checked(sketches: DataFrame) -> DataFrame:
    """For each daily sketch, estimate distinct accounts checked in the last 1, 7 and 30 days."""
    age = F.col("age")
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(age < days, F.col("sketch")), True)
        ).alias(f"accounts_{days}d")
        for days in REACH_DAYS
    ]
    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(REACH_DAYS) - 1)))
        )
        .groupBy(F.date_add("day", age).alias("day"))
        .agg(F.max(F.when(age == 0, F.col("snapshots"))).alias("snapshots"), *estimates)
        .dropna(subset="snapshots")
    )


def estimate_accounts_checked_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> int:
    """Estimate the number of distinct accounts checked in an inclusive date range."""
    sketches_in_range = sketches.filter(F.col("day").between(start_date, end_date))
    return sketches_in_range.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True))
    ).first()[0]
