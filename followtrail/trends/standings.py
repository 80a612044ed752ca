"""Rankings and peer comparisons for active accounts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from followtrail.functions.time import truncate_to_month, truncate_to_week
from followtrail.operators.ranks import value_distribution, median
from followtrail.operators.skew import salted_join
from followtrail.registry.accounts import active_accounts
from followtrail.sources.scratch import materialize
from followtrail.trends.readings import (
    account_period_window,
    closing_counts,
    count_difference,
    last_count,
    previous_period_value,
    valid_readings,
    audience_tier,
)


def _weekly_closing_counts(accounts: DataFrame, profiles: DataFrame) -> DataFrame:
    weekly = closing_counts(
        profiles, truncate_to_week("checked_at").alias("week_start")
    )
    return weekly.join(active_accounts(accounts), "account_id")


def _forward_fill(weekly: DataFrame) -> DataFrame:
    """Forward-fill each account's closing count into weeks where only other accounts have data."""
    weeks = sorted(row[0] for row in weekly.select("week_start").distinct().collect())
    next_observed_week = F.lead("week_start").over(account_period_window("week_start"))
    fill_until = F.coalesce(
        F.date_sub(next_observed_week, 7), F.lit(max(weeks, default=None))
    )
    day_offsets = F.sequence(F.lit(0), F.datediff("until", "week_start"), F.lit(7))
    return (
        weekly.withColumn("until", fill_until)
        .withColumn("days", F.explode(day_offsets))
        .select(
            F.date_add("week_start", "days").alias("week_start"),
            "account_id",
            "followers",
        )
        .filter(F.col("week_start").isin(weeks))
    )


def rank_history(accounts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each active account's weekly follower rank and week-over-week rank change."""
    weekly = _forward_fill(
        materialize(_weekly_closing_counts(accounts, profiles).drop("username"))
    )
    num_higher = F.col("total") - F.col("below") - F.col("occurrences")
    ranks = value_distribution(weekly, ["week_start"], "followers").select(
        "week_start", "followers", (num_higher + 1).alias("follower_rank")
    )
    rank_change = previous_period_value("follower_rank", "week_start", 7) - F.col(
        "follower_rank"
    )
    ranked = salted_join(
        weekly, ranks, ["week_start", "followers"], spread_by="account_id"
    )
    return ranked.select(
        "week_start",
        "account_id",
        "followers",
        "follower_rank",
        rank_change.alias("places_gained"),
    )


def top_movers(accounts: DataFrame, profiles: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each week's top gainers and losers. Spark limits each partition before the shuffle."""
    rank_window = Window.partitionBy("week_start", "direction").orderBy(
        F.abs("gain").desc(), "account_id"
    )
    return (
        _weekly_closing_counts(accounts, profiles)
        .withColumn(
            "gain",
            count_difference(
                "followers", previous_period_value("followers", "week_start", 7)
            ),
        )
        .filter(F.col("gain") != 0)
        .withColumn("direction", F.when(F.col("gain") > 0, "up").otherwise("down"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "week_start",
            "direction",
            "place",
            "account_id",
            "username",
            "followers",
            "gain",
        )
    )


def peer_growth(accounts: DataFrame, profiles: DataFrame, month: date) -> DataFrame:
    """Compare each active account's growth in the given month with others in its audience tier."""
    reading_month = truncate_to_month("checked_at")
    target_month = F.lit(month.replace(day=1))
    start = last_count(reading_month < target_month)
    end = last_count(reading_month == target_month)
    growth_rates = materialize(
        valid_readings(profiles)
        .filter(reading_month <= target_month)
        .groupBy("account_id")
        .agg(start.alias("start"), end.alias("end"))
        .filter((F.col("start") > 0) & F.col("end").isNotNull())
        .join(active_accounts(accounts), "account_id", "left_semi")
        .select(
            "account_id",
            audience_tier("start").alias("tier"),
            (count_difference("end", "start") / F.col("start")).alias("growth"),
        )
    )
    distribution = value_distribution(growth_rates, ["tier"], "growth")
    # Small enough to broadcast: one row per tier (the number of digits in a follower count).
    medians = F.broadcast(
        distribution.groupBy("tier").agg(median("growth").alias("tier_median"))
    )
    percent_rank = F.col("below") / F.greatest(F.col("total") - 1, F.lit(1))
    return (
        salted_join(
            growth_rates, distribution, ["tier", "growth"], spread_by="account_id"
        )
        .join(medians, "tier")
        .select(
            "account_id",
            "tier",
            "growth",
            "tier_median",
            percent_rank.alias("share_beaten"),
        )
    )
