"""Data quality checks for constraints that the history schema cannot enforce."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followtrail.functions.time import timestamp_literal, periods_between
from followtrail.operators.skew import salted_join
from followtrail.registry.accounts import active_accounts


def find_orphan_snapshots(accounts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return snapshots whose `account_id` is not in the registry. A null `account_id` is valid."""
    account_snapshots = profiles.filter(F.col("account_id").isNotNull())
    account_ids = accounts.select(F.col("id").alias("account_id"))
    orphans = salted_join(
        account_snapshots, account_ids, ["account_id"], "left_anti", spread_by="id"
    )
    return orphans.select("id", "account_id", "follower_count", "checked_at")


def stale_accounts(
    accounts: DataFrame, profiles: DataFrame, now: datetime, max_age: timedelta
) -> DataFrame:
    """Return active accounts never checked or last checked over `max_age` ago, as of `now`."""
    last_checks = (
        profiles.filter(F.col("checked_at") <= timestamp_literal(now))
        .groupBy("account_id")
        .agg(F.max("checked_at").alias("last_checked_at"))
    )
    last_checked_at = F.col("last_checked_at")
    return (
        active_accounts(accounts)
        .join(last_checks, "account_id", "left")
        .filter(
            last_checked_at.isNull()
            | (last_checked_at < timestamp_literal(now - max_age))
        )
        .withColumn(
            "hours_behind",
            periods_between(
                last_checked_at, timestamp_literal(now), timedelta(hours=1)
            ),
        )
    )


def _is_blank(column: str) -> Column:
    return F.coalesce(column, F.lit("")) == ""


def _build_row_level_rules() -> dict[str, Column]:
    """Return the violation condition for each row-level rule."""
    return {
        "no_account": F.col("account_id").isNull(),
        "no_time": F.col("checked_at").isNull(),
        "no_count": F.col("follower_count").isNull(),
        "negative_count": F.col("follower_count") < 0,
        "no_picture": _is_blank("profile_pic_url"),
        "no_name": _is_blank("full_name"),
        "no_biography": _is_blank("biography"),
    }


def history_quality(accounts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return failing snapshot and account counts and the snapshot failure rate for each rule.

    All rules are counted in one pass: by account and timestamp, then by account, then overall.
    """
    registrations = accounts.select(F.col("id").alias("account_id"), "created_at")
    flags = [*_build_row_level_rules(), "before_registration"]
    rules = [*flags, "same_instant"]
    flagged = salted_join(
        profiles.withColumns(_build_row_level_rules()),
        registrations,
        ["account_id"],
        "left",
        spread_by="id",
    ).withColumn("before_registration", F.col("checked_at") < F.col("created_at"))
    has_complete_key = F.col("account_id").isNotNull() & F.col("checked_at").isNotNull()
    counts_by_account = (
        flagged.groupBy("account_id", "checked_at")
        .agg(
            F.count("*").alias("rows"),
            *(F.count_if(flag).alias(flag) for flag in flags),
        )
        .withColumn(
            "same_instant", F.when(has_complete_key, F.col("rows") - 1).otherwise(0)
        )
        .groupBy("account_id")
        .agg(*(F.sum(name).alias(name) for name in ["rows", *rules]))
    )
    rule_metrics = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.coalesce(F.sum(rule), F.lit(0)).alias("snapshots"),
            F.count_if((F.col(rule) > 0) & F.col("account_id").isNotNull()).alias(
                "accounts"
            ),
            (F.sum(rule) / F.sum("rows")).alias("share"),
        )
        for rule in rules
    ]
    return counts_by_account.agg(F.array(*rule_metrics).alias("findings")).select(
        F.inline("findings")
    )
