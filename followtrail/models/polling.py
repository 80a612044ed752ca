"""Allocate a daily budget of vendor calls across the active accounts.

An account fetched f times a day has an average staleness of its rate of change divided by 2f. For
a fixed budget, total staleness is minimized when f is proportional to the square root of that rate.
Rates are weighted by audience size, and calls are discounted by their probability of success.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followtrail.functions.text import strip_query_string
from followtrail.functions.time import truncate_to_day, timestamp_literal
from followtrail.models.fetch_failure import (
    aggregate_failure_counts,
    fit_prior,
    with_failure_probability,
)
from followtrail.operators.keyed import last_per_group
from followtrail.operators.skew import salted_join
from followtrail.registry.accounts import active_accounts
from followtrail.sources.scratch import materialize
from followtrail.trends.readings import READING_ORDER, account_period_window

DEFAULT_CALLS_PER_ACCOUNT = 0.5
MAX_POLL_INTERVAL_DAYS = 14

# Change is measured as the relative change in follower count. An edit to the name, biography or
# picture counts as a 2% change, and each follower count change is capped at 10%.
_EDIT_WEIGHT = 0.02
_MAX_RELATIVE_CHANGE = 0.1
# Weight of the global rate as a prior, in equivalent days of an account's own history.
_PRIOR_DAYS = 7
_MIN_RATE = 1e-6


def observed_change(profiles: DataFrame) -> DataFrame:
    """Return each account's total `change`, observation span in `days` and latest `followers`."""
    text_cols = [
        F.col("full_name"),
        F.col("biography"),
        strip_query_string("profile_pic_url"),
    ]
    hashes = {
        f"text_{n}": F.when(text != "", F.xxhash64(text))
        for n, text in enumerate(text_cols)
    }
    valid_profiles = profiles.filter(
        F.col("checked_at").isNotNull() & (F.col("follower_count") >= 0)
    )
    snapshots = valid_profiles.withColumns(
        {"day": truncate_to_day("checked_at"), **hashes}
    ).select("account_id", "day", *READING_ORDER, "follower_count", *hashes)
    log_count = F.log1p("follower_count")
    log_change = F.abs(
        log_count
        - F.coalesce(F.lag(log_count).over(account_period_window()), log_count)
    )
    edits = sum(
        F.when(F.col(name) != F.lag(name).over(account_period_window()), 1).otherwise(0)
        for name in hashes
    )
    return (
        last_per_group(snapshots, ["account_id", "day"], READING_ORDER)
        .withColumn(
            "change",
            F.least(log_change, F.lit(_MAX_RELATIVE_CHANGE)) + edits * _EDIT_WEIGHT,
        )
        .groupBy("account_id")
        .agg(
            F.sum("change").alias("change"),
            F.datediff(F.max("day"), F.min("day")).alias("days"),
            F.max_by("follower_count", "day").alias("followers"),
        )
    )


def _compute_priorities(
    accounts: DataFrame, profiles: DataFrame, responses: DataFrame, now: datetime
) -> DataFrame:
    failure_counts = aggregate_failure_counts(responses, now)
    history = profiles.filter(F.col("checked_at") <= timestamp_literal(now))
    success_probabilities = with_failure_probability(failure_counts).select(
        "username", (1 - F.col("failure_chance")).alias("success_chance")
    )
    active = active_accounts(accounts)
    stats = materialize(
        salted_join(
            active, success_probabilities, ["username"], "left", spread_by="account_id"
        )
        .join(observed_change(history), "account_id", "left")
        .fillna({"change": 0.0, "days": 0, "followers": 0})
        .fillna({"success_chance": 1 - fit_prior(failure_counts)[0]})
    )
    global_rate = (
        stats.agg(F.try_divide(F.sum("change"), F.sum("days"))).first()[0] or _MIN_RATE
    )
    rate = (F.col("change") + _PRIOR_DAYS * global_rate) / (F.col("days") + _PRIOR_DAYS)
    priority = F.col("success_chance") * F.sqrt(
        rate * F.log10(F.col("followers") + 10.0)
    )
    return stats.withColumns({"daily_change": rate, "priority": priority})


def build_poll_schedule(
    accounts: DataFrame,
    profiles: DataFrame,
    responses: DataFrame,
    now: datetime,
    daily_calls: float | None = None,
) -> DataFrame:
    """Compute each active account's polling rate from `now` on. The rates sum to `daily_calls`.

    Every account is fetched at least every `MAX_POLL_INTERVAL_DAYS` days if the budget allows.
    First fetches are staggered across each account's interval to balance the load from the start.
    """
    if daily_calls is not None and daily_calls <= 0:
        raise ValueError("daily_calls must be positive")
    priorities = _compute_priorities(accounts, profiles, responses, now)
    num_accounts, total_priority = priorities.agg(
        F.greatest(F.count("*"), F.lit(1)), F.sum("priority")
    ).first()
    budget = daily_calls or DEFAULT_CALLS_PER_ACCOUNT * num_accounts
    min_calls_per_day = min(1 / MAX_POLL_INTERVAL_DAYS, budget / num_accounts)
    share = (
        F.col("priority") / total_priority
        if total_priority
        else F.lit(1 / num_accounts)
    )
    calls_per_day = (
        min_calls_per_day + (budget - min_calls_per_day * num_accounts) * share
    )
    jitter = F.pmod(F.xxhash64("account_id"), F.lit(10_000)) / 10_000
    initial_delay = F.lit(timedelta(minutes=1)) * F.floor(
        jitter * 24 * 60 / calls_per_day
    )
    return priorities.select(
        "account_id",
        "username",
        "daily_change",
        "success_chance",
        calls_per_day.alias("calls_per_day"),
        (24 / calls_per_day).alias("interval_hours"),
        (timestamp_literal(now) + initial_delay).alias("next_fetch_at"),
    )
