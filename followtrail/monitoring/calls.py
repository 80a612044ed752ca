"""Metrics from the log of paid vendor calls: latency, usage and wasted calls."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from followtrail.functions.time import MICROSECOND, truncate_to_day, micros_between
from followtrail.operators.asof import asof_join
from followtrail.operators.ranks import value_distribution, percentile
from followtrail.operators.skew import salted_join
from followtrail.registry.accounts import is_active
from followtrail.registry.batches import ENTRY_ORDER, valid_entries

CALL_TIMEOUT = timedelta(seconds=30)
ALL = "all"


def fetch_latency(
    calls: DataFrame, responses: DataFrame, timeout: timedelta = CALL_TIMEOUT
) -> DataFrame:
    """Compute daily counts of sent and answered calls, and exact latency percentiles.

    Responses have no call ID, so each call is matched to the next response for its username.
    """
    response_times = responses.filter(F.col("fetched_at").isNotNull()).select(
        "username", "fetched_at"
    )
    distinct_calls = calls.select("call_id", "username", "sent_at").distinct()
    calls_with_responses = asof_join(
        distinct_calls,
        response_times.distinct(),
        ["username"],
        "sent_at",
        "fetched_at",
        forward=True,
        sized_like=calls.select("username").union(response_times.select("username")),
    )
    latency = micros_between("sent_at", "match.fetched_at")
    latencies = calls_with_responses.select(
        truncate_to_day("sent_at").alias("day"),
        F.when(latency <= timeout // MICROSECOND, latency).alias("wait"),
    )
    return (
        value_distribution(latencies, ["day"], "wait")
        .groupBy("day")
        .agg(
            F.sum("occurrences").alias("calls"),
            F.max("total").alias("answered"),
            percentile("wait", 50).alias("p50_us"),
            percentile("wait", 95).alias("p95_us"),
            F.max("wait").alias("max_us"),
        )
    )


def vendor_usage(calls: DataFrame, runs: DataFrame) -> DataFrame:
    """Count calls, repeat calls and usernames by day and origin, with subtotals under `all`.

    Every call for a username after its first of the day is a repeat, regardless of origin. Calls
    are pre-aggregated by username, day and origin and then repartitioned by username, so each
    username's repeats and subtotals need no further shuffle.
    """
    origin = (
        F.when(F.col("run_id").isNull(), "on_demand")
        .when(F.col("started_by").isin("cron", "manual"), F.col("started_by"))
        .otherwise("unknown")
    )
    has_first_call = F.col("first") == F.min("first").over(
        Window.partitionBy("username", "day")
    )
    calls_with_runs = salted_join(
        calls.distinct(),
        runs,
        ["run_id"],
        "left",
        spread_by="call_id",
        sized_like=calls,
    )
    by_username = (
        calls_with_runs.withColumns(
            {"day": truncate_to_day("sent_at").cast("string"), "origin": origin}
        )
        .groupBy("username", "day", "origin")
        .agg(
            F.count("*").alias("calls"),
            F.min(F.struct("sent_at", "call_id")).alias("first"),
        )
        .repartition("username")
        .withColumn("repeats", F.col("calls") - has_first_call.cast("int"))
    )
    with_subtotals = (
        by_username.withColumn("day", F.explode(F.array("day", F.lit(ALL))))
        .withColumn("origin", F.explode(F.array("origin", F.lit(ALL))))
        .groupBy("username", "day", "origin")
        .agg(F.sum("calls").alias("calls"), F.sum("repeats").alias("repeats"))
    )
    # A row of zero counts guarantees a grand total even when there are no calls.
    zero_row = calls.sparkSession.range(1).withColumns(
        {
            "day": F.lit(ALL),
            "origin": F.lit(ALL),
            "calls": F.lit(0),
            "repeats": F.lit(0),
        }
    )
    return (
        with_subtotals.unionByName(zero_row, allowMissingColumns=True)
        .groupBy("day", "origin")
        .agg(
            F.sum("calls").alias("calls"),
            F.sum("repeats").alias("repeat_calls"),
            F.count("username").alias("usernames"),
        )
    )


def untracked_calls(
    calls: DataFrame, accounts: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return the calls whose username had no active account when they were sent.

    An entry sets the status of all accounts with its username, so the latest entry before a call
    applies, falling back to the stored registry if there is none. `entries` is read several times.
    """
    initial_statuses = accounts.groupBy("username").agg(
        F.bool_or(is_active()).alias("tracked")
    )
    status_updates = valid_entries(entries).select(
        "username", *ENTRY_ORDER, is_active().alias("tracked")
    )
    calls_with_status = asof_join(
        calls.select("call_id", "username", "sent_at").distinct(),
        status_updates.unionByName(initial_statuses, allowMissingColumns=True),
        ["username"],
        "sent_at",
        "received_at",
        sized_like=calls.select("username").union(status_updates.select("username")),
    )
    reason = F.when(F.col("match").isNull(), "unregistered").otherwise("not_active")
    return calls_with_status.filter(~F.col("match.tracked").eqNullSafe(True)).select(
        "call_id", "username", "sent_at", reason.alias("reason")
    )


def find_heavy_hitters(calls: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find usernames with at least `min_share` of a day's calls, using a frequent-items sketch.

    The sketch's error is under a tenth of `min_share`, so a threshold of `0.75 * min_share` keeps
    every username that reaches `min_share` and none that is below half of it.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(40 / min_share)
    return (
        calls.select("call_id", "username", truncate_to_day("sent_at").alias("day"))
        .distinct()
        .groupBy("day")
        .agg(
            F.expr(f"approx_top_k(username, {top_k}, {max_items_tracked})").alias(
                "top"
            ),
            F.count("*").alias("day_calls"),
        )
        .select(
            "day", F.inline("top").alias("username", "estimated_calls"), "day_calls"
        )
        .filter(F.col("estimated_calls") >= 0.75 * min_share * F.col("day_calls"))
    )
