"""Fetch failure analysis: streaks, retry success rates, vendor outages and samples."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from followtrail.functions.time import time_bucket_index, time_bucket_start
from followtrail.ingest.extract import (
    OK,
    is_http_ok,
    is_ok,
    get_response_outcomes,
    with_profile,
)
from followtrail.operators.ordered import (
    with_window_columns,
    previous_row,
    running_count,
    with_global_row_number,
)
from followtrail.operators.skew import salted_join
from followtrail.sources.scratch import materialize

OUTAGE_SLOT = timedelta(minutes=10)
PREVIEW_LENGTH = 500
RETRY_WAITS = {
    "up_to_minute": timedelta(minutes=1),
    "up_to_hour": timedelta(hours=1),
    "up_to_day": timedelta(days=1),
}


def failure_streaks(responses: DataFrame, min_failures: int = 2) -> DataFrame:
    """Find streaks of consecutive failures per username, with the recovery time if there is one."""
    timestamped = responses.filter(F.col("fetched_at").isNotNull())
    with_success_count = with_window_columns(
        get_response_outcomes(timestamped),
        ["username"],
        ["fetched_at", "response_id"],
        sized_like=timestamped,
        successes=running_count(is_ok()),
    )
    # The success that ends a streak gets the same streak id as its failures.
    streak_id = F.col("successes") - is_ok().cast("int")
    failure = F.when(~is_ok(), F.struct("fetched_at", "response_id", "outcome"))
    return (
        with_success_count.groupBy("username", streak_id)
        .agg(
            F.min(failure).alias("first"),
            F.max(failure).alias("last"),
            F.count_if(~is_ok()).alias("failures"),
            F.max(F.when(is_ok(), F.col("fetched_at"))).alias("recovered_at"),
        )
        .filter(F.col("failures") >= min_failures)
        .select(
            F.col("first.response_id").alias("first_response_id"),
            "username",
            F.col("first.fetched_at").alias("started_at"),
            F.col("last.fetched_at").alias("ended_at"),
            "failures",
            F.col("last.outcome").alias("last_outcome"),
            "recovered_at",
        )
    )


def retry_yield(responses: DataFrame) -> DataFrame:
    """Compute the success rate of a username's next fetch, by failure type and retry delay."""
    timestamped = responses.filter(F.col("fetched_at").isNotNull())
    with_previous = with_window_columns(
        get_response_outcomes(timestamped),
        ["username"],
        ["fetched_at", "response_id"],
        sized_like=timestamped,
        before=previous_row("outcome", "fetched_at"),
    )
    retry_delay = F.col("fetched_at") - F.col("before.fetched_at")
    delay_bucket = F.coalesce(
        *(
            F.when(retry_delay <= F.lit(limit), label)
            for label, limit in RETRY_WAITS.items()
        ),
        F.lit("longer"),
    )
    return (
        with_previous.filter(F.col("before.outcome") != OK)
        .groupBy(F.col("before.outcome").alias("failure"), delay_bucket.alias("waited"))
        .agg(F.count("*").alias("retries"), F.count_if(is_ok()).alias("successes"))
        .withColumn("success_rate", F.col("successes") / F.col("retries"))
    )


def vendor_outages(
    responses: DataFrame, bucket_size: timedelta = OUTAGE_SLOT
) -> DataFrame:
    """Find periods of consecutive time buckets in which most responses were HTTP errors."""
    bucketed = responses.filter(F.col("fetched_at").isNotNull()).select(
        "response_id",
        "username",
        "http_status",
        time_bucket_index("fetched_at", bucket_size).alias("slot"),
    )
    response_counts = materialize(
        bucketed.distinct()
        .groupBy("slot", "username")
        .agg(F.count("*").alias("responses"), F.count_if(~is_http_ok()).alias("errors"))
    )
    bucket_status = response_counts.groupBy("slot").agg(
        (F.sum("errors") * 2 > F.sum("responses")).alias("bad")
    )
    # Gaps and islands: bucket index minus row number is constant across consecutive bad buckets.
    outages = with_global_row_number(
        bucket_status.filter("bad"), ["slot"], "position"
    ).select("slot", (F.col("slot") - F.col("position")).alias("outage"))
    return (
        salted_join(response_counts, outages, ["slot"], spread_by="username")
        .groupBy("outage")
        .agg(
            time_bucket_start(F.min("slot"), bucket_size).alias("started_at"),
            time_bucket_start(F.max("slot") + 1, bucket_size).alias("ended_at"),
            F.sum("responses").alias("responses"),
            F.sum("errors").alias("errors"),
            F.count_distinct(F.when(F.col("errors") > 0, F.col("username"))).alias(
                "usernames_hit"
            ),
        )
        .drop("outage")
    )


def sample_failures(responses: DataFrame, per_outcome: int, seed: int) -> DataFrame:
    """Sample failures uniformly within each outcome, with a body preview for manual inspection.

    Responses are ranked by a seeded hash of their id, so row order and duplicate deliveries do not
    affect the sample. Spark keeps only the lowest hashes in each task before the shuffle.
    """
    preview = F.substring("body", 1, PREVIEW_LENGTH).alias("preview")
    failures = materialize(
        with_profile(responses)
        .filter(~is_ok())
        .select("response_id", "outcome", "username", "http_status", preview)
        .distinct()
    )
    sample_hash = F.xxhash64(F.lit(seed), "response_id")
    sample_window = Window.partitionBy("outcome").orderBy(sample_hash, "response_id")
    group_sizes = failures.groupBy("outcome").agg(F.count("*").alias("group_size"))
    return (
        failures.withColumn("draw", F.row_number().over(sample_window))
        .filter(F.col("draw") <= per_outcome)
        .join(group_sizes, "outcome")
        .select(*failures.columns, "group_size")
    )
