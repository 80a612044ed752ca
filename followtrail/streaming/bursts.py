"""Sessionize vendor calls into bursts per username to detect retries and overlapping runs.

Spark's session windows only emit a session once a watermark has closed it, and they process each
username in a single task. Instead, calls are pre-aggregated into one span per username and time
bucket, then merged with the stored bursts. This keeps open bursts visible and lets a late-arriving
call merge two existing bursts.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from followtrail.functions.time import time_bucket_index
from followtrail.sources.store import (
    Transaction,
    Store,
    Version,
    collect_day_partitions,
)
from followtrail.sources.tables import Table
from followtrail.streaming.runner import apply_deduplicated

MAX_GAP = timedelta(minutes=10)

# Single calls are stored too, because a later call may turn them into a burst.
CALL_SPANS = Table(
    "call_spans",
    {
        "username": "string",
        "started_at": "timestamp_ntz",
        "ended_at": "timestamp_ntz",
        "calls": "bigint",
    },
    by_day_of="ended_at",
)
SEEN_CALLS = Table(
    "grouped_calls",
    {"call_id": "bigint", "sent_at": "timestamp_ntz"},
    by_day_of="sent_at",
)


def _aggregate_call_spans(calls: DataFrame) -> DataFrame:
    by_bucket = calls.groupBy("username", time_bucket_index("sent_at", MAX_GAP))
    return by_bucket.agg(
        F.min("sent_at").alias("started_at"),
        F.max("sent_at").alias("ended_at"),
        F.count("*").alias("calls"),
    ).select(CALL_SPANS.columns)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge spans at most `MAX_GAP` apart. Each username has at most two spans per time bucket."""
    window = Window.partitionBy("username").orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "is_apart", F.col("started_at") > max_previous_end + F.lit(MAX_GAP)
        )
        .withColumn("burst", F.count_if("is_apart").over(window))
        .groupBy("username", "burst")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("calls").alias("calls"),
        )
    )


def _merge_calls(draft: Transaction, calls: DataFrame) -> None:
    """Merge new calls into the stored spans.

    A day partition is rewritten only if it has a span within `MAX_GAP` of the time range of that
    username's new calls.
    """
    if not (
        lookback_days := collect_day_partitions(
            calls, F.col("sent_at") - F.lit(MAX_GAP)
        )
    ):
        return
    time_bounds = calls.groupBy("username").agg(
        (F.min("sent_at") - F.lit(MAX_GAP)).alias("earliest"),
        (F.max("sent_at") + F.lit(MAX_GAP)).alias("latest"),
    )
    days = {day for day in draft.days(CALL_SPANS) if day >= min(lookback_days)}
    if days:
        candidates = draft.read(CALL_SPANS, days).join(time_bounds, "username")
        days = collect_day_partitions(
            candidates.filter("ended_at >= earliest AND started_at <= latest"),
            "ended_at",
        )
    spans = draft.read(CALL_SPANS, days).unionByName(_aggregate_call_spans(calls))
    draft.replace_days(CALL_SPANS, days, _merge_spans(spans))


def stream_bursts(store: Store, calls: DataFrame) -> None:
    """Update the stored bursts incrementally as calls arrive."""
    apply_deduplicated(calls.drop("run_id"), store, "bursts", _merge_calls, SEEN_CALLS)


def read_bursts(version: Version) -> DataFrame:
    """Return bursts of at least two calls, including bursts that are still open."""
    return version.read(CALL_SPANS).filter(F.col("calls") >= 2)
