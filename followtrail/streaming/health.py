"""Fetch health metrics aggregated over sliding windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followtrail.ingest.extract import HTTP_ERROR, is_ok, with_profile
from followtrail.sources.store import Transaction, Store
from followtrail.sources.tables import Table
from followtrail.streaming.runner import apply_deduplicated

WINDOW_DURATION = "1 hour"
SLIDE_DURATION = "15 minutes"

FETCH_HEALTH = Table(
    "fetch_health",
    {
        "window_start": "timestamp_ntz",
        "responses": "bigint",
        "ok_responses": "bigint",
        "http_errors": "bigint",
        "bad_bodies": "bigint",
        "failure_rate": "double",
    },
)
SEEN_RESPONSES = Table(
    "counted_responses",
    {"response_id": "bigint", "fetched_at": "timestamp_ntz"},
    by_day_of="fetched_at",
)

_COUNT_COLUMNS = ["responses", "ok_responses", "http_errors", "bad_bodies"]


def _count_by_window(outcomes: DataFrame) -> DataFrame:
    is_http_error = F.col("outcome") == HTTP_ERROR
    return (
        outcomes.groupBy(F.window("fetched_at", WINDOW_DURATION, SLIDE_DURATION))
        .agg(
            F.count("*").alias("responses"),
            F.count_if(is_ok()).alias("ok_responses"),
            F.count_if(is_http_error).alias("http_errors"),
            F.count_if(~is_ok() & ~is_http_error).alias("bad_bodies"),
        )
        .select(F.col("window.start").alias("window_start"), *_COUNT_COLUMNS)
    )


def _merge_outcomes(draft: Transaction, outcomes: DataFrame) -> None:
    """Add new outcomes to the stored window counts.

    The table has only one row per 15 minutes, so it is overwritten in full.
    """
    failures = F.col("responses") - F.col("ok_responses")
    totals = (
        draft.read(FETCH_HEALTH)
        .unionByName(_count_by_window(outcomes), allowMissingColumns=True)
        .groupBy("window_start")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        .withColumn("failure_rate", failures / F.col("responses"))
    )
    draft.replace(FETCH_HEALTH, totals)


def stream_health(store: Store, responses: DataFrame) -> None:
    """Update the counts for each one-hour sliding window from deduplicated responses."""
    parsed_responses = with_profile(responses.dropna(subset="fetched_at"))
    outcomes = parsed_responses.select("response_id", "fetched_at", "outcome")
    apply_deduplicated(outcomes, store, "health", _merge_outcomes, SEEN_RESPONSES)
