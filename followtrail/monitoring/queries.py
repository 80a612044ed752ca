"""Monitoring queries over a data directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from followtrail import defaults
from followtrail.monitoring import calls, deliveries, drift, failures, runs
from followtrail.registry.batches import load_batches, read_entries
from followtrail.sources.datasets import load
from followtrail.sources.scratch import materialize
from followtrail.sources.tables import (
    ACCOUNTS,
    CALL_DELIVERIES,
    FETCH_CALLS,
    PROFILES,
    RESPONSE_DELIVERIES,
    RESPONSES,
    SCRAPE_RUNS,
)


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the results of each scrape run."""
    return runs.run_report(
        load(spark, data_dir, SCRAPE_RUNS),
        load(spark, data_dir, RESPONSES),
        load(spark, data_dir, PROFILES),
    )


def snapshot_coverage(
    spark: SparkSession, data_dir: str, *, until: datetime = defaults.REPORT_TIME
) -> DataFrame:
    """Report how many of each active account's expected runs produced a snapshot."""
    return runs.snapshot_coverage(
        load(spark, data_dir, ACCOUNTS),
        load(spark, data_dir, PROFILES),
        load(spark, data_dir, SCRAPE_RUNS),
        until,
    )


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive fetch failures per username."""
    return failures.failure_streaks(load(spark, data_dir, RESPONSES))


def retry_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retry success rates by failure type and delay, to show which are worth the cost."""
    return failures.retry_yield(load(spark, data_dir, RESPONSES))


def vendor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which most calls failed, across all usernames."""
    return failures.vendor_outages(load(spark, data_dir, RESPONSES))


def sample_failed_responses(
    spark: SparkSession, data_dir: str, *, per_outcome: int = 20, seed: int = 0
) -> DataFrame:
    """Return a random sample of failed responses, stratified by outcome."""
    return failures.sample_failures(load(spark, data_dir, RESPONSES), per_outcome, seed)


def fetch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily response latency and the number of calls that timed out."""
    return calls.fetch_latency(
        load(spark, data_dir, FETCH_CALLS), load(spark, data_dir, RESPONSES)
    )


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery delays for responses and calls, and how many a watermark would drop."""
    timed_deliveries = [
        deliveries.timed_deliveries(
            load(spark, data_dir, delivery_log), load(spark, data_dir, table), table
        )
        for delivery_log, table in (
            (RESPONSE_DELIVERIES, RESPONSES),
            (CALL_DELIVERIES, FETCH_CALLS),
        )
    ]
    return deliveries.delivery_delays(DataFrame.union(*timed_deliveries))


def vendor_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count paid calls by day and origin, with subtotals and the number of repeat calls."""
    fetch_calls = load(spark, data_dir, FETCH_CALLS)
    return calls.vendor_usage(fetch_calls, load(spark, data_dir, SCRAPE_RUNS))


def untracked_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find calls for usernames that were not tracked at the time of the call."""
    return calls.untracked_calls(
        load(spark, data_dir, FETCH_CALLS),
        load(spark, data_dir, ACCOUNTS),
        materialize(read_entries(load_batches(spark, data_dir))),
    )


def approx_heavy_usernames(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: usernames that account for a large share of each day's calls."""
    return calls.find_heavy_hitters(load(spark, data_dir, FETCH_CALLS), share)


def follow_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every counter in the responses whose key contains "follow"."""
    return drift.follow_key_audit(load(spark, data_dir, RESPONSES))


def response_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and JSON types in the vendor's user object, and when each was seen."""
    return drift.schema_drift(load(spark, data_dir, RESPONSES))
