"""Scrape run metrics and snapshot coverage. A run lasts until the next one is triggered."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from followtrail.functions.time import MICROSECOND, truncate_to_day, timestamp_literal
from followtrail.ingest.extract import is_ok, get_response_outcomes
from followtrail.operators.ordered import with_global_row_number
from followtrail.operators.skew import salted_join
from followtrail.registry.accounts import is_active
from followtrail.sources.scratch import materialize


class RunCalendar:
    """Maps timestamps to runs using an equi-join on the day."""

    def __init__(self, runs: DataFrame) -> None:
        order_by = ["triggered_at", "run_id"]
        numbered_runs = with_global_row_number(
            runs.select(order_by), order_by, "run_number"
        )
        end_times = numbered_runs.select(
            (F.col("run_number") - 1).alias("run_number"),
            F.col("triggered_at").alias("ends_at"),
        )
        days = F.sequence(
            truncate_to_day("triggered_at"),
            truncate_to_day(F.coalesce("ends_at", "triggered_at")),
        )
        run_intervals = numbered_runs.join(end_times, "run_number", "left")
        self._run_days = materialize(
            run_intervals.withColumn("run_day", F.explode(days))
        )
        self._last_day = self._run_days.agg(F.max("run_day")).first()[0]

    def with_run(self, rows: DataFrame, time_col: str) -> DataFrame:
        """Add `run_id` and `run_number`, dropping rows that have no timestamp or predate all runs."""
        # The last run is open-ended, so clamp later days to its start day.
        day = F.least(truncate_to_day(time_col), F.lit(self._last_day))
        with_run_day = rows.filter(F.col(time_col).isNotNull()).withColumn(
            "run_day", day
        )
        candidates = salted_join(
            with_run_day, self._run_days, ["run_day"], spread_by=time_col
        )
        has_started = F.col("triggered_at") <= F.col(time_col)
        has_ended = F.coalesce(F.col("ends_at") <= F.col(time_col), F.lit(False))
        matched = candidates.filter(has_started & ~has_ended)
        return matched.select(*rows.columns, "run_id", "run_number")


def run_report(runs: DataFrame, responses: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count snapshots, responses and usernames with only failures per run, with its last activity."""
    calendar = RunCalendar(runs)
    snapshot_stats = (
        calendar.with_run(profiles, "checked_at")
        .groupBy("run_id")
        .agg(F.count("*").alias("snapshots"), F.max("checked_at").alias("checked_at"))
    )
    response_stats = (
        calendar.with_run(get_response_outcomes(responses), "fetched_at")
        .groupBy("run_id", "username")
        .agg(
            F.count("*").alias("responses"),
            F.count_if(is_ok()).alias("ok_responses"),
            F.max("fetched_at").alias("fetched_at"),
        )
        .groupBy("run_id")
        .agg(
            F.sum("responses").alias("responses"),
            F.sum("ok_responses").alias("ok_responses"),
            F.count_if(F.col("ok_responses") == 0).alias("failed_usernames"),
            F.max("fetched_at").alias("fetched_at"),
        )
    )
    count_columns = ["snapshots", "responses", "ok_responses", "failed_usernames"]
    last_activity = F.greatest("checked_at", "fetched_at").alias("last_activity")
    return (
        runs.join(snapshot_stats, "run_id", "left")
        .join(response_stats, "run_id", "left")
        .select("run_id", "triggered_at", *count_columns, last_activity)
        .fillna(0, count_columns)
    )


def snapshot_coverage(
    accounts: DataFrame, profiles: DataFrame, runs: DataFrame, until: datetime
) -> DataFrame:
    """Compute expected runs, runs with a snapshot and the longest gap for each active account.

    An account's expected runs form a contiguous range of run numbers, so gaps can be derived from
    the covered run numbers without a cross join of accounts and runs.
    """
    calendar = RunCalendar(runs)
    last_due_run = F.lit(
        runs.filter(F.col("triggered_at") < timestamp_literal(until)).count()
    )
    run_offsets = _count_runs_before_registration(
        accounts.filter(is_active()), calendar, last_due_run
    )
    account_window = Window.partitionBy("account_id").orderBy("run_number")
    previous_run = F.coalesce(F.lag("run_number").over(account_window), "runs_before")
    coverage = (
        calendar.with_run(profiles, "checked_at")
        .select("account_id", "run_number")
        .distinct()
        .join(run_offsets, "account_id")
        .filter(
            (F.col("run_number") > F.col("runs_before"))
            & (F.col("run_number") <= last_due_run)
        )
        .withColumn("gap", F.col("run_number") - previous_run - 1)
        .groupBy("account_id")
        .agg(
            F.count("*").alias("n"),
            F.max("gap").alias("gap"),
            F.max("run_number").alias("last"),
        )
    )
    return run_offsets.join(coverage, "account_id", "left").select(
        "account_id",
        (last_due_run - F.col("runs_before")).alias("runs_due"),
        F.coalesce("n", F.lit(0)).alias("runs_covered"),
        F.greatest("gap", last_due_run - F.coalesce("last", "runs_before")).alias(
            "longest_gap"
        ),
    )


def _count_runs_before_registration(
    accounts: DataFrame, calendar: RunCalendar, last_due_run: Column
) -> DataFrame:
    """Count the runs triggered before each account was registered, capped at `last_due_run`."""
    just_before_creation = (F.col("created_at") - F.lit(MICROSECOND)).alias("eve")
    prior_runs = calendar.with_run(accounts.select("id", just_before_creation), "eve")
    runs_before = F.least(F.coalesce("run_number", F.lit(0)), last_due_run)
    return accounts.join(prior_runs, "id", "left").select(
        F.col("id").alias("account_id"), runs_before.alias("runs_before")
    )
