"""Reconstruct account status history (SCD Type 2), since the registry overwrites statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followtrail.operators.ordered import (
    with_window_columns,
    next_row,
    previous_row,
    row_number,
)
from followtrail.operators.skew import salted_join
from followtrail.registry.accounts import max_account_id
from followtrail.registry.batches import ENTRY_ORDER, valid_entries
from followtrail.registry.upsert import deduplicate_entries, build_new_accounts
from followtrail.sources.scratch import materialize


def _periods_by_name(entries: DataFrame) -> DataFrame:
    """Build status periods from each username's entries, numbered from 1 in `step`."""
    valid = valid_entries(entries)
    with_previous_status = with_window_columns(
        valid, ["username"], ENTRY_ORDER, before=previous_row("status")
    )
    status_changes = with_previous_status.filter(
        ~F.col("before").eqNullSafe(F.struct("status"))
    )
    periods = with_window_columns(
        status_changes,
        ["username"],
        ENTRY_ORDER,
        sized_like=valid,
        step=row_number(),
        after=next_row("received_at"),
    )
    return periods.select(
        "username",
        "step",
        "status",
        F.col("received_at").alias("valid_from"),
        F.col("after.received_at").alias("valid_to"),
    )


def _initial_periods(accounts: DataFrame, periods: DataFrame) -> DataFrame:
    """Return each existing account's initial status period.

    If the username's first entry period has the same status, the two merge and `absorbs` is true.
    """
    first_entry_periods = periods.filter(F.col("step") == 1).select(
        "username", F.struct("status", "valid_from", "valid_to").alias("opener")
    )
    has_same_status = F.col("opener.status").eqNullSafe(F.col("status"))
    valid_to = F.when(has_same_status, F.col("opener.valid_to")).otherwise(
        F.col("opener.valid_from")
    )
    return salted_join(
        accounts, first_entry_periods, ["username"], "left", spread_by="id"
    ).select(
        F.col("id").alias("account_id"),
        F.lit(1).cast("bigint").alias("version"),
        "username",
        "status",
        F.lit(None).cast("timestamp_ntz").alias("valid_from"),
        valid_to.alias("valid_to"),
        has_same_status.alias("absorbs"),
    )


def status_history(accounts: DataFrame, entries: DataFrame) -> DataFrame:
    """Return one row per account and period of unchanged status. Null bounds are open-ended.

    `entries` is read several times.
    """
    periods = materialize(_periods_by_name(entries))
    initial_periods = _initial_periods(accounts, periods)
    new_accounts = build_new_accounts(
        accounts, deduplicate_entries(entries), max_account_id(accounts)
    )
    version_offsets = initial_periods.select(
        "account_id",
        "username",
        F.col("version").alias("versions_before"),
        F.col("absorbs").cast("int").alias("steps_absorbed"),
    ).union(new_accounts.select("id", "username", F.lit(0), F.lit(0)))
    later_versions = (
        salted_join(periods, version_offsets, ["username"], spread_by="step")
        .filter(F.col("step") > F.col("steps_absorbed"))
        .withColumn(
            "version",
            F.col("versions_before") + F.col("step") - F.col("steps_absorbed"),
        )
    )
    initial_versions = initial_periods.drop("absorbs")
    return initial_versions.unionByName(later_versions.select(initial_versions.columns))
