"""Versioning and change detection for each account's name, biography and picture."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followtrail.functions.text import strip_query_string
from followtrail.operators.asof import asof_join
from followtrail.operators.ordered import (
    group_sum,
    with_window_columns,
    last_known,
    next_row,
    previous_row,
    row_number,
)
from followtrail.sources.scratch import materialize
from followtrail.trends.readings import READING_ORDER, count_difference, valid_readings

FIELDS = ["full_name", "biography", "picture"]
IMPACT_SPAN = timedelta(days=7)
MAX_READING_AGE = timedelta(hours=48)

_CHANGE_COLUMNS = ["snapshot_id", "field", "account_id", "changed_at"]


def _select_profile_content(profiles: DataFrame) -> DataFrame:
    valid_snapshots = profiles.dropna(subset=["account_id", "checked_at"])
    normalized = valid_snapshots.withColumn(
        "picture", strip_query_string("profile_pic_url")
    )
    return normalized.select("account_id", *READING_ORDER, *FIELDS)


def profile_versions(profiles: DataFrame) -> DataFrame:
    """Collapse consecutive snapshots with identical content into SCD Type 2 versions."""
    with_previous = with_window_columns(
        _select_profile_content(profiles),
        ["account_id"],
        READING_ORDER,
        before=previous_row(*FIELDS),
        position=row_number(),
        history_size=group_sum(F.lit(1)),
    )
    version_starts = with_previous.filter(
        ~F.col("before").eqNullSafe(F.struct(*FIELDS))
    ).drop("before")
    versions = with_window_columns(
        materialize(version_starts),
        ["account_id"],
        ["position"],
        version=row_number(),
        after=next_row("checked_at", "position"),
    )
    end_position = F.coalesce("after.position", F.col("history_size") + 1)
    return versions.select(
        "account_id",
        "version",
        *FIELDS,
        F.col("checked_at").alias("valid_from"),
        F.col("after.checked_at").alias("valid_to"),
        (end_position - F.col("position")).alias("snapshots"),
    )


def _get_changed_snapshots(profiles: DataFrame) -> DataFrame:
    """Return snapshots with at least one changed field, each with an array of its `changes`."""
    normalized = _select_profile_content(profiles).withColumns(
        {name: F.nullif(name, F.lit("")) for name in FIELDS}
    )
    previous_values = {f"old_{name}": last_known(name) for name in FIELDS}
    has_changed = {name: F.col(name) != F.col(f"old_{name}") for name in FIELDS}
    changes = [
        F.when(
            has_changed[name],
            F.struct(
                F.lit(name).alias("field"),
                F.col(f"old_{name}").alias("old_value"),
                F.col(name).alias("new_value"),
            ),
        )
        for name in FIELDS
    ]
    return (
        with_window_columns(
            normalized, ["account_id"], READING_ORDER, **previous_values
        )
        .filter(reduce(or_, has_changed.values()))
        .select(
            F.col("id").alias("snapshot_id"),
            "account_id",
            F.col("checked_at").alias("changed_at"),
            F.array_compact(F.array(*changes)).alias("changes"),
        )
    )


def profile_changes(profiles: DataFrame) -> DataFrame:
    """Return one row per changed field.

    Null and empty values indicate an incomplete fetch and do not count as changes.
    """
    changes = _get_changed_snapshots(profiles).select("*", F.inline("changes"))
    return changes.select(*_CHANGE_COLUMNS, "old_value", "new_value")


def compute_change_impact(
    profiles: DataFrame, span: timedelta = IMPACT_SPAN
) -> DataFrame:
    """Compute the follower gain over `span` before and after each change.

    A gain is null if either follower count is missing or stale.
    """
    changed_snapshots = _get_changed_snapshots(profiles).withColumn(
        "changes", F.col("changes.field")
    )
    lookup_times = (
        materialize(changed_snapshots)
        .withColumn("spans_later", F.explode(F.lit([-1, 0, 1])))
        .withColumn("at", F.col("changed_at") + F.lit(span) * F.col("spans_later"))
    )
    is_fresh = F.col("match.checked_at") >= F.col("at") - F.lit(MAX_READING_AGE)
    count_before, count_at_change, count_after = (
        F.max(
            F.when(
                is_fresh & (F.col("spans_later") == offset),
                F.col("match.follower_count"),
            )
        )
        for offset in (-1, 0, 1)
    )
    return (
        asof_join(
            lookup_times, valid_readings(profiles), ["account_id"], "at", "checked_at"
        )
        .groupBy(changed_snapshots.columns)
        .agg(
            count_difference(count_at_change, count_before).alias("gain_before"),
            count_difference(count_after, count_at_change).alias("gain_after"),
        )
        .withColumn("field", F.explode("changes"))
        .select(*_CHANGE_COLUMNS, "gain_before", "gain_after")
    )
