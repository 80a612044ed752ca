"""Exact ranks and quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followtrail.operators.ordered import group_sum, with_window_columns, running_sum
from followtrail.sources.scratch import materialize


def value_distribution(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return a cumulative frequency table with one row per group and distinct value.

    `occurrences` counts the rows with that value, `below` the rows with a smaller value, and
    `total` the group's non-null values. Nulls get a row but are excluded from `below` and `total`.
    """
    counts = materialize(
        df.groupBy(*keys, value_col).agg(F.count("*").alias("occurrences"))
    )
    weight = F.when(F.col(value_col).isNotNull(), F.col("occurrences")).otherwise(0)
    cumulative = with_window_columns(
        counts, keys, [value_col], below=running_sum(weight), total=group_sum(weight)
    )
    return cumulative.withColumn("below", F.col("below") - weight)


def value_at_position(value_col: str, position: Column) -> Column:
    """Aggregate a `value_distribution` to the value at a 1-based position in ascending order."""
    return F.max(F.when(F.col("below") < position, F.col(value_col)))


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate a `value_distribution` to its nearest-rank percentile."""
    return value_at_position(value_col, F.expr(f"(total * {percent:d} + 99) div 100"))


def median(value_col: str) -> Column:
    """Aggregate a `value_distribution` to its middle value, or the mean of the middle two."""
    lower = value_at_position(value_col, F.expr("(total + 1) div 2"))
    upper = value_at_position(value_col, F.expr("total div 2 + 1"))
    return (lower + upper) / 2
