"""Skew-tolerant window functions for groups of any size.

A standard window processes each group in a single task, which does not scale to a hot key or a
whole table. Such groups are range-partitioned into slices instead. The window is evaluated per
slice and combined with a carry value from the group's other slices, so the results are identical
to those of a standard window.

Spark sizes tasks by compressed bytes but sorts rows uncompressed, and the repeated strings in
history tables compress very well. Large tables are therefore repartitioned based on row count.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from followtrail.operators.skew import estimate_group_sizes
from followtrail.session import get_shuffle_partitions
from followtrail.sources.scratch import materialize

TASK_ROWS_SETTING = "spark.followtrail.windowTaskRows"
DEFAULT_TASK_ROWS = 250_000

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_FULL_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowMeasure:
    """A window function and the logic to merge its partial results across slices."""

    within: Callable[[WindowSpec], Column]
    """Evaluates the window function within one slice."""
    summary: Column
    """The aggregate that summarises a slice."""
    carry: Callable[[Column, WindowSpec], Column]
    """Computes a slice's carry value from the slice summaries of its group."""
    combine: Callable[[Column, Column], Column]
    """Combines the within-slice value and the carry value into the final result."""


def _add(within: Column, carried: Column) -> Column:
    return F.coalesce(within + carried, within, carried)


def _running_aggregate(
    aggregate: Callable[[Column | str], Column],
    value: Column | str,
    combine: Callable[[Column, Column], Column],
) -> WindowMeasure:
    return WindowMeasure(
        within=lambda window: aggregate(value).over(
            window.rowsBetween(*_CUMULATIVE_FRAME)
        ),
        summary=aggregate(value),
        carry=lambda summary, window: aggregate(summary).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=combine,
    )


def running_sum(value: Column | str) -> WindowMeasure:
    """Compute the sum up to and including the current row."""
    return _running_aggregate(F.sum, value, _add)


def running_count(condition: Column) -> WindowMeasure:
    """Count the rows that meet the condition, up to and including the current row."""
    return running_sum(F.when(condition, 1).otherwise(0))


def row_number() -> WindowMeasure:
    """Number the rows in each group, starting at 1."""
    return running_sum(F.lit(1))


def running_min(value: Column | str) -> WindowMeasure:
    """Compute the minimum up to and including the current row."""
    return _running_aggregate(F.min, value, F.least)


def running_max(value: Column | str) -> WindowMeasure:
    """Compute the maximum up to and including the current row."""
    return _running_aggregate(F.max, value, F.greatest)


def group_sum(value: Column | str) -> WindowMeasure:
    """Compute the sum over the whole group."""
    return WindowMeasure(
        within=lambda window: F.sum(value).over(window.rowsBetween(*_FULL_FRAME)),
        summary=F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(*_FULL_FRAME)
        ),
        combine=lambda _, carried: carried,
    )


def last_known(column: str) -> WindowMeasure:
    """Get the last non-null value before the current row."""
    return WindowMeasure(
        within=lambda window: F.last(column, True).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        summary=F.max_by(column, F.when(F.col(column).isNotNull(), F.col("_serial"))),
        carry=lambda summary, window: F.last(summary, True).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=F.coalesce,
    )


def previous_row(*columns: str) -> WindowMeasure:
    """Get a struct of the columns from the previous row (lag); null for the first row."""
    row = F.struct(*columns)
    return WindowMeasure(
        within=lambda window: F.lag(row).over(window),
        summary=F.max_by(row, "_serial"),
        carry=lambda summary, window: F.lag(summary).over(window),
        combine=F.coalesce,
    )


def next_row(*columns: str) -> WindowMeasure:
    """Get a struct of the columns from the next row (lead); null for the last row."""
    row = F.struct(*columns)
    return WindowMeasure(
        within=lambda window: F.lead(row).over(window),
        summary=F.min_by(row, "_serial"),
        carry=lambda summary, window: F.lead(summary).over(window),
        combine=F.coalesce,
    )


def with_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    sized_like: DataFrame | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, over a window partitioned by `keys` and sorted by `order_by`.

    `rows` is read more than once. If that is expensive, materialize it first or pass as
    `sized_like` a cheaper table with the same distribution of the keys, or of a prefix of them.
    """
    sizing_df = rows if sized_like is None else sized_like
    total_rows, hot_groups, hot_rows = estimate_group_sizes(
        sizing_df, [key for key in keys if key in sizing_df.columns]
    )
    num_tasks, num_hot_tasks = (
        _task_count(rows.sparkSession, n) for n in (total_rows - hot_rows, hot_rows)
    )
    window = Window.partitionBy(*keys).orderBy(*order_by)
    window_columns = {
        name: measure.within(window) for name, measure in measures.items()
    }
    non_skewed = rows if hot_groups is None else rows.filter(~hot_groups.includes)
    non_skewed = (
        non_skewed.repartition(num_tasks, *keys) if num_tasks else non_skewed
    ).withColumns(window_columns)
    if hot_groups is None:
        return non_skewed
    partitioned = _range_partition(
        rows.filter(hot_groups.includes), [*keys, *order_by], num_hot_tasks
    )
    return non_skewed.unionByName(
        _compute_across_slices(partitioned, keys, measures, num_hot_tasks)
    )


def with_global_row_number(
    rows: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number in the given order, without a single-partition sort."""
    partitioned = _range_partition(rows, order_by)
    slice_stats = (
        partitioned.groupBy("_slice").agg(F.min("_serial"), F.count("*")).collect()
    )
    stats_by_slice = {
        slice_id: (min_serial, size) for slice_id, min_serial, size in slice_stats
    }
    min_serials, sizes = zip(
        *(
            stats_by_slice.get(n, (0, 0))
            for n in range(max(stats_by_slice, default=0) + 1)
        )
    )
    offsets = [
        start - min_serial
        for start, min_serial in zip(accumulate(sizes, initial=1), min_serials)
    ]
    global_row_number = F.col("_serial") + F.lit(offsets)[F.col("_slice")]
    return partitioned.select(global_row_number.alias(output_col), *rows.columns)


def _task_count(spark: SparkSession, rows: float) -> int | None:
    """Return a task count that bounds the rows sorted per task, or None if one task is enough."""
    num_tasks = math.ceil(
        rows / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    min_parallelism = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return max(num_tasks, min_parallelism) if num_tasks > 1 else None


def _range_partition(
    rows: DataFrame, order_by: Sequence[Column | str], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition and sort rows, adding a `_slice` id and a `_serial` sequence within it.

    There are at most `num_partitions` slices, defaulting to the shuffle partition count. Range
    boundaries are sampled non-deterministically, so the result is materialized to give every
    reader and retried task the same slices.
    """
    partitioned = (
        rows.repartitionByRange(num_partitions, *order_by)
        if num_partitions
        else rows.repartitionByRange(*order_by)
    )
    partitioned = partitioned.sortWithinPartitions(*order_by)
    id_columns = {
        "_slice": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    return materialize(partitioned.withColumns(id_columns))


def _compute_across_slices(
    partitioned: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, WindowMeasure],
    num_tasks: int | None,
) -> DataFrame:
    join_key = F.struct("_slice", *keys).alias("_part")
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    carry_values = (
        partitioned.groupBy("_slice", *keys)
        .agg(*(measure.summary.alias(name) for name, measure in measures.items()))
        .select(
            join_key,
            *(
                m.carry(F.col(name), group_window).alias(name)
                for name, m in measures.items()
            ),
        )
        .select("_part", F.struct(*measures).alias("_carried"))
    )
    slice_window = Window.partitionBy("_slice", *keys).orderBy("_serial")
    repartitioned = (
        partitioned.repartitionById(num_tasks, F.col("_slice"))
        if num_tasks
        else partitioned
    )
    # The broadcast table is small: at most one row per slice plus one per hot group.
    return (
        repartitioned.withColumns(
            {name: measure.within(slice_window) for name, measure in measures.items()}
        )
        .select("*", join_key)
        .join(F.broadcast(carry_values), "_part")
        .withColumns(
            {
                name: m.combine(F.col(name), F.col("_carried")[name])
                for name, m in measures.items()
            }
        )
        .drop("_part", "_slice", "_serial", "_carried")
    )
