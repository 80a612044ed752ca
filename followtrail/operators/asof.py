"""As-of join: match each row to the nearest preceding or following record in time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followtrail.operators.ordered import with_window_columns, last_known


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    *,
    forward: bool = False,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Add a `match` struct to each left row: the latest same-key right row at or before its time.

    With `forward`, match the earliest right row at or after that time. Ties go to the greatest
    right row, compared in column order. In a backward join, a right row with a null timestamp is
    treated as preceding all others.

    The two sides are unioned and sorted per key rather than joined, so the cost is one sort
    regardless of how many rows a key has on each side.
    """
    left_columns = [name for name in left.columns if name not in keys]
    right_columns = [name for name in right.columns if name not in keys]
    left_packed = left.select(
        *keys,
        F.col(left_time_col).alias("_at"),
        F.struct(*left_columns).alias("_probe"),
    )
    right_packed = right.select(
        *keys,
        F.col(right_time_col).alias("_at"),
        F.struct(*right_columns).alias("_fact"),
    )
    matched = with_window_columns(
        left_packed.unionByName(right_packed, allowMissingColumns=True),
        keys,
        [
            F.desc("_at") if forward else F.asc("_at"),
            F.asc_nulls_first("_probe"),
            "_fact",
        ],
        sized_like=sized_like,
        match=last_known("_fact"),
    )
    return matched.filter(F.col("_probe").isNotNull()).select(
        *keys, "_probe.*", "match"
    )
