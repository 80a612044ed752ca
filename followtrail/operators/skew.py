"""Detect skewed groups that are too large for one task, and join on them using salting."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followtrail.session import get_shuffle_partitions
from followtrail.sources.scratch import materialize

HOT_GROUP_SETTING = "spark.followtrail.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 100_000

# Expected sample count for a group at the threshold, enough to estimate its size to within 10%.
_SAMPLES_AT_LIMIT = 1_000
# Salts hash to random partitions, so each partition needs several to balance the load.
_SALTS_PER_PARTITION = 8
# A table of at most this many bytes times the row threshold (4 MB by default) fits in one task.
_SMALL_BYTES_PER_ROW = 40
_ROWS_PER_LANE = 100


@dataclass(frozen=True)
class HotGroups:
    """The skewed groups of a table, as expressions over its key columns."""

    includes: Column
    """Whether the row belongs to a hot group."""
    salts: Column
    """Number of salts for the row's group: proportional to its size if hot, otherwise 1."""


def _estimated_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within the session's broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimated_bytes(df) <= threshold


def with_size_stats(df: DataFrame) -> DataFrame:
    """Materialize a filtered join input to get accurate size statistics, unless already broadcastable.

    Spark's estimates ignore filters, so it would shuffle the other side before learning the real size.
    """
    return df if can_broadcast(df) else materialize(df)


class GroupSizes(NamedTuple):
    """Size and skew estimates for a table's keys."""

    rows: float
    """Estimated row count, or 0 if the table is too small for skew to matter."""
    hot: HotGroups | None
    hot_rows: float = 0
    """Estimated number of rows in hot groups."""


def estimate_group_sizes(
    df: DataFrame, keys: Sequence[str], count_col: str | None = None
) -> GroupSizes:
    """Estimate the table's row count and find the groups that exceed the session's threshold.

    Sizes are estimated in one pass over the key columns. They only affect partitioning, so
    estimation errors cannot change a result. At most two groups per shuffle partition are marked
    as hot: any others are smaller than half an average partition and need no special handling.
    If the input is already aggregated to one row per group, `count_col` names the size column.
    """
    spark = df.sparkSession
    threshold = int(spark.conf.get(HOT_GROUP_SETTING, str(DEFAULT_HOT_GROUP_ROWS)))
    if count_col is None and _estimated_bytes(df) <= threshold * _SMALL_BYTES_PER_ROW:
        return GroupSizes(0, None)
    key_hash = F.xxhash64(*keys)
    num_partitions = get_shuffle_partitions(spark)
    if count_col is None:
        fraction = min(1.0, _SAMPLES_AT_LIMIT / threshold)
        sampled = df.select(key_hash.alias("group")).sample(fraction=fraction, seed=0)
        sizes_df = sampled.rollup("group").agg((F.count("*") / fraction).alias("size"))
    else:
        group_counts = df.select(
            F.when(F.col(count_col) > threshold, key_hash).alias("group"), count_col
        )
        sizes_df = group_counts.rollup("group").agg(F.sum(count_col).alias("size"))
    # The grand total has a null group and is the largest, so insert it last to override other nulls.
    largest = (
        sizes_df.filter(F.col("size") > threshold)
        .orderBy(F.desc("size"))
        .take(1 + 2 * num_partitions)
    )
    sizes = dict(reversed(largest))
    total = sizes.pop(None, 0)
    if not sizes:
        return GroupSizes(total, None)
    salt_counts = [
        math.ceil(_SALTS_PER_PARTITION * num_partitions * size / total)
        for size in sizes.values()
    ]
    is_hot = key_hash.isin(list(sizes))
    salts_by_key = F.map_from_arrays(F.lit(list(sizes)), F.lit(salt_counts))
    hot_groups = HotGroups(
        is_hot, F.when(is_hot, salts_by_key[key_hash]).otherwise(1).cast("bigint")
    )
    return GroupSizes(total, hot_groups, sum(sizes.values()))


def find_hot_groups(
    df: DataFrame, keys: Sequence[str], count_col: str | None = None
) -> HotGroups | None:
    """Return the hot groups found by `estimate_group_sizes`, or None if there are none."""
    return estimate_group_sizes(df, keys, count_col).hot


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Column | str,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Join a fact table to a lookup with few rows per key; `how` must be inner or a left join type.

    A small lookup is broadcast to avoid shuffling the facts. Otherwise facts with a hot key are
    salted across partitions by `spread_by`, and only the lookup rows for those keys are replicated.
    The join keys must have the same types on both sides.

    `sized_like` is a table with the same key distribution that is cheaper to scan than `facts`.
    """
    if can_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(keys), how)
    hot_groups = find_hot_groups(facts if sized_like is None else sized_like, keys)
    return join_with_hot_groups(
        hot_groups, facts, lookup, keys, how, spread_by=spread_by
    )


def join_with_hot_groups(
    hot_groups: HotGroups | None,
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Column | str,
) -> DataFrame:
    """Run a salted join with a `find_hot_groups` result, reusable across joins on the same keys."""
    if hot_groups is None:
        return facts.join(lookup, list(keys), how)
    salted_facts = facts.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), hot_groups.salts)
    )
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), hot_groups.salts - 1))
    )
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], *, spread_by: Column | str
) -> DataFrame:
    """Inner join on keys that have many rows on both sides. `left` is read twice.

    A few thousand rows per key produce millions of pairs while staying well below the hot group
    threshold. Each key's left rows are therefore salted into small buckets, and each bucket is
    joined to the right rows in its own task.
    """
    salt_counts = left.groupBy(*keys).agg(
        F.ceil(F.count("*") / _ROWS_PER_LANE).alias("_lanes")
    )
    keys_to_salt = materialize(salt_counts.filter("_lanes > 1"))
    if keys_to_salt.isEmpty():
        return left.join(right, list(keys))
    num_partitions = get_shuffle_partitions(left.sparkSession)
    num_salts = F.least(
        F.coalesce("_lanes", F.lit(1)), F.lit(_SALTS_PER_PARTITION * num_partitions)
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_counts = salted_join(
            df, keys_to_salt, keys, "left", spread_by=F.struct(*df.columns)
        )
        salted = with_counts.withColumn("_lane", salt).drop("_lanes")
        # An explicit partition count stops AQE from coalescing small partitions before the join.
        return salted.repartition(num_partitions, *keys, "_lane")

    row_salt = F.pmod(F.xxhash64(spread_by), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    return (
        add_salt(left, row_salt)
        .join(add_salt(right, all_salts), [*keys, "_lane"])
        .drop("_lane")
    )
