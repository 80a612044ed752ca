"""Sample, index and pair the rows of groups that are too large for a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from followtrail.llm.common.rows import own_column, make_unique_column_name
from followtrail.session import get_shuffle_partitions

# Cells are hash-partitioned, so each partition needs several to balance the load.
_CELLS_PER_PARTITION = 4


def hash_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / 2.0**52


def sample_fixed_size(
    df: DataFrame, key: str, size: int, total: int, seed: int = 0
) -> DataFrame:
    """Sample up to `size` of the `total` rows by hashing their unique key, ordered by that hash.

    Nearly all other rows are filtered out before the shuffle, so that tasks do not each send a
    full sample.
    """
    key_hash = hash_uniform(key, F.lit(seed))
    candidates = df.filter(key_hash * total < size + 6 * math.sqrt(size) + 20)
    return candidates.orderBy(key_hash, key).limit(size)


def with_shuffled_index(
    df: DataFrame,
    group_key: str,
    id_columns: Sequence[str],
    output_column: str,
    seed: int = 0,
) -> DataFrame:
    """Add a zero-based index within each non-null `group_key`, ordered by a hash of `id_columns`.

    The hash range is split into cells. Rows are numbered within their cell and offset by the
    group's row count in preceding cells, so the index does not depend on the number of cells.
    `df` is scanned twice.
    """
    cell = make_unique_column_name(df, "cell")
    offset = make_unique_column_name(df, "before")
    id_hash = hash_uniform(*id_columns, F.lit(seed))
    num_cells = _CELLS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    with_cell = df.withColumn(cell, F.floor(id_hash * num_cells))
    running_count = F.sum(F.count("*")).over(
        Window.partitionBy(group_key).orderBy(cell)
    )
    cell_offsets = with_cell.groupBy(group_key, cell).agg(
        (running_count - F.count("*")).alias(offset)
    )
    rank = F.row_number().over(
        Window.partitionBy(group_key, cell).orderBy(id_hash, *id_columns)
    )
    other_columns = [
        own_column(column) for column in df.columns if column.lower() != output_column
    ]
    index = (F.col(offset) + rank - 1).alias(output_column)
    return with_cell.join(cell_offsets, [group_key, cell]).select(*other_columns, index)


def assign_grid_buckets(queries: DataFrame, data: DataFrame, key: str) -> DataFrame:
    """Replicate and union both sides, with one `bucket` per key, query lane and data lane.

    Each row has a zero-based salt in `lane`, and the other side's lane count for its key in
    `other_lanes`. Every query shares exactly one bucket with each data row of the same key, and a
    bucket holds at most one lane from each side.
    """

    def replicate(df: DataFrame, *lane_columns: str) -> DataFrame:
        other_lane = F.explode(F.sequence(F.lit(0), F.col("other_lanes") - 1))
        replicated = df.filter("other_lanes > 0").withColumn("other", other_lane)
        return replicated.withColumn("bucket", F.array(key, *lane_columns)).drop(
            "other_lanes", *lane_columns
        )

    sides = replicate(queries, "lane", "other"), replicate(data, "other", "lane")
    return DataFrame.unionByName(*sides, allowMissingColumns=True)
