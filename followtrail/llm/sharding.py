"""Shards by jump consistent hashing (Lamping and Veach, 2014), in SQL functions alone.

A key's shard follows from the key and the number of shards, with no ring or table to store. When a
shard is appended, each key either stays or moves into the new shard, which takes an equal share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followtrail.llm.common.layout import with_shuffled_index
from followtrail.llm.common.rows import make_unique_column_name

# The multiplier of the published algorithm's 64-bit linear congruential generator.
_LCG_MULTIPLIER = 2862933555777941757
# A key jumps about ln(shards) times. Even with 2**31 shards, fewer than one in 10**30 needs more.
_MAX_JUMPS = 100


def _next_state(state: Column) -> Column:
    """`state * _MULTIPLIER + 1` modulo 2**64, by way of decimals, which cannot overflow."""
    half, whole = (F.lit(str(2**bits)).cast("decimal(20,0)") for bits in (63, 64))
    product = state.cast("decimal(19,0)") * F.lit(_LCG_MULTIPLIER).cast("decimal(19,0)")
    return (F.pmod(product + 1 + half, whole) - half).cast("bigint")


def jump_hash(key: Column, shards: int) -> Column:
    """The shard, from 0, of a 64-bit key, exactly as the published algorithm gives it."""
    if not 0 < shards < 2**31:
        raise ValueError("the number of shards must be a positive 32-bit integer")

    def jump(walk: Column, _: Column) -> Column:
        stretch = 2.0**31 / (F.shiftrightunsigned(walk["state"], 33) + 1)
        landing = F.floor((walk["shard"] + 1) * stretch)
        onward = F.struct(
            _next_state(walk["state"]).alias("state"), landing.alias("shard")
        )
        return F.when(landing < shards, onward).otherwise(walk)

    start = F.struct(
        _next_state(key).alias("state"), F.lit(0).cast("bigint").alias("shard")
    )
    jumps = F.array_repeat(F.lit(0), min(shards - 1, _MAX_JUMPS))
    return F.aggregate(jumps, start, jump, lambda walk: walk["shard"].cast("int"))


def shard_for_key(key: Column | str, shards: int) -> Column:
    """The shard of a key of any type. Keys that are equal as text share one, as do nulls."""
    key = F.col(key) if isinstance(key, str) else key
    return jump_hash(F.xxhash64(key.cast("string")), shards)


def assign_shards(
    rows: DataFrame, shards: int, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """The rows with their `shard` and their `slot` in it, gapless from 0.

    Slots shuffle a shard reproducibly for each `seed`. Rows with the same key, or without one, get
    the same shard and neighbouring slots. No other column is looked at, and existing `shard` and
    `slot` columns are replaced. An empty table stays empty.
    """
    sharded = rows.withColumn("shard", shard_for_key(key, shards))
    return with_shuffled_index(sharded, "shard", [key], "slot", seed)


def find_shard_moves(
    rows: DataFrame, shards: int, new_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Only the rows that change shard with the number of shards, with `shard` and `new_shard`."""
    both = {
        "shard": shard_for_key(key, shards),
        "new_shard": shard_for_key(key, new_shards),
    }
    return rows.withColumns(both).filter(F.col("shard") != F.col("new_shard"))


def write_shards(
    sharded: DataFrame, location: str, rows_per_file: int = 100_000
) -> None:
    """Write the result of `assign_shards` to a new folder, with a subfolder for each shard.

    Many tasks share a shard. Each file holds one stretch of consecutive slots, in order.
    """
    stretch = make_unique_column_name(sharded, "stretch")
    (
        sharded.withColumn(stretch, F.floor(F.col("slot") / rows_per_file))
        .repartition("shard", stretch)
        .drop(stretch)
        .sortWithinPartitions("shard", "slot")
        .write.option("maxRecordsPerFile", rows_per_file)
        .partitionBy("shard")
        .parquet(location)
    )
