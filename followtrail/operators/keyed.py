"""Deduplicate, filter and compare rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followtrail.operators.skew import can_broadcast, with_size_stats, salted_join
from followtrail.sources.scratch import materialize

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
_BLOOM_FILTER_WORDS = 1 << 20
_KEYS_PER_WORD = 2


def last_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row of each group by `order_by`, with nulls ordered first.

    Partial aggregation keeps one row per group in each task before the shuffle, which avoids skew.
    """
    value_columns = [name for name in rows.columns if name not in keys]
    last_row = F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("_last")
    return (
        rows.groupBy(*keys).agg(last_row).select(*keys, "_last.*").select(rows.columns)
    )


def filter_to_id_range(existing: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Filter `existing` to ids between the minimum and maximum id in `rows`.

    Ids increase over time, so file statistics let the scan skip most of a long history.
    """
    min_id, max_id = rows.agg(F.min(key), F.max(key)).first()
    return existing.filter(F.col(key).between(F.lit(min_id), F.lit(max_id)))


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without a shuffle, into possible matches for `keys` and definite non-matches.

    A Bloom filter of bounded size is broadcast, so only the possible matches need an exact join.
    `keys` is read twice.
    """
    num_words = min(keys.count() // _KEYS_PER_WORD + 1, _BLOOM_FILTER_WORDS)
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(rows.schema[name].dataType) for name in keys.columns)
    )
    word_index = F.pmod(F.shiftright(key_hash, 12), num_words)
    one = F.lit(1).cast("bigint")
    first_bit, second_bit = (
        F.shiftright(key_hash, n).bitwiseAND(63).cast("int") for n in (0, 6)
    )
    mask = F.call_function("shiftleft", one, first_bit)
    mask = mask.bitwiseOR(F.call_function("shiftleft", one, second_bit))
    bloom_filter = materialize(
        keys.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    joined = rows.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    might_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined.filter(might_match).select(rows.columns), joined.filter(
        ~might_match
    ).select(rows.columns)


def near_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Pre-filter `rows` to those matching `keys`, without a shuffle. May keep false positives."""
    if can_broadcast(keys):
        return rows.join(F.broadcast(keys), keys.columns, "left_semi")
    return split_by_bloom_filter(rows, keys)[0]


def anti_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join `rows` against `keys`, using a broadcast or Bloom filter to limit the shuffle."""
    if can_broadcast(keys):
        return rows.join(F.broadcast(keys), keys.columns, "left_anti")
    candidates, unmatched = split_by_bloom_filter(rows, keys)
    return unmatched.unionByName(candidates.join(keys, keys.columns, "left_anti"))


def filter_new_rows(rows: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Return rows whose id is not in `existing`. `rows` is read twice and must have unique ids."""
    existing_ids = with_size_stats(filter_to_id_range(existing, rows, key).select(key))
    return rows.join(existing_ids, key, "left_anti").select(rows.columns)


def with_dedup_status(
    rows: DataFrame, existing: DataFrame, key: str, order_by: str
) -> DataFrame:
    """Add a `novelty` column with each row's deduplication status.

    The status is `known` if the id is in `existing`. Otherwise it is `new` for the id's first row
    by the unique column `order_by` and `repeated` for later rows. It is null for rows with a null
    id. `rows` is read several times.
    """
    existing_ids = (
        filter_to_id_range(existing, rows, key)
        .select(key, F.lit(True).alias("_known"))
        .distinct()
    )
    id_lookup = (
        rows.groupBy(key)
        .agg(F.min(order_by).alias("_first"))
        .join(existing_ids, key, "left")
    )
    dedup_status = (
        F.when(F.col("_known"), "known")
        .when(F.col(order_by) == F.col("_first"), "new")
        .when(F.col(order_by) > F.col("_first"), "repeated")
    )
    joined = salted_join(rows, id_lookup, [key], "left", spread_by=order_by)
    return joined.select(*rows.columns, dedup_status.alias("novelty"))
