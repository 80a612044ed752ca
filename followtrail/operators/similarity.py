"""Approximate nearest neighbour search for unit vectors using locality-sensitive hashing (LSH).

Random hyperplanes hash the vectors into buckets in several hash tables (Charikar, 2002). A vector
is compared with all others in its buckets, so a neighbour is only missed if they never collide.
Large buckets are split into tiles, and no task holds more than two tiles.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followtrail.operators.skew import salted_join
from followtrail.session import pickle_by_value
from followtrail.sources.scratch import materialize

TILE_ROWS = 2_048

_MIN_BITS = 4
_MAX_LEVEL = 2


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _best_matches_in_cell(cell: pa.Table) -> pa.Table:
    """Return each query vector's nearest neighbour in the cell; similarity is -inf if it has none."""
    ids = cell["id"].to_numpy()
    vectors = _to_matrix(cell["vector"].combine_chunks())
    query_indices = np.flatnonzero(cell["seeks"].to_numpy())
    similarities = vectors[query_indices] @ vectors.T
    similarities[np.arange(len(query_indices)), query_indices] = -np.inf
    neighbour_ids = ids[similarities.argmax(axis=1)]
    max_similarities = similarities.max(axis=1)
    return pa.table(
        {
            "id": ids[query_indices],
            "partner": neighbour_ids,
            "similarity": max_similarities,
        }
    )


def _collision_probability(similarity: float) -> float:
    return 1 - math.acos(similarity) / math.pi


def _assign_lsh_buckets(
    vectors: DataFrame, num_tables: int, num_bits: int, seed: int
) -> DataFrame:
    """Return one row per vector and hash table, with the vector's `bucket` in that table."""

    def hash_vectors(batch: pa.Array) -> pa.Array:
        points = _to_matrix(batch)
        planes = np.random.default_rng(seed).normal(
            size=(points.shape[1], num_tables * num_bits)
        )
        sign_bits = (points @ planes > 0).reshape(len(points), num_tables, num_bits)
        weights = np.random.default_rng(seed).integers(
            2**63, size=num_bits + num_tables
        )
        bucket_ids = sign_bits @ weights[:num_bits] + weights[num_bits:]
        offsets = np.arange(0, bucket_ids.size + 1, num_tables, dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, bucket_ids.ravel())

    hash_udf = F.arrow_udf(pickle_by_value(hash_vectors), "array<bigint>")
    hashed = materialize(
        vectors.select("id", "vector", "seeks", hash_udf("vector").alias("bucket"))
    )
    return hashed.withColumn("bucket", F.explode("bucket"))


def _cell_key(query_tile: Column, candidate_tile: Column) -> Column:
    return F.struct(query_tile.alias("seekers"), candidate_tile.alias("members"))


def _search(placed: DataFrame, tile_rows: int, *, whole_buckets: bool) -> DataFrame:
    """Find each query vector's best matches in its whole `bucket`, or in a single tile of it."""
    tile_counts = placed.groupBy("bucket").agg(
        F.ceil(F.count_if("seeks") / tile_rows).alias("seeker_tiles"),
        F.ceil(F.count("*") / tile_rows).alias("member_tiles"),
    )
    query_tile, candidate_tile = (
        F.pmod(F.xxhash64("id"), n) for n in ("seeker_tiles", "member_tiles")
    )
    cells = F.array(_cell_key(query_tile, candidate_tile))
    if whole_buckets:
        candidate_cells = F.transform(
            F.sequence(F.lit(0), F.col("seeker_tiles") - 1),
            lambda tile: _cell_key(tile, candidate_tile),
        )
        query_cells = F.transform(
            F.sequence(F.lit(0), F.col("member_tiles") - 1),
            lambda tile: _cell_key(query_tile, tile),
        )
        cells = F.when(
            F.col("seeks"), F.array_union(candidate_cells, query_cells)
        ).otherwise(candidate_cells)
    is_query_in_cell = F.col("seeks") & (F.col("cell.seekers") == query_tile)
    return (
        salted_join(
            placed,
            tile_counts.filter(F.col("seeker_tiles") > 0),
            ["bucket"],
            spread_by="id",
        )
        .withColumn("cell", F.explode(cells))
        .select("bucket", "cell.*", "id", "vector", is_query_in_cell.alias("seeks"))
        .groupBy("bucket", "seekers", "members")
        .applyInArrow(
            pickle_by_value(_best_matches_in_cell),
            "id bigint, partner bigint, similarity double",
        )
    )


def find_nearest_neighbours(
    vectors: DataFrame,
    min_similarity: float,
    tolerance: float,
    miss_probability: float = 0.005,
    seed: int = 0,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Find a `partner` for each `id` and unit `vector`, with at least the minimum cosine `similarity`.

    With probability 1 - `miss_probability`, the match is within `tolerance` of the true nearest
    neighbour. A cheap first pass finds a good match for most vectors in a dense cluster, after which
    only matches that are better by `tolerance` matter. A vector is not queried again if no such
    match is possible. Otherwise it is rehashed with as many extra hyperplanes as the required
    similarity allows, which splits dense clusters into smaller buckets.
    """
    vectors = materialize(vectors)
    num_bits = max(_MIN_BITS, math.ceil(math.log2(1 + 2 * vectors.count() / tile_rows)))
    collision_probability = _collision_probability(min_similarity) ** num_bits
    num_tables = math.ceil(
        math.log(miss_probability) / math.log1p(-collision_probability)
    )

    initial_buckets = _assign_lsh_buckets(
        vectors.withColumn("seeks", F.lit(True)), 1, num_bits, seed
    )
    matches = materialize(_search(initial_buckets, tile_rows, whole_buckets=False))
    # Each level requires a match at half the angle or less, so it uses twice as many hyperplanes.
    required_similarity = F.greatest(
        F.col("similarity") + tolerance, F.lit(min_similarity)
    )
    angle_halvings = F.floor(
        F.log2(math.acos(min_similarity) / F.acos(required_similarity))
    )
    level = F.when(
        required_similarity < 1,
        F.least(F.greatest(angle_halvings, F.lit(0)), F.lit(_MAX_LEVEL)),
    )
    levels = matches.select("id", level.alias("level"))
    for (depth,) in sorted(levels.select("level").dropna().distinct().collect()):
        flagged_vectors = vectors.join(levels, "id").withColumn(
            "seeks", F.col("level").eqNullSafe(depth)
        )
        bucketed = _assign_lsh_buckets(
            flagged_vectors, num_tables, num_bits << depth, seed + 1 + depth
        )
        matches = matches.unionByName(_search(bucketed, tile_rows, whole_buckets=True))
    return (
        matches.filter(F.col("similarity") >= min_similarity)
        .groupBy("id")
        .agg(F.max(F.struct("similarity", "partner")).alias("best"))
        .select(
            "id",
            "best.partner",
            F.least("best.similarity", F.lit(1.0)).alias("similarity"),
        )
    )
