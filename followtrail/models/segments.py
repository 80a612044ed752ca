"""Cluster accounts by their growth pattern over four weeks."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followtrail.session import get_shuffle_partitions
from followtrail.sources.scratch import materialize
from followtrail.trends.readings import daily_count_vectors

WEEK_COLUMNS = ["g1", "g2", "g3", "g4"]
NUM_SEGMENTS = 8

# Clip weekly growth to this magnitude so that a single outlier cannot form its own cluster.
MAX_GROWTH = 0.2


def _growth(week: int) -> Column:
    start_count = F.col("levels")[7 * week]
    end_count = F.col("levels")[7 * week + 7]
    growth = (end_count - start_count) / F.greatest(start_count, F.lit(1))
    return F.least(F.greatest(growth, F.lit(-MAX_GROWTH)), F.lit(MAX_GROWTH))


def weekly_growth(profiles: DataFrame, start: date) -> DataFrame:
    """Compute relative growth in each week after `start` for accounts with a count by that date."""
    growth_cols = [_growth(week).alias(name) for week, name in enumerate(WEEK_COLUMNS)]
    return daily_count_vectors(profiles, start, 7 * len(WEEK_COLUMNS)).select(
        "account_id", *growth_cols
    )


def with_segment(
    growth_rates: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Add a k-means `segment`, numbered from 1 in ascending order of growth."""
    growth_rates = materialize(growth_rates)
    if growth_rates.isEmpty():
        return growth_rates.withColumn("segment", F.lit(1))
    features = VectorAssembler(inputCols=WEEK_COLUMNS, outputCol="features").transform(
        growth_rates
    )
    # Deterministic partitioning and row order make centroid initialization reproducible.
    num_partitions = get_shuffle_partitions(growth_rates.sparkSession)
    examples = features.repartition(num_partitions, "account_id").sortWithinPartitions(
        "account_id"
    )
    model = KMeans(k=num_segments, maxIter=50, seed=seed).fit(examples)
    centroids = model.clusterCenters()
    clusters_by_growth = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster].sum()
    )
    segment = F.array_position(F.lit(clusters_by_growth), F.col("prediction")).cast(
        "int"
    )
    return model.transform(features).select(
        *growth_rates.columns, segment.alias("segment")
    )


def segment_summary(segmented: DataFrame) -> DataFrame:
    """Return each segment's size and mean growth per week."""
    means = [F.avg(name).alias(name) for name in WEEK_COLUMNS]
    return segmented.groupBy("segment").agg(F.count("*").alias("accounts"), *means)
