"""Train a classifier on review verdicts to detect bought followers.

Bought followers arrive within a day or two and then churn, while organic growth builds up and
continues. The features describe an account's largest jump and the trend that follows it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followtrail.functions.time import timestamp_literal
from followtrail.operators.ordered import with_global_row_number
from followtrail.session import get_shuffle_partitions
from followtrail.trends.readings import account_period_window, daily_closes

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

_POST_JUMP_CLOSES = 7
_CHANGE_EPSILON = 1e-4


def _feature_columns() -> dict[str, Column]:
    change = F.col("change")
    jump = F.max(change)
    jump_order = F.struct("change", "day")
    total_gain = F.sum(F.greatest(change, F.lit(0.0)))
    return {
        "jump": jump,
        "drop": F.min(change),
        "jump_over_usual": jump / (F.median(F.abs(change)) + _CHANGE_EPSILON),
        "jump_share": jump / (total_gain + _CHANGE_EPSILON),
        "change_after_jump": F.max_by("change_after", jump_order),
        "losing_after_jump": F.max_by("losing_after", jump_order),
        "drained_jump": F.max(change * F.col("losing_after")),
        "losing_share": F.avg((change < 0).cast("int")),
    }


def build_growth_features(accounts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute each account's features from only its own snapshots, or zeros without history."""
    followers = F.col("followers")
    window = account_period_window()
    before = F.lag(followers).over(window)
    after = F.lead(followers).over(window)
    # A rolling median of three daily closing counts removes single-day outliers. The first and
    # last counts have an incomplete window and are excluded.
    median = F.greatest(
        F.least(before, after), F.least(F.greatest(before, after), followers)
    )
    level = F.when(before.isNotNull() & after.isNotNull(), F.log1p(median))
    lookahead_window = window.rowsBetween(1, _POST_JUMP_CLOSES)
    features = (
        daily_closes(profiles)
        .withColumn("level", level)
        .withColumn("change", F.col("level") - F.lag("level").over(window))
        .withColumns(
            {
                "change_after": F.avg("change").over(lookahead_window),
                "losing_after": F.avg((F.col("change") < 0).cast("int")).over(
                    lookahead_window
                ),
            }
        )
        .groupBy("account_id")
        .agg(*(column.alias(name) for name, column in _feature_columns().items()))
    )
    account_ids = accounts.select(F.col("id").alias("account_id"))
    return account_ids.join(features, "account_id", "left").fillna(
        0.0, list(_feature_columns())
    )


def with_labels(features: DataFrame, reviews: DataFrame, cutoff: datetime) -> DataFrame:
    """Add each account's latest verdict as `label`, and a train/test `subset` by review time."""
    latest = F.max(F.struct("reviewed_at", "review_id", "bought_followers"))
    subset = F.when(latest["reviewed_at"] < timestamp_literal(cutoff), TRAIN).otherwise(
        TEST
    )
    labels = (
        reviews.dropna(subset="bought_followers")
        .groupBy("account_id")
        .agg(latest["bought_followers"].alias("label"), subset.alias("subset"))
    )
    return features.join(labels, "account_id", "left").fillna(UNLABELLED, ["subset"])


def train(labelled: DataFrame, seed: int = 0) -> PipelineModel:
    """Fit a random forest to the training subset."""
    spark = labelled.sparkSession
    feature_names = list(_feature_columns())
    # Deterministic partitioning and row order make the forest's sampling reproducible.
    examples = (
        labelled.filter(F.col("subset") == TRAIN)
        .repartition(get_shuffle_partitions(spark), "account_id")
        .sortWithinPartitions("account_id")
        .select(F.col("label").cast("double").alias("bought"), *feature_names)
    )
    # One all-zero example per class acts as a prior, so training works even if a class is missing.
    prior = spark.range(0, 2, 1, 1).select(
        F.col("id").cast("double"), *(F.lit(0.0) for _ in feature_names)
    )
    forest = RandomForestClassifier(
        labelCol="bought", numTrees=60, maxDepth=4, minInstancesPerNode=2, seed=seed
    )
    assembler = VectorAssembler(inputCols=feature_names, outputCol="features")
    return Pipeline(stages=[assembler, forest]).fit(examples.union(prior))


def with_score(features: DataFrame, model: PipelineModel) -> DataFrame:
    """Replace the feature columns with `score`, the predicted probability of bought followers."""
    passthrough_columns = [
        name for name in features.columns if name not in _feature_columns()
    ]
    score = vector_to_array(F.col("probability"))[1]
    return model.transform(features).select(*passthrough_columns, score.alias("score"))


def evaluate_auc(scored: DataFrame) -> DataFrame:
    """Compute ROC AUC on the test subset from the Mann-Whitney U statistic, with ties as half."""
    ranked = with_global_row_number(
        scored.filter(F.col("subset") == TEST), ["score", "account_id"], "place"
    )
    score_groups = ranked.groupBy("score").agg(
        F.avg("place").alias("rank"),
        F.count_if("label").alias("bought"),
        F.count_if(~F.col("label")).alias("honest"),
    )
    positives = F.sum("bought")
    negatives = F.sum("honest")
    u_statistic = F.sum(F.col("rank") * F.col("bought")) - positives * (
        (positives + 1) / 2
    )
    auc = F.try_divide(u_statistic, positives.cast("double") * negatives)
    return score_groups.agg(
        positives.alias("bought"), negatives.alias("honest"), auc.alias("auc")
    )
