"""Jobs that fit the models, publish evaluation metrics and return the results."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from followtrail.models import bought_followers, fetch_failure, forecast, segments
from followtrail.sources.listings import publish_json
from followtrail.sources.scratch import materialize


def run_forecast(profiles: DataFrame, first_day: date, report_path: str) -> DataFrame:
    """Forecast the week starting at `first_day` and write error metrics to `report_path`."""
    result = materialize(forecast.forecast_followers(profiles, first_day))
    publish_json(forecast.forecast_errors(result), report_path)
    return result


def predict_failures(
    responses: DataFrame, cutoff: datetime, report_path: str
) -> DataFrame:
    """Predict failures from responses before `cutoff` and write error metrics to `report_path`."""
    result = fetch_failure.with_failure_probability(
        fetch_failure.aggregate_failure_counts(responses, cutoff)
    )
    publish_json(fetch_failure.prediction_errors(result), report_path)
    return result.select(
        "username", "failure_chance", "later_responses", "later_failures"
    )


def train_detector(
    accounts: DataFrame,
    profiles: DataFrame,
    reviews: DataFrame,
    cutoff: datetime,
    model_path: str,
    report_path: str,
) -> DataFrame:
    """Train and save the bought-followers classifier, and write its test AUC to `report_path`."""
    features = bought_followers.build_growth_features(accounts, profiles)
    labelled = materialize(bought_followers.with_labels(features, reviews, cutoff))
    model = bought_followers.train(labelled)
    model.save(model_path)
    scored = materialize(bought_followers.with_score(labelled, model))
    publish_json(bought_followers.evaluate_auc(scored), report_path)
    return scored


def score_accounts(
    accounts: DataFrame, profiles: DataFrame, model_path: str
) -> DataFrame:
    """Score every account for bought followers with a saved model, without retraining."""
    features = bought_followers.build_growth_features(accounts, profiles)
    return bought_followers.with_score(features, PipelineModel.load(model_path))


def segment_accounts(profiles: DataFrame, start: date, report_path: str) -> DataFrame:
    """Segment accounts by growth after `start`, and write means and sizes to `report_path`."""
    result = segments.with_segment(segments.weekly_growth(profiles, start))
    publish_json(segments.segment_summary(result), report_path)
    return result
