"""Predict the probability that each username's next fetch fails.

Each username's recent failure rate is shrunk towards the mean across usernames. The prior strength
is estimated from the variance between usernames (a beta-binomial model, by the method of moments).
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followtrail.functions.time import MICROSECOND, timestamp_literal, micros_between
from followtrail.ingest.extract import is_ok, get_response_outcomes
from followtrail.sources.scratch import materialize

HALF_LIFE = timedelta(days=7)

# Bounds on the prior strength, as an equivalent number of responses.
_MIN_STRENGTH, _MAX_STRENGTH = 1.0, 100.0
# Cap the exponential decay so that weights never underflow to zero.
_MAX_HALF_LIVES = 50.0


def aggregate_failure_counts(responses: DataFrame, cutoff: datetime) -> DataFrame:
    """Count responses and failures per username: before `cutoff` (raw and decayed) and since."""
    is_before_cutoff = F.col("fetched_at") < timestamp_literal(cutoff)
    is_failure = ~is_ok()
    half_lives = micros_between("fetched_at", timestamp_literal(cutoff)) / (
        HALF_LIFE // MICROSECOND
    )
    weight = F.when(
        is_before_cutoff, F.pow(0.5, F.least(half_lives, F.lit(_MAX_HALF_LIVES)))
    )
    by_username = get_response_outcomes(responses).groupBy("username")
    counts = by_username.agg(
        F.count_if(is_before_cutoff).alias("responses"),
        F.count_if(is_before_cutoff & is_failure).alias("failures"),
        F.sum(weight).alias("recent_responses"),
        F.sum(weight * is_failure.cast("int")).alias("recent_failures"),
        F.count_if(~is_before_cutoff).alias("later_responses"),
        F.count_if(~is_before_cutoff & is_failure).alias("later_failures"),
    )
    return materialize(counts.filter(F.col("responses") > 0))


def fit_prior(counts: DataFrame) -> tuple[float, float]:
    """Estimate the prior's mean failure rate and its strength (equivalent sample size)."""
    rate = F.col("failures") / F.col("responses")
    mean, variance, sampling_noise = counts.agg(
        F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("responses"))
    ).first()
    if not variance:
        return mean or 0.0, _MAX_STRENGTH
    overdispersion = variance / (mean * (1 - mean)) - sampling_noise
    strength = (
        (1 - sampling_noise) / overdispersion - 1
        if overdispersion > 0
        else _MAX_STRENGTH
    )
    return mean, min(max(strength, _MIN_STRENGTH), _MAX_STRENGTH)


def with_failure_probability(counts: DataFrame) -> DataFrame:
    """Add `failure_chance`, estimated only from responses before the cutoff."""
    mean, strength = fit_prior(counts)
    probability = (F.col("recent_failures") + strength * mean) / (
        F.col("recent_responses") + strength
    )
    return counts.withColumn("failure_chance", probability)


def prediction_errors(predictions: DataFrame) -> DataFrame:
    """Compute the holdout mean squared error of the model and of an overall-rate baseline."""

    def squared_error(
        probability: Column, responses: Column, failures: Column
    ) -> Column:
        return (
            failures * (1 - probability) ** 2 + (responses - failures) * probability**2
        )

    responses = F.col("later_responses")
    failures = F.col("later_failures")
    model_error = F.sum(squared_error(F.col("failure_chance"), responses, failures))
    overall_rate = F.sum("failures") / F.sum("responses")
    baseline_error = squared_error(overall_rate, F.sum(responses), F.sum(failures))
    return predictions.agg(
        F.sum(responses).alias("responses_compared"),
        F.try_divide(model_error, F.sum(responses)).alias("prediction_error"),
        F.try_divide(baseline_error, F.sum(responses)).alias("overall_rate_error"),
    )
