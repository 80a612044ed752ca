"""Analyses over each account's full, ordered sequence of readings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followtrail.functions.time import (
    EPOCH,
    MICROSECOND,
    timestamp_literal,
    micros_between,
)
from followtrail.operators.ordered import (
    with_window_columns,
    next_row,
    previous_row,
    running_max,
    running_min,
    running_sum,
)
from followtrail.operators.skew import salted_join
from followtrail.sources.scratch import materialize
from followtrail.trends.readings import READING_ORDER, count_difference, valid_readings

HALF_LIFE = timedelta(days=7)

# A count is an outlier if it differs from its neighbours by this factor plus this many followers.
OUTLIER_FACTOR = 3
OUTLIER_MARGIN = 100

# Measured in half-lives. Weights double every half-life and would overflow a double past about
# 2^1023, so they are rebased in each epoch (the "era" column). Each epoch includes a warm-up period
# long enough for earlier contributions to have decayed by a factor of 2^-100.
_EPOCH_HALF_LIVES = 900
_WARMUP_HALF_LIVES = 100


def follower_deltas(profiles: DataFrame) -> DataFrame:
    """Return each reading's change from the account's previous reading."""
    readings = valid_readings(profiles)
    with_previous = with_window_columns(
        readings,
        ["account_id"],
        READING_ORDER,
        before=previous_row("checked_at", "follower_count"),
    )
    gain = count_difference("follower_count", "before.follower_count")
    return with_previous.select(
        *readings.columns,
        gain.alias("gain"),
        micros_between("before.checked_at", "checked_at").alias("elapsed_us"),
        F.try_divide(gain, "before.follower_count").alias("relative_gain"),
    )


def misread_counts(profiles: DataFrame) -> DataFrame:
    """Return readings that spike or dip while the previous and next readings agree within 10%.

    These counts are vendor reporting errors that distort gains, drawdowns and the leaderboard.
    """
    readings = valid_readings(profiles)
    with_neighbours = with_window_columns(
        readings,
        ["account_id"],
        READING_ORDER,
        before=previous_row("follower_count"),
        after=next_row("follower_count"),
    ).select(
        *readings.columns,
        F.col("before.follower_count").alias("previous_count"),
        F.col("after.follower_count").alias("next_count"),
    )
    count = F.col("follower_count").cast("bigint")
    low, high = (
        f("previous_count", "next_count").cast("bigint") for f in (F.least, F.greatest)
    )
    neighbours_agree = (high - low) * 10 <= high
    is_spike = count >= high * OUTLIER_FACTOR + OUTLIER_MARGIN
    is_dip = low >= count * OUTLIER_FACTOR + OUTLIER_MARGIN
    return with_neighbours.dropna().filter(neighbours_agree & (is_spike | is_dip))


def follower_drawdown(profiles: DataFrame) -> DataFrame:
    """Return each account's maximum drawdown and its recovery time, if any."""
    readings = valid_readings(profiles)
    # Negate the time so that the running maximum breaks ties by the earliest reading.
    negated_time = timestamp_literal(EPOCH) - F.col("checked_at")
    peak_key = F.struct("follower_count", negated_time.alias("earliness"), "checked_at")
    drawdowns = (
        with_window_columns(
            readings, ["account_id"], READING_ORDER, peak=running_max(peak_key)
        )
        .withColumn("change", count_difference("follower_count", "peak.follower_count"))
        .filter(F.col("change") < 0)
    )
    max_drawdown = F.min(
        F.struct("change", F.struct(*READING_ORDER).alias("trough"), "peak")
    )
    troughs = materialize(
        drawdowns.groupBy("account_id")
        .agg(max_drawdown.alias("fall"))
        .select("account_id", "fall.*")
    )
    recoveries = (
        salted_join(readings, troughs, ["account_id"], spread_by="id")
        .filter(F.struct(*READING_ORDER) > F.col("trough"))
        .filter(F.col("follower_count") >= F.col("peak.follower_count"))
        .groupBy("account_id")
        .agg(F.min("checked_at").alias("recovered_at"))
    )
    return troughs.join(recoveries, "account_id", "left").select(
        "account_id",
        F.col("peak.follower_count").alias("peak_count"),
        F.col("peak.checked_at").alias("peak_at"),
        (-F.col("change")).alias("loss"),
        F.col("trough.checked_at").alias("trough_at"),
        "recovered_at",
    )


def _exponential_weight(micros_col: str, half_life_us: int) -> Column:
    """Return 2^n at full precision, where n is the half-lives elapsed in the row's epoch."""
    elapsed = F.col(micros_col) - F.col("era") * (_EPOCH_HALF_LIVES * half_life_us)
    whole = F.call_function("div", elapsed, F.lit(half_life_us))
    fraction = elapsed % half_life_us / half_life_us
    return F.pow(2.0, whole) * F.pow(2.0, fraction)


def smoothed_followers(
    profiles: DataFrame, half_life: timedelta = HALF_LIFE
) -> DataFrame:
    """Compute an exponential moving average per reading, accounting for irregular intervals.

    The average equals the count minus the sum of all deltas so far, each decayed from the start of
    its interval. This turns the usual recurrence into a running sum that can be split across tasks.
    """
    half_life_us = half_life // MICROSECOND
    order_by = ["micros", "id"]
    micros = micros_between(timestamp_literal(EPOCH), "checked_at")
    readings = valid_readings(profiles).withColumn("micros", micros).drop("checked_at")
    with_previous = with_window_columns(
        readings,
        ["account_id"],
        order_by,
        before=previous_row("micros", "follower_count"),
        lowest=running_min("follower_count"),
        highest=running_max("follower_count"),
    )
    half_lives = F.col("micros") / half_life_us
    row_epoch = F.floor(half_lives / _EPOCH_HALF_LIVES)
    warmup_epoch = F.floor((half_lives + _WARMUP_HALF_LIVES) / _EPOCH_HALF_LIVES)
    delta = count_difference("follower_count", "before.follower_count")
    with_running_sum = with_window_columns(
        with_previous.withColumn("era", F.explode(F.sequence(row_epoch, warmup_epoch))),
        ["account_id", "era"],
        order_by,
        sized_like=readings,
        steps=running_sum(
            F.coalesce(
                delta * _exponential_weight("before.micros", half_life_us), F.lit(0.0)
            )
        ),
    )
    smoothed = F.col("follower_count") - F.col("steps") / _exponential_weight(
        "micros", half_life_us
    )
    # Clamp to the running min and max so rounding errors cannot push the average out of range.
    clamped = F.least(F.greatest(smoothed, "lowest"), "highest").alias("smoothed")
    return with_running_sum.filter(F.col("era") == row_epoch).select(
        "id", "account_id", clamped
    )
