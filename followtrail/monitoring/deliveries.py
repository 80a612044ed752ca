"""Measure the delivery delay of responses and calls arriving at the service."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followtrail.functions.time import MICROSECOND, truncate_to_day, micros_between
from followtrail.operators.ordered import with_window_columns, running_max
from followtrail.operators.ranks import value_distribution, percentile
from followtrail.operators.skew import salted_join
from followtrail.sources.scratch import materialize
from followtrail.sources.tables import Table

_ARRIVAL_ORDER = ["arrived_at", "delivery_id"]
_GROUP_KEYS = ["source", "kind", "day"]


def timed_deliveries(log: DataFrame, records: DataFrame, table: Table) -> DataFrame:
    """Join each delivery to its record's event time and label it as `first` or `repeat`.

    Deliveries without an arrival time or an event time are dropped.
    """
    key = table.columns[0]
    arrival = F.struct(*_ARRIVAL_ORDER)
    log = log.dropna(subset="arrived_at")
    event_times = (
        records.select(key, F.col(table.by_day_of).alias("happened_at"))
        .dropna()
        .distinct()
    )
    first_arrivals = (
        log.groupBy(key).agg(F.min(arrival).alias("first")).join(event_times, key)
    )
    kind = F.when(arrival == F.col("first"), "first").otherwise("repeat")
    return salted_join(log, first_arrivals, [key], spread_by="delivery_id").select(
        F.lit(table.name).alias("source"),
        kind.alias("kind"),
        "happened_at",
        *_ARRIVAL_ORDER,
    )


def delivery_delays(deliveries: DataFrame) -> DataFrame:
    """Compute exact delay percentiles and lags of `timed_deliveries` by source, kind and event day.

    Lag is how far a delivery's event time is behind the maximum event time seen so far from its
    source. A watermarked stream drops deliveries whose lag exceeds the watermark delay.
    """
    max_event_time = running_max("happened_at")
    metrics = materialize(
        with_window_columns(
            materialize(deliveries), ["source"], _ARRIVAL_ORDER, newest=max_event_time
        ).select(
            "source",
            "kind",
            truncate_to_day("happened_at").alias("day"),
            micros_between("happened_at", "arrived_at").alias("delay"),
            micros_between("happened_at", "newest").alias("lag"),
        )
    )
    delays = value_distribution(metrics, _GROUP_KEYS, "delay").groupBy(_GROUP_KEYS)
    lags = metrics.groupBy(_GROUP_KEYS).agg(
        F.max("lag").alias("max_lag_us"),
        F.count_if(F.col("lag") > timedelta(hours=1) // MICROSECOND).alias(
            "lag_over_hour"
        ),
        F.count_if(F.col("lag") > timedelta(days=1) // MICROSECOND).alias(
            "lag_over_day"
        ),
    )
    return delays.agg(
        F.max("total").alias("deliveries"),
        percentile("delay", 50).alias("p50_us"),
        percentile("delay", 99).alias("p99_us"),
        F.max("delay").alias("max_us"),
    ).join(lags, _GROUP_KEYS)
