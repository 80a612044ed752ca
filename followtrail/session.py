"""Spark session set-up."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark import SparkConf, cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the library's defaults. Leave `master` unset under spark-submit."""
    conf = SparkConf().setAll(list({**DEFAULT_SETTINGS, **(settings or {})}.items()))
    if master:
        conf.setMaster(master)
    return SparkSession.builder.appName("followtrail").config(conf=conf).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def trigger_executor_gc(spark: SparkSession) -> None:
    """Request a full GC on the executors, with one task per core, to release unused heap to the OS.

    A heap that has grown during shuffles does not shrink until a full GC, and Python workers can
    only use the executor memory that the heap leaves free.
    """
    num_cores = spark.sparkContext.defaultParallelism
    gc_expr = F.java_method(F.lit("java.lang.System"), F.lit("gc"))
    spark.range(num_cores, numPartitions=num_cores).select(gc_expr).collect()


def pickle_by_value(function: Callable) -> Callable:
    """Pickle the function's module by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function
