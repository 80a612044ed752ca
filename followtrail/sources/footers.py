"""Aggregate pushdown using Parquet footer statistics."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from followtrail.session import settings

# Only the DataSource V2 Parquet reader supports aggregate pushdown.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def parquet_aggregate_pushdown(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable aggregate pushdown, so tables loaded and counted inside the block are not scanned.

    This also applies to the min and max of an integer column, provided it contains no nulls.
    """
    return settings(spark, _AGGREGATE_PUSHDOWN_SETTINGS)
