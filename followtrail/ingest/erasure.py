"""Propagate delete requests to the raw responses and the call log."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followtrail.operators.skew import salted_join


class LogColumns(NamedTuple):
    """The id and timestamp column names of a log table."""

    id: str
    time: str


RESPONSE_LOG = LogColumns("response_id", "fetched_at")
CALL_LOG = LogColumns("call_id", "sent_at")


def get_erasure_cutoffs(requests: DataFrame) -> DataFrame:
    """Return the latest delete request time for each username.

    Rows after this cutoff are retained because the username may have been added again.
    """
    return requests.groupBy("username").agg(F.max("requested_at").alias("erased_until"))


def _with_erased_flag(
    rows: DataFrame, log: LogColumns, limits: DataFrame, how: str
) -> DataFrame:
    event_time = F.col(log.time)
    cutoff = F.col("erased_until")
    # Duplicates count separately here, so add the partition id to the salt to keep them distributed.
    salt_key = F.struct(log.id, F.spark_partition_id())
    joined = salted_join(rows, limits, ["username"], how, spread_by=salt_key)
    return joined.withColumn(
        "erased", cutoff.isNotNull() & (event_time.isNull() | (event_time <= cutoff))
    )


def without_erased(rows: DataFrame, log: LogColumns, limits: DataFrame) -> DataFrame:
    """Drop rows covered by a delete request, including that username's null-timestamp rows."""
    return (
        _with_erased_flag(rows, log, limits, "left")
        .filter(~F.col("erased"))
        .select(rows.columns)
    )


def erased_rows(rows: DataFrame, log: LogColumns, limits: DataFrame) -> DataFrame:
    """Return the rows covered by a delete request."""
    return _with_erased_flag(rows, log, limits, "inner").filter("erased")


def _count_erased_and_kept(
    rows: DataFrame, log: LogColumns, limits: DataFrame, prefix: str
) -> DataFrame:
    by_username = _with_erased_flag(rows, log, limits, "inner").groupBy("username")
    return by_username.agg(
        F.count_if("erased").alias(f"{prefix}_erased"),
        F.count_if(~F.col("erased")).alias(f"{prefix}_kept"),
    )


def build_erasure_report(
    limits: DataFrame, responses: DataFrame, calls: DataFrame
) -> DataFrame:
    """Count the erased and retained rows in each log per requested username."""
    return (
        limits.join(
            _count_erased_and_kept(responses, RESPONSE_LOG, limits, "responses"),
            "username",
            "left",
        )
        .join(
            _count_erased_and_kept(calls, CALL_LOG, limits, "calls"), "username", "left"
        )
        .fillna(0)
    )
