"""Read landed text files into input DataFrames for the ingestion jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followtrail.functions.ids import derive_id
from followtrail.functions.time import to_utc_ntz
from followtrail.operators.ordered import with_global_row_number
from followtrail.operators.skew import with_size_stats, salted_join


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read each line with its `file_name` and a `line_id` numbered across all files in path order.

    Adding files shifts those ids, so `origin` is a stable id based on the path and line offset.
    """
    lines_df = spark.read.text(location).select(
        F.col("value").alias("line_text"),
        "_metadata.file_name",
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("serial"),
    )
    numbered_df = with_global_row_number(
        lines_df, ["file_path", "file_block_start", "serial"], "line_id"
    )
    first_ids_df = numbered_df.groupBy("file_path").agg(
        F.min("line_id").alias("first_id")
    )
    origin = derive_id("file_path", F.col("line_id") - F.col("first_id")).alias(
        "origin"
    )
    joined_df = salted_join(
        numbered_df, with_size_stats(first_ids_df), ["file_path"], spread_by="line_id"
    )
    return joined_df.select("line_id", "file_name", "line_text", origin)


def read_batch_files(spark: SparkSession, location: str) -> DataFrame:
    """Read each file as one account batch, using its modification time in UTC as `received_at`.

    `batch_id` is derived from the path and that time, so a file is only reapplied if it changes.
    """
    modified_at = F.col("_metadata.file_modification_time")
    return spark.read.text(location, wholetext=True).select(
        derive_id("_metadata.file_path", modified_at).alias("batch_id"),
        to_utc_ntz(modified_at).alias("received_at"),
        F.col("value").alias("body"),
    )
