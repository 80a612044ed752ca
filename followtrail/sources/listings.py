"""Versioned exports for consumers outside Spark.

Each JSON export is written to the next numbered version under its location. Consumers read the
latest complete version, so they never see partial output, even if a job is interrupted.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followtrail.functions.json import json_object
from followtrail.sources.files import Folder

_VERSION_PATTERN = re.compile(r"edition-\d{8}")


def _list_versions(output_dir: Folder) -> list[str]:
    return [name for name in output_dir.names() if _VERSION_PATTERN.fullmatch(name)]


def _next_version_path(spark: SparkSession, location: str) -> str:
    output_dir = Folder(spark, location)
    latest = max(
        (int(name.removeprefix("edition-")) for name in _list_versions(output_dir)),
        default=0,
    )
    return f"{output_dir.uri}/edition-{latest + 1:08d}"


def publish_lines(lines_df: DataFrame, location: str) -> str:
    """Write a DataFrame with a single string column as a new version and return its path."""
    version_path = _next_version_path(lines_df.sparkSession, location)
    lines_df.write.text(version_path)
    return version_path


def publish_json(df: DataFrame, location: str) -> str:
    """Write rows as JSON Lines, including null fields, and return the new version's path.

    Sort order is preserved when the part files are read in file name order.
    """
    return publish_lines(df.select(json_object(*df.columns)), location)


def publish_presorted_json(df: DataFrame, row_number_col: str, location: str) -> str:
    """Publish the direct output of `with_global_row_number` as sorted JSON without another shuffle.

    The input is already stored in sorted files. Each input split is written to a subfolder named
    after it, so sort order is preserved when the part files are read in path order.
    """
    part_number = F.lpad(
        F.regexp_extract(F.input_file_name(), r"/part-(\d+)[^/]*$", 1), 7, "0"
    )
    file_counter = F.regexp_extract(F.input_file_name(), r"-(c\d+)\.[^/]*$", 1)
    split_id = F.concat_ws(
        "-", part_number, file_counter, F.lpad(F.input_file_block_start(), 13, "0")
    )
    lines_df = df.select(
        split_id.alias("stretch"), row_number_col, json_object(*df.columns)
    )
    version_path = _next_version_path(df.sparkSession, location)
    sorted_df = lines_df.sortWithinPartitions("stretch", row_number_col).drop(
        row_number_col
    )
    sorted_df.write.partitionBy("stretch").text(version_path)
    return version_path


def publish_new_rows(df: DataFrame, key_col: str, location: str) -> None:
    """Publish rows whose integer key is in no earlier version. Consumers must read all versions."""
    spark = df.sparkSession
    if version_paths := list_complete_versions(spark, location):
        published_df = spark.read.schema(f"{key_col} bigint").json(version_paths)
        df = df.join(published_df, key_col, "left_anti").select(df.columns)
    publish_json(df, location)


def list_complete_versions(spark: SparkSession, location: str) -> list[str]:
    """Return the paths of all versions that have a `_SUCCESS` marker, oldest first."""
    output_dir = Folder(spark, location)
    return [
        f"{output_dir.uri}/{name.partition('/')[0]}"
        for name in output_dir.names("edition-*/_SUCCESS")
    ]


def latest_version_path(spark: SparkSession, location: str) -> str | None:
    """Return the path of the latest complete version, or None if there is none."""
    return max(list_complete_versions(spark, location), default=None)


def show_or_save(df: DataFrame, location: str | None) -> None:
    """Write `df` to a new Parquet folder, or show its first rows if no location is given."""
    if location:
        df.write.parquet(location)
    else:
        df.show(truncate=40)
