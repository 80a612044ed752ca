"""Materialize intermediate results to shared storage, where they survive executor loss."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from followtrail.session import settings, get_shuffle_partitions
from followtrail.sources.files import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
LOCAL_FOLDER_VARIABLE = "FOLLOWTRAIL_LOCAL_SCRATCH"

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scoped_temp_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's configured checkpoint directory.

    The directory is optional only in local mode, which falls back to the
    `FOLLOWTRAIL_LOCAL_SCRATCH` environment variable and then to the warehouse directory.
    """
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return os.environ.get(LOCAL_FOLDER_VARIABLE) or spark.conf.get(
        "spark.sql.warehouse.dir"
    )


def scratch_location(spark: SparkSession, label: str) -> str:
    """Return a new temp path, deleted when the enclosing `scratch_scope` or application exits."""
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    _scoped_temp_folders.get([]).append(folder)
    return f"{folder.uri}/{label}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in the block on exit. Results must be saved elsewhere."""
    temp_folders: list[TemporaryFolder] = []
    token = _scoped_temp_folders.set(temp_folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for folder in temp_folders:
            folder.discard()


def _store(rows: DataFrame, location: str, compression: str | None) -> None:
    with settings(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(location, compression=compression)


def materialize(
    rows: DataFrame,
    spark: SparkSession | None = None,
    *,
    compression: str | None = None,
) -> DataFrame:
    """Write `rows` to scratch storage and read them back to truncate their lineage.

    Unlike a checkpoint, Parquet gives downstream plans accurate size statistics and supports column
    pruning. Upstream shuffle files are cleaned up immediately. `spark` is the session used to read
    the result and defaults to the DataFrame's own session.
    """
    spark = spark or rows.sparkSession
    location = scratch_location(spark, "rows")
    _store(rows, location, compression)
    return spark.read.schema(rows.schema).parquet(location)


def materialize_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build` and delete the intermediate scratch data it created."""
    location = scratch_location(spark, "rows")
    with scratch_scope():
        _store(df := build(), location, None)
    return spark.read.schema(df.schema).parquet(location)


def materialize_bucketed(
    spark: SparkSession, build: Callable[[], DataFrame], key: str
) -> DataFrame:
    """Like `materialize_and_clean_up`, but bucketed so joins and groupings on `key` skip a shuffle.

    Bucketing requires a catalog table. It is dropped immediately, which leaves its files intact.
    """
    location = scratch_location(spark, "rows")
    table_name = f"followtrail_{uuid4().hex}"
    try:
        with scratch_scope():
            writer = build().write.bucketBy(get_shuffle_partitions(spark), key)
            with settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
                writer.saveAsTable(
                    table_name, "parquet", path=location, compression="zstd"
                )
        return spark.table(table_name).select("*")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def materialized_alone(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a function whose first argument is a DataFrame in `materialize_and_clean_up`."""

    @wraps(function)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        return materialize_and_clean_up(
            rows.sparkSession, lambda: function(rows, *args, **kwargs)
        )

    return wrapper
