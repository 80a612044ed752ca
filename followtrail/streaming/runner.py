"""Read incoming files as a stream and apply each micro-batch to a store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from followtrail.sources.files import Folder
from followtrail.sources.scratch import materialize, scratch_scope
from followtrail.sources.store import Transaction, Store, collect_day_partitions
from followtrail.sources.tables import Table

_MAX_FILE_AGE = "36500d"


def read_parquet_stream(
    spark: SparkSession, table: Table, location: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files at `location` as a stream with the table's schema."""
    if Folder(spark, location).is_file():
        # Spark only streams from directories and globs, so match a single file with a glob.
        parent_dir, _, file_name = Folder(spark, location).uri.rpartition("/")
        location = f"{parent_dir}/{{{file_name}}}"
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    reader = spark.readStream.schema(table.schema).option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(location).select(table.columns)


def _run_until_complete(
    stream: DataFrame,
    store: Store,
    stream_name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Run the streaming query until all available input has been processed."""
    (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{store.root.uri}/_streams/{stream_name}")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def run_per_batch(
    stream: DataFrame,
    store: Store,
    stream_name: str,
    job: Callable[[DataFrame], object],
) -> None:
    """Run `job` at least once per micro-batch. The last batch may be replayed after a restart."""

    def process_batch(batch: DataFrame, _: int) -> None:
        with scratch_scope():
            job(batch)

    _run_until_complete(stream, store, stream_name, process_batch)


def apply_exactly_once(
    stream: DataFrame,
    store: Store,
    stream_name: str,
    apply_batch: Callable[[Transaction, DataFrame], object],
) -> None:
    """Apply each micro-batch to the store exactly once.

    The batch ID is committed together with the changes, so a replay after a restart is skipped.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(), store.change() as txn:
            if txn.last_batches.get(stream_name) != batch_id:
                apply_batch(txn, batch)
                txn.last_batches[stream_name] = batch_id

    _run_until_complete(stream, store, stream_name, process_batch)


def apply_deduplicated(
    stream: DataFrame,
    store: Store,
    stream_name: str,
    apply_batch: Callable[[Transaction, DataFrame], object],
    seen_table: Table,
) -> None:
    """Like `apply_exactly_once`, but also deduplicate rows within and across micro-batches.

    `seen_table` stores the ID and event time of each processed row, partitioned by day. Duplicates
    share an event time, so a micro-batch reads only its own day partitions, and no row is dropped
    for arriving late.
    """

    def apply_new_rows(txn: Transaction, batch: DataFrame) -> None:
        batch = materialize(batch, store.spark)
        seen_keys = txn.read(
            seen_table, collect_day_partitions(batch, seen_table.by_day_of)
        )
        new_rows = materialize(
            batch.distinct().join(seen_keys, seen_table.columns, "left_anti")
        )
        txn.append(seen_table, new_rows)
        apply_batch(txn, new_rows)

    apply_exactly_once(stream, store, stream_name, apply_new_rows)
