"""Load tables by name, from a store or from a plain folder containing `<table>.parquet`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from followtrail.sources.scratch import scratch_location
from followtrail.sources.store import Store
from followtrail.sources.tables import Table


def plain_table_path(data_dir: str, table: Table) -> str:
    """Return the path of a table's Parquet file or folder within a plain data folder."""
    return f"{data_dir}/{table.name}.parquet"


def _table_locations(spark: SparkSession, data_dir: str, table: Table) -> list[str]:
    snapshot = Store(spark, data_dir).current()
    return (
        snapshot.locations(table)
        if snapshot.has(table)
        else [plain_table_path(data_dir, table)]
    )


def load(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema."""
    return table.read(spark, *_table_locations(spark, data_dir, table))


def load_period(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    *,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Read a superset of the rows in a date range, pruning day partitions when reading a store."""
    snapshot = Store(spark, data_dir).current()
    if snapshot.has(table):
        return snapshot.read_period(table, first, last)
    return load(spark, data_dir, table)


def create_scratch_store(spark: SparkSession, data_dir: str, *tables: Table) -> Store:
    """Create a scratch store seeded with the tables, so a job can run without modifying them."""
    store = Store(spark, scratch_location(spark, "store"))
    with store.change() as txn:
        for table in tables:
            txn.attach(table, *_table_locations(spark, data_dir, table))
    return store
