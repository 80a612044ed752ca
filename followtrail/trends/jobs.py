"""Maintain daily HyperLogLog sketches for estimating distinct accounts over any date range."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followtrail.sources.store import Store
from followtrail.sources.tables import PROFILES, Table
from followtrail.trends.audience import daily_sketches

DAILY_SKETCHES = Table(
    "daily_sketches", {"day": "date", "snapshots": "bigint", "sketch": "binary"}
)


def refresh_sketches(store: Store) -> DataFrame:
    """Merge snapshots appended since the last refresh into the sketches and return the result."""
    with store.change() as txn:
        new_snapshots = txn.catch_up(DAILY_SKETCHES, source=PROFILES)
        all_sketches = txn.read(DAILY_SKETCHES).unionByName(
            daily_sketches(new_snapshots)
        )
        merged = all_sketches.groupBy("day").agg(
            F.sum("snapshots").alias("snapshots"),
            F.hll_union_agg("sketch").alias("sketch"),
        )
        txn.replace(DAILY_SKETCHES, merged)
    return store.read(DAILY_SKETCHES)
