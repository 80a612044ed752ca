"""Maintenance and publishing jobs for the stored history. Each job commits at most once."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from followtrail.history import retention
from followtrail.history.latest import (
    get_latest_snapshots,
    leaderboard,
    get_snapshot_upserts,
)
from followtrail.history.lookup import build_history_documents
from followtrail.sources.datasets import load
from followtrail.sources.listings import publish_lines, publish_presorted_json
from followtrail.sources.scratch import materialize
from followtrail.sources.store import Transaction, Store
from followtrail.sources.tables import PROFILES, Table

LATEST_SNAPSHOTS = Table("latest_snapshots", PROFILES.types, by_bucket_of="account_id")


def merge_latest(
    draft: Transaction, arrivals: DataFrame, table: Table = LATEST_SNAPSHOTS
) -> DataFrame:
    """Upsert snapshots into a latest snapshots table and return the inserted or replaced rows."""
    if not draft.locations(table):
        initial_snapshots = draft.append(table, get_latest_snapshots(arrivals))
        return get_snapshot_upserts(table.read(draft.spark), initial_snapshots)
    latest_incoming = materialize(get_latest_snapshots(arrivals), draft.spark)
    upserts = materialize(
        get_snapshot_upserts(
            draft.read_buckets(table, latest_incoming), latest_incoming
        )
    )
    if not upserts.isEmpty():
        draft.merge(table, upserts, ["account_id"])
    return upserts


def load_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each account's latest snapshot.

    For a refreshed store, only the history appended since the last refresh is scanned.
    """
    store_state = Store(spark, data_dir).current()
    new_snapshots = store_state.backlog(LATEST_SNAPSHOTS, source=PROFILES)
    if new_snapshots is None:
        return get_latest_snapshots(load(spark, data_dir, PROFILES))
    return get_latest_snapshots(store_state.read(LATEST_SNAPSHOTS).union(new_snapshots))


def refresh_latest(store: Store) -> DataFrame:
    """Incrementally refresh the latest snapshots table and return the changed rows.

    Only snapshots appended since the last refresh are read. The table is fully rebuilt on the
    first run and after stored snapshots have been rewritten.
    """
    with store.change() as txn:
        return merge_latest(txn, txn.catch_up(LATEST_SNAPSHOTS, source=PROFILES))


def compact(store: Store, table: Table, days: Collection[str] | None = None) -> None:
    """Compact a table, or the given days, into fewer files. Attached data is partitioned by day."""
    with store.change() as txn:
        txn.compact(table, days)


def downsample(store: Store, cutoff: datetime) -> None:
    """Keep one snapshot per account and week before `cutoff`.

    Weeks with nothing to remove are not rewritten.
    """
    with store.change() as txn, txn.in_step(LATEST_SNAPSHOTS, source=PROFILES):
        days = retention.find_days_to_downsample(
            txn.read_period(PROFILES, None, cutoff.date()), cutoff
        )
        if days:
            all_before_cutoff = (
                txn.is_by_day(PROFILES) and cutoff.date().isoformat() not in days
            )
            txn.rewrite(
                PROFILES,
                lambda df: df.filter(retention.is_eligible_for_downsampling(cutoff)),
                lambda df: retention.downsample_history(
                    df, cutoff, all_old=all_before_cutoff
                ),
                days,
            )


def publish_leaderboard(
    accounts: DataFrame, latest_snapshots: DataFrame, output: str
) -> DataFrame:
    """Write the leaderboard as JSON in rank order and return it."""
    ranked_profiles = leaderboard(accounts, latest_snapshots)
    publish_presorted_json(ranked_profiles, "list_position", output)
    return ranked_profiles


def export_history(accounts: DataFrame, profiles: DataFrame, output: str) -> DataFrame:
    """Write all snapshots as JSON Lines and return the documents with their IDs."""
    documents = materialize(build_history_documents(accounts, profiles))
    publish_lines(documents.select("document"), output)
    return documents
