"""Incrementally update the snapshot history, the latest snapshots and the leaderboard."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followtrail.functions.time import format_iso_timestamp
from followtrail.history.jobs import LATEST_SNAPSHOTS, merge_latest, refresh_latest
from followtrail.history.latest import get_current_profiles, leaderboard_sort_keys
from followtrail.ingest.jobs import ingest
from followtrail.sources.listings import latest_version_path, publish_json
from followtrail.sources.store import Store, Version
from followtrail.sources.tables import ACCOUNTS
from followtrail.streaming.runner import apply_exactly_once, run_per_batch

LEADERBOARD_SIZE = 100

# Separate from LATEST_SNAPSHOTS, which is rebuilt from the store's own history.
STREAMED_LATEST = replace(LATEST_SNAPSHOTS, name="streamed_latest")


def stream_ingest(store: Store, responses: DataFrame, run_time: datetime) -> None:
    """Ingest the responses received since the last checkpoint, for the scheduled scrape run."""
    run_per_batch(
        responses, store, "ingest", lambda batch: ingest(store, batch, run_time)
    )


def stream_latest(store: Store, profiles: DataFrame) -> None:
    """Maintain the latest snapshot per account.

    Account state never expires, and a late-arriving row never overwrites a newer snapshot.
    """
    apply_exactly_once(
        profiles,
        store,
        STREAMED_LATEST.name,
        partial(merge_latest, table=STREAMED_LATEST),
    )


def top_accounts(version: Version, top_n: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the top active accounts by latest stored follower count, with the rank as `place`."""
    current_profiles = get_current_profiles(
        version.read(ACCOUNTS), version.read(LATEST_SNAPSHOTS)
    )
    row = F.struct("account_id", "username", "follower_count", "checked_at").alias(
        "row"
    )
    sortable_row = F.struct(-F.col("follower_count").cast("bigint"), "username", row)
    return (
        current_profiles.dropna(subset="follower_count")
        .orderBy(leaderboard_sort_keys())
        .limit(top_n)
        .agg(F.sort_array(F.collect_list(sortable_row)).alias("top"))
        .select(F.posexplode("top.row").alias("index", "row"))
        .select((F.col("index") + 1).alias("place"), "row.*")
    )


def stream_leaderboard(
    store: Store,
    responses: DataFrame,
    output_dir: str,
    run_time: datetime,
    top_n: int = LEADERBOARD_SIZE,
) -> None:
    """Ingest incoming responses and publish an updated leaderboard after each micro-batch."""

    def publish_leaderboard() -> None:
        refresh_latest(store)
        leaderboard = top_accounts(store.current(), top_n)
        publish_json(
            leaderboard.withColumn("checked_at", format_iso_timestamp("checked_at")),
            output_dir,
        )

    def ingest_and_publish(batch: DataFrame) -> None:
        ingest(store, batch, run_time)
        publish_leaderboard()

    run_per_batch(responses, store, "leaderboard", ingest_and_publish)
    if latest_version_path(store.spark, output_dir) is None:
        publish_leaderboard()
