"""One end-to-end pipeline run: update the registry, apply deletes, ingest snapshots and publish."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from followtrail.history.jobs import (
    LATEST_SNAPSHOTS,
    publish_leaderboard,
    refresh_latest,
)
from followtrail.ingest.jobs import ingest
from followtrail.registry.jobs import apply_batches, apply_deletes, bootstrap
from followtrail.sources.store import Store
from followtrail.sources.tables import ACCOUNTS


def run_cycle(
    store: Store,
    batches: DataFrame,
    requests: DataFrame,
    responses: DataFrame,
    output: str,
    run_time: datetime,
    seed_usernames: Sequence[str] = (),
) -> DataFrame:
    """Run the jobs in sequence and return the leaderboard published to `output`.

    Every job skips input that it has already processed, so a restart with the same arguments
    resumes where the last run stopped and produces the same tables.
    """
    bootstrap(store, run_time, seed_usernames)
    apply_batches(store, batches)
    apply_deletes(store, requests)
    ingest(store, responses, run_time)
    refresh_latest(store)
    return publish_leaderboard(
        store.read(ACCOUNTS), store.read(LATEST_SNAPSHOTS), output
    )
