"""Enforce retention on a persistent store so that later ingestion cannot restore removed data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from followtrail.history.jobs import downsample
from followtrail.ingest.jobs import erase, ingest_loaded
from followtrail.registry.jobs import apply_deletes
from followtrail.sources.scratch import scratch_scope
from followtrail.sources.store import Store
from followtrail.sources.tables import ACCOUNTS, FETCH_CALLS, PROFILES, RESPONSES


@scratch_scope()
def enforce_retention(
    store: Store, requests: DataFrame, run_time: datetime, cutoff: datetime
) -> dict[str, int]:
    """Ingest the loaded responses, then delete, erase, downsample before `cutoff`, and compact.

    A final ingestion picks up responses loaded in the meantime. Every step is idempotent, so a
    restart produces the same tables. Returns the number of rows this run removed from each table.
    """
    ingest_loaded(store, run_time)
    initial_state = store.current()
    apply_deletes(store, requests)
    erase(store, requests)
    downsample(store, cutoff)
    with store.change() as draft:
        for table in (RESPONSES, PROFILES):
            draft.compact(table, draft.scattered_days(table))
    ingest_loaded(store, run_time)
    return draft.rows_lost_since(
        initial_state, [ACCOUNTS, PROFILES, RESPONSES, FETCH_CALLS]
    )
