"""Catalog of the tables that a store can hold, with lookup by name."""

from __future__ import annotations

from followtrail.content import jobs as content
from followtrail.history import jobs as history
from followtrail.ingest import jobs as ingest
from followtrail.plans.replay import REPLAYED_RESPONSES
from followtrail.registry import jobs as registry
from followtrail.sources.tables import INPUT_TABLES, Table
from followtrail.streaming import alerts, bursts, health, unanswered
from followtrail.streaming.registry import LATEST_ENTRIES
from followtrail.streaming.snapshots import STREAMED_LATEST
from followtrail.trends import jobs as trends

STORED_TABLES = [
    *INPUT_TABLES,
    registry.BATCH_REPLIES,
    registry.ENTRY_OUTCOMES,
    registry.QUARANTINED_ENTRIES,
    registry.DELETE_OUTCOMES,
    registry.REPLAYED_CHANGES,
    registry.RETIRED_IDS,
    ingest.QUARANTINED_RESPONSES,
    ingest.QUARANTINED_RESPONSE_LINES,
    ingest.QUARANTINED_DUMP_LINES,
    ingest.SEEN_LINES,
    history.LATEST_SNAPSHOTS,
    trends.DAILY_SKETCHES,
    content.PROFILE_VERSIONS,
    REPLAYED_RESPONSES,
    LATEST_ENTRIES,
    STREAMED_LATEST,
    alerts.CLOSING_READINGS,
    alerts.FOLLOWER_ALERTS,
    bursts.CALL_SPANS,
    bursts.SEEN_CALLS,
    health.FETCH_HEALTH,
    health.SEEN_RESPONSES,
    unanswered.ANSWERED_SLOTS,
    unanswered.UNANSWERED_CALLS,
]


def get_table(name: str) -> Table:
    """Return the table with the given name, or raise ValueError if it is unknown."""
    by_name = {table.name: table for table in STORED_TABLES}
    if name not in by_name:
        raise ValueError(f"unknown table {name!r}; choose one of {', '.join(by_name)}")
    return by_name[name]
