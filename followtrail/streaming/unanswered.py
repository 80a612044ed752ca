"""Match the call and response streams to track unanswered calls.

A stream-stream outer join emits an unmatched call only after the watermark passes and cannot
retract it, but a response must count however late it is delivered. Each response is therefore
stored as the range of send times it matches, in time slots as long as the timeout. It covers its
own slot up to `fetched_at` and the previous slot from `fetched_at` minus the timeout, so two
timestamps per username and slot are sufficient.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followtrail.functions.time import time_bucket_index, time_bucket_start
from followtrail.monitoring.calls import CALL_TIMEOUT
from followtrail.operators.skew import salted_join
from followtrail.sources.scratch import materialize
from followtrail.sources.store import Transaction, Store, collect_day_partitions
from followtrail.sources.tables import Table
from followtrail.streaming.runner import apply_exactly_once

ANSWERED_SLOTS = Table(
    "answered_slots",
    {
        "username": "string",
        "slot": "timestamp_ntz",
        "answered_until": "timestamp_ntz",
        "answered_from": "timestamp_ntz",
    },
    by_day_of="slot",
)
UNANSWERED_CALLS = Table(
    "unanswered_calls",
    {
        "call_id": "bigint",
        "username": "string",
        "run_id": "bigint",
        "sent_at": "timestamp_ntz",
    },
    by_day_of="sent_at",
)


def _truncate_to_slot(timestamp: Column | str) -> Column:
    return time_bucket_start(time_bucket_index(timestamp, CALL_TIMEOUT), CALL_TIMEOUT)


def _merge_answered_slots(slot_bounds: DataFrame) -> DataFrame:
    return slot_bounds.groupBy("username", "slot").agg(
        F.max("answered_until").alias("answered_until"),
        F.min("answered_from").alias("answered_from"),
    )


def _build_answered_slots(responses: DataFrame) -> DataFrame:
    latest = F.col("fetched_at")
    null_ts = F.lit(None).cast("timestamp_ntz")
    earliest = latest - F.lit(CALL_TIMEOUT)
    bounds = F.stack(
        F.lit(2),
        _truncate_to_slot(latest),
        latest,
        null_ts,
        _truncate_to_slot(earliest),
        null_ts,
        earliest,
    )
    slot_cols = bounds.alias("slot", "answered_until", "answered_from")
    return _merge_answered_slots(responses.select("username", slot_cols))


def _merge_events(draft: Transaction, events: DataFrame) -> None:
    events = materialize(events, draft.spark)
    calls = events.dropna(subset="call_id").select(UNANSWERED_CALLS.columns)
    answered_slots = draft.append(
        ANSWERED_SLOTS, _build_answered_slots(events.dropna(subset="fetched_at"))
    )
    days = collect_day_partitions(
        calls.select("sent_at").union(answered_slots.select("slot")), "sent_at"
    )
    stored_calls = draft.read(UNANSWERED_CALLS, days)
    pending_calls = stored_calls.unionByName(calls).withColumn(
        "slot", _truncate_to_slot("sent_at")
    )
    joined = salted_join(
        pending_calls.distinct(),
        _merge_answered_slots(draft.read(ANSWERED_SLOTS, days)),
        ["username", "slot"],
        "left",
        spread_by="call_id",
        sized_like=pending_calls,
    )
    sent_at = F.col("sent_at")
    is_answered = (sent_at <= F.col("answered_until")) | (
        sent_at >= F.col("answered_from")
    )
    draft.replace_days(
        UNANSWERED_CALLS, days, joined.filter(~is_answered.eqNullSafe(True))
    )


def stream_unanswered(store: Store, calls: DataFrame, responses: DataFrame) -> None:
    """Update the unanswered calls table as calls and responses arrive in any order."""
    events = calls.unionByName(
        responses.select("username", "fetched_at"), allowMissingColumns=True
    )
    apply_exactly_once(events, store, "unanswered", _merge_events)
