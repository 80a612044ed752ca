"""Rebuild the state of a live service from its logs of batches, deletes and responses."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followtrail.functions.time import timestamp_literal
from followtrail.ingest.jobs import quarantine_failures
from followtrail.ingest.snapshots import build_snapshots, extract_distinct_fetches
from followtrail.operators.asof import asof_join
from followtrail.operators.keyed import filter_new_rows
from followtrail.operators.skew import salted_join
from followtrail.registry.jobs import replay_in_draft
from followtrail.sources.footers import parquet_aggregate_pushdown
from followtrail.sources.scratch import materialize, scratch_scope
from followtrail.sources.store import Store
from followtrail.sources.tables import ACCOUNTS, PROFILES, Table

REPLAYED_RESPONSES = Table("replayed_responses", {"response_id": "bigint"})


@scratch_scope()
def replay_history(
    store: Store,
    batches: DataFrame,
    requests: DataFrame,
    responses: DataFrame,
    run_time: datetime,
) -> None:
    """Apply batches, delete requests and responses together in event-time order.

    Each response is assigned to the lowest account id that was active under its username at fetch
    time (`run_time` if missing). Its snapshot is dropped if that account is later deleted. All
    changes go into a single commit that also records the processed input, so reruns are idempotent.
    """
    with store.change() as draft:
        existing_ids = draft.read(PROFILES).select(F.col("id").alias("response_id"))
        owners = materialize(replay_in_draft(draft, batches, requests).owners())
        fetches = materialize(extract_distinct_fetches(responses))
        if draft.locations(REPLAYED_RESPONSES):
            replayed = draft.read(REPLAYED_RESPONSES)
            fetches = materialize(filter_new_rows(fetches, replayed, "response_id"))
        draft.append(REPLAYED_RESPONSES, fetches)

        event_time = F.coalesce("fetched_at", timestamp_literal(run_time)).alias("time")
        with_owners = asof_join(
            fetches.select("response_id", "username", event_time),
            owners,
            ["username"],
            "time",
            "at",
        )
        with parquet_aggregate_pushdown(draft.spark):
            matches = materialize(
                with_owners.select("response_id", "match.account_id").dropna()
            )
            new_matches = filter_new_rows(matches, existing_ids, "response_id")
        tracked_fetches = fetches.join(matches, "response_id")
        quarantine_failures(draft, tracked_fetches)

        remaining_accounts = draft.read(ACCOUNTS).select(
            F.col("id").alias("account_id")
        )
        retained_matches = salted_join(
            new_matches,
            remaining_accounts,
            ["account_id"],
            "left_semi",
            spread_by="response_id",
            sized_like=matches,
        )
        draft.append(
            PROFILES,
            build_snapshots(fetches.join(retained_matches, "response_id"), run_time),
        )
