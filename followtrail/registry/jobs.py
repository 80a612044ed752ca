"""Jobs that modify the stored registry.

Each job commits once, so an interrupted run leaves the store unchanged. Batches and delete requests
are logged in the same commit that applies them, which makes reruns idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followtrail.functions.time import timestamp_literal
from followtrail.history.jobs import LATEST_SNAPSHOTS
from followtrail.registry import delete, duplicates, renames, replay, upsert, vanished
from followtrail.registry.accounts import ACTIVE, max_account_id, list_accounts
from followtrail.registry.batches import read_entries, invalid_entries
from followtrail.sources.listings import (
    publish_json,
    publish_presorted_json,
    publish_new_rows,
)
from followtrail.sources.scratch import materialize, scratch_scope
from followtrail.sources.store import Transaction, Store, Version
from followtrail.sources.tables import ACCOUNTS, PROFILES, Table

BATCH_REPLIES = Table(
    "batch_replies",
    {
        "batch_id": "bigint",
        "refused": "boolean",
        "n_added": "bigint",
        "n_skipped": "bigint",
        "message": "string",
        "added": "array<string>",
        "skipped": "array<struct<username: string, reason: string>>",
    },
)
ENTRY_OUTCOMES = Table(
    "entry_outcomes",
    {
        "batch_id": "bigint",
        "entry_index": "int",
        "username": "string",
        "outcome": "string",
        "reason": "string",
    },
)
QUARANTINED_ENTRIES = Table(
    "quarantined_entries",
    {
        "batch_id": "bigint",
        "entry_index": "int",
        "received_at": "timestamp_ntz",
        "reason": "string",
        "username": "string",
        "status": "string",
        "body": "string",
    },
)
DELETE_OUTCOMES = Table(
    "delete_outcomes",
    {
        "request_id": "bigint",
        "username": "string",
        "outcome": "string",
        "account_id": "bigint",
        "snapshots_removed": "bigint",
    },
)
REPLAYED_CHANGES = Table(
    "replayed_changes", {"batch_id": "bigint", "request_id": "bigint"}
)
RETIRED_IDS = Table("retired_ids", {"account_id": "bigint"})


def bootstrap(store: Store, now: datetime, seed_usernames: Sequence[str] = ()) -> None:
    """Create the accounts and profiles tables if missing. Only a new registry is seeded."""
    with store.change() as txn:
        if seed_usernames and not txn.has(ACCOUNTS):
            usernames = F.posexplode(F.array_distinct(F.lit(list(seed_usernames))))
            seed_accounts = store.spark.range(1).select(
                usernames.alias("index", "username")
            )
            values = {
                "id": (F.col("index") + 1).cast("bigint"),
                "status": F.lit(ACTIVE),
                "created_at": timestamp_literal(now),
            }
            txn.append(ACCOUNTS, seed_accounts.withColumns(values))
        txn.create(ACCOUNTS)
        txn.create(PROFILES)


def last_issued_id(version: Version) -> int:
    """Return the highest account id ever issued, so that deleted ids are not reused."""
    return max_account_id(
        version.read(ACCOUNTS).select("id").union(version.read(RETIRED_IDS))
    )


def _filter_unapplied(
    version: Version, df: DataFrame, log: Table, key: str
) -> DataFrame:
    applied_keys = (
        version.read(log).select(key).union(version.read(REPLAYED_CHANGES).select(key))
    )
    return materialize(
        df.distinct().join(applied_keys.dropna(), key, "left_anti"), version.spark
    )


def unapplied_batches(version: Version, batches: DataFrame) -> DataFrame:
    """Return the distinct batches that have not been applied yet."""
    return _filter_unapplied(version, batches, BATCH_REPLIES, "batch_id")


def unapplied_requests(version: Version, requests: DataFrame) -> DataFrame:
    """Return the distinct delete requests that have not been applied yet."""
    return _filter_unapplied(version, requests, DELETE_OUTCOMES, "request_id")


def record_batch_outcomes(
    txn: Transaction, batches: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Evaluate the batches against the transaction's registry and log the outcomes.

    Returns the deduplicated changes, the new usernames numbered by arrival, and the replies.
    """
    accounts = txn.read(ACCOUNTS)
    entries = materialize(read_entries(batches))
    changes = materialize(upsert.deduplicate_entries(entries))
    numbered_inserts = upsert.number_new_usernames(changes, accounts)
    quarantined = txn.append(QUARANTINED_ENTRIES, invalid_entries(entries, batches))
    outcomes = upsert.entry_outcomes(entries, changes, accounts, numbered_inserts)
    logged_outcomes = txn.append(ENTRY_OUTCOMES, outcomes)
    # The replies need only the refused entries, and all of those are quarantined.
    verdicts = quarantined.withColumnRenamed("reason", "verdict")
    replies = upsert.batch_replies(batches, verdicts, logged_outcomes)
    return changes, numbered_inserts, txn.append(BATCH_REPLIES, replies)


@scratch_scope()
def apply_batches(store: Store, batches: DataFrame) -> DataFrame:
    """Upsert accounts by username, overwriting existing statuses, and return the new replies."""
    with store.change() as txn:
        txn.create(ACCOUNTS)
        pending_batches = unapplied_batches(txn, batches)
        if pending_batches.isEmpty():
            return BATCH_REPLIES.read(store.spark)
        changes, numbered_inserts, replies = record_batch_outcomes(txn, pending_batches)
        accounts = txn.read(ACCOUNTS)
        last_id = last_issued_id(txn)
        txn.replace(
            ACCOUNTS,
            upsert.upsert_accounts(accounts, changes, last_id, numbered_inserts),
        )
    return replies


def _drop_accounts(txn: Transaction, removed_ids: DataFrame) -> None:
    ids = removed_ids.select(F.col("account_id").alias("id"))
    txn.rewrite(
        ACCOUNTS, ids, lambda df: delete.exclude_removed_accounts(df, removed_ids)
    )


def _drop_snapshots(txn: Transaction, removed_ids: DataFrame) -> DataFrame:
    """Delete the given accounts' snapshots and return the `count` deleted per account."""
    with txn.in_step(LATEST_SNAPSHOTS, source=PROFILES):
        txn.rewrite(
            LATEST_SNAPSHOTS,
            removed_ids,
            lambda df: delete.exclude_removed_snapshots(df, removed_ids),
        )
        return txn.remove(PROFILES, removed_ids)


@scratch_scope()
def apply_deletes(store: Store, requests: DataFrame) -> DataFrame:
    """Delete the requested accounts and their snapshots, and return the new requests' outcomes."""
    with store.change() as txn:
        pending_requests = unapplied_requests(txn, requests)
        if pending_requests.isEmpty():
            return DELETE_OUTCOMES.read(store.spark)
        matched = materialize(
            delete.match_requests(pending_requests, txn.read(ACCOUNTS))
        )
        removed_ids = txn.append(RETIRED_IDS, delete.removed_accounts(matched))
        _drop_accounts(txn, removed_ids)
        outcomes = delete.with_outcome(matched, _drop_snapshots(txn, removed_ids))
        return txn.append(DELETE_OUTCOMES, outcomes)


def replay_in_draft(
    txn: Transaction, batches: DataFrame, requests: DataFrame
) -> replay.Replay:
    """Replay changes as `replay_changes` does, but within an existing transaction."""
    batches = unapplied_batches(txn, batches)
    requests = unapplied_requests(txn, requests)
    txn.append(
        REPLAYED_CHANGES, batches.unionByName(requests, allowMissingColumns=True)
    )
    accounts = txn.read(ACCOUNTS)
    entries = materialize(read_entries(batches))
    txn.append(QUARANTINED_ENTRIES, invalid_entries(entries, batches))
    result = replay.Replay(accounts, entries, requests, last_issued_id(txn))
    txn.replace(ACCOUNTS, result.final_accounts())
    txn.append(RETIRED_IDS, result.short_lived_ids().toDF("account_id"))
    removed_ids = accounts.select("id").join(txn.read(ACCOUNTS), "id", "left_anti")
    _drop_snapshots(txn, txn.append(RETIRED_IDS, removed_ids.toDF("account_id")))
    return result


@scratch_scope()
def replay_changes(store: Store, batches: DataFrame, requests: DataFrame) -> None:
    """Apply batches and delete requests in event-time order, skipping those already applied."""
    with store.change() as txn:
        replay_in_draft(txn, batches, requests)


def _merge_accounts(txn: Transaction, merges: DataFrame) -> None:
    """Delete each `account_id` and reassign its snapshots to the `survivor_id`."""
    if not merges.isEmpty():
        retired_ids = txn.append(RETIRED_IDS, merges)
        txn.rewrite(
            PROFILES, retired_ids, lambda df: duplicates.reassign_snapshots(df, merges)
        )
        _drop_accounts(txn, retired_ids)


def apply_renames(store: Store, lookups: DataFrame) -> DataFrame:
    """Merge each renamed user's accounts under the new username and return the renames."""
    with store.change() as txn:
        renamed = materialize(renames.renamed_accounts(txn.read(ACCOUNTS), lookups))
        is_survivor = F.col("account_id") == F.col("kept_id")
        new_usernames = renamed.filter(is_survivor).select(
            F.col("account_id").alias("id"), "new_username"
        )
        txn.rewrite(
            ACCOUNTS,
            new_usernames.select("id"),
            lambda df: renames.with_new_names(df, new_usernames),
        )
        merges = renamed.filter(~is_survivor).select(
            "account_id", F.col("kept_id").alias("survivor_id")
        )
        _merge_accounts(txn, merges)
    return renamed


def merge_duplicates(store: Store) -> DataFrame:
    """Deduplicate accounts by username, merging their histories, and return the merges applied."""
    with store.change() as txn:
        merges = materialize(duplicates.plan_account_merges(txn.read(ACCOUNTS)))
        _merge_accounts(txn, merges)
    return merges


def pause_missing_accounts(
    store: Store,
    responses: DataFrame,
    min_misses: int = vanished.MIN_CONSECUTIVE_MISSES,
) -> DataFrame:
    """Pause the active accounts whose profile no longer exists, and return them."""
    with store.change() as txn:
        missing_accounts = materialize(
            vanished.find_missing_accounts(txn.read(ACCOUNTS), responses, min_misses)
        )
        ids = missing_accounts.select(F.col("account_id").alias("id"))
        txn.rewrite(
            ACCOUNTS, ids, lambda df: vanished.with_new_status(df, missing_accounts)
        )
    return missing_accounts


def publish_accounts(accounts: DataFrame, output_path: str) -> DataFrame:
    """Write the sorted account listing as JSON, and return it."""
    listing = list_accounts(accounts)
    publish_presorted_json(listing, "list_position", output_path)
    return listing


def publish_replies(replies: DataFrame, output_path: str) -> None:
    """Write one JSON report per accepted batch."""
    accepted = replies.filter(~F.col("refused"))
    publish_json(
        accepted.select("batch_id", "message", "added", "skipped"), output_path
    )


def publish_delete_replies(matched: DataFrame, output_path: str) -> DataFrame:
    """Write a JSON reply for each matched request not yet published, and return all replies."""
    replies = delete.delete_replies(matched)
    body = F.create_map("reply_key", "reply_text").alias("body")
    publish_new_rows(
        replies.select("request_id", "http_status", body), "request_id", output_path
    )
    return replies
