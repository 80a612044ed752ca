"""Registry queries over a data directory. Queries that modify tables use a scratch store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followtrail.history.counts import build_account_inventory, with_snapshot_count
from followtrail.operators.skew import salted_join
from followtrail.registry import delete, duplicates, jobs, lookalikes, status, upsert
from followtrail.registry.batches import load_batches, read_entries, invalid_entries
from followtrail.registry.vanished import MIN_CONSECUTIVE_MISSES
from followtrail.sources.datasets import load, create_scratch_store
from followtrail.sources.scratch import materialize, scratch_location
from followtrail.sources.tables import (
    ACCOUNT_BATCHES,
    ACCOUNTS,
    DELETE_REQUESTS,
    PROFILES,
    RESPONSES,
    USER_LOOKUPS,
)


def _load_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(read_entries(load_batches(spark, data_dir)))


def _compute_outcomes(entries: DataFrame, accounts: DataFrame) -> DataFrame:
    return upsert.entry_outcomes(entries, upsert.deduplicate_entries(entries), accounts)


def list_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all registered accounts, newest first."""
    output_path = scratch_location(spark, "accounts")
    return jobs.publish_accounts(load(spark, data_dir, ACCOUNTS), output_path)


def read_account_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch entries in list order, each with its validation result."""
    entries = _load_entries(spark, data_dir)
    with create_scratch_store(spark, data_dir).change() as txn:
        invalid = invalid_entries(entries, load_batches(spark, data_dir))
        txn.append(jobs.QUARANTINED_ENTRIES, invalid)
    return entries


def upsert_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry after the batches insert new usernames and update existing statuses."""
    store = create_scratch_store(spark, data_dir, ACCOUNTS)
    jobs.apply_batches(store, load(spark, data_dir, ACCOUNT_BATCHES))
    return store.read(ACCOUNTS)


def upsert_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch entry's outcome (added, updated or rejected) and the reason."""
    return _compute_outcomes(
        _load_entries(spark, data_dir), load(spark, data_dir, ACCOUNTS)
    )


def upsert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's reply, with counts of added and skipped usernames."""
    entries = _load_entries(spark, data_dir)
    outcomes = _compute_outcomes(entries, load(spark, data_dir, ACCOUNTS))
    batch_ids = load(spark, data_dir, ACCOUNT_BATCHES).select("batch_id").distinct()
    replies = materialize(upsert.batch_replies(batch_ids, entries, outcomes))
    jobs.publish_replies(replies, scratch_location(spark, "replies"))
    return replies.drop("added", "skipped")


def delete_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the delete requests and summarize remaining accounts and snapshots by account id."""
    store = create_scratch_store(spark, data_dir, ACCOUNTS, PROFILES)
    jobs.apply_deletes(store, load(spark, data_dir, DELETE_REQUESTS))
    return build_account_inventory(store.read(ACCOUNTS), store.read(PROFILES))


def delete_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delete request's outcome and the number of snapshots it removes."""
    return delete.delete_outcomes(
        load(spark, data_dir, DELETE_REQUESTS),
        load(spark, data_dir, ACCOUNTS),
        load(spark, data_dir, PROFILES),
    )


def delete_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delete request's reply: its HTTP status, body key and body text."""
    requests = load(spark, data_dir, DELETE_REQUESTS).distinct()
    matched = materialize(
        delete.match_requests(requests, load(spark, data_dir, ACCOUNTS))
    )
    return jobs.publish_delete_replies(matched, scratch_location(spark, "replies"))


def replay_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry after replaying batches and delete requests in event-time order."""
    store = create_scratch_store(spark, data_dir, ACCOUNTS, PROFILES)
    batches = load(spark, data_dir, ACCOUNT_BATCHES)
    jobs.replay_changes(store, batches, load(spark, data_dir, DELETE_REQUESTS))
    # Count only for the original accounts: an orphan snapshot may reference a newly issued id.
    original_ids = load(spark, data_dir, ACCOUNTS).select("id")
    snapshot_counts = with_snapshot_count(original_ids, store.read(PROFILES))
    return (
        store.read(ACCOUNTS)
        .join(snapshot_counts, "id", "left")
        .fillna(0, ["snapshots"])
    )


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's periods of unchanged status."""
    return status.status_history(
        load(spark, data_dir, ACCOUNTS), _load_entries(spark, data_dir)
    )


def duplicate_usernames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usernames shared by two or more accounts."""
    return duplicates.duplicate_usernames(load(spark, data_dir, ACCOUNTS))


def merge_duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry after merging accounts, and their histories, by username."""
    store = create_scratch_store(spark, data_dir, ACCOUNTS, PROFILES)
    by_survivor = jobs.merge_duplicates(store).groupBy(F.col("survivor_id").alias("id"))
    merge_counts = by_survivor.agg(F.count("*").alias("merged_accounts"))
    merged = (
        store.read(ACCOUNTS)
        .join(merge_counts, "id", "left")
        .fillna(0, ["merged_accounts"])
    )
    return with_snapshot_count(merged, store.read(PROFILES))


def renamed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each renamed account with the surviving account that holds the merged history."""
    store = create_scratch_store(spark, data_dir, ACCOUNTS, PROFILES)
    renames = jobs.apply_renames(store, load(spark, data_dir, USER_LOOKUPS))
    survivor_ids = renames.select(F.col("kept_id").alias("id")).distinct()
    snapshot_counts = with_snapshot_count(
        survivor_ids, store.read(PROFILES)
    ).withColumnRenamed("id", "kept_id")
    renames_with_counts = salted_join(
        renames, snapshot_counts, ["kept_id"], spread_by="account_id"
    )
    return renames_with_counts.select(*renames.columns, "snapshots")


def pause_vanished_accounts(
    spark: SparkSession, data_dir: str, *, min_misses: int = MIN_CONSECUTIVE_MISSES
) -> DataFrame:
    """Pause the active accounts whose profile no longer exists, and return them."""
    store = create_scratch_store(spark, data_dir, ACCOUNTS)
    return jobs.pause_missing_accounts(
        store, load(spark, data_dir, RESPONSES), min_misses
    )


def lookalike_usernames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of registered usernames that differ only by case, padding or a single edit."""
    return lookalikes.lookalike_usernames(load(spark, data_dir, ACCOUNTS))
