"""Individual steps of the registry jobs, for debugging how an account reached its state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followtrail import defaults
from followtrail.registry import accounts, batches, delete, upsert
from followtrail.sources.datasets import load
from followtrail.sources.scratch import materialize
from followtrail.sources.tables import ACCOUNTS, DELETE_REQUESTS, PROFILES


def _load_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return upsert.deduplicate_entries(
        batches.read_entries(batches.load_batches(spark, data_dir))
    )


def _flatten_changes(changes: DataFrame) -> DataFrame:
    first_entry_columns = [f"first.{name}" for name in batches.ENTRY_ORDER]
    return changes.select("username", *first_entry_columns, "last.status")


def scan_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the registry as the jobs read it."""
    return load(spark, data_dir, ACCOUNTS)


def active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts that are actively tracked."""
    return accounts.active_accounts(scan_accounts(spark, data_dir))


def lookup_account(
    spark: SparkSession, data_dir: str, *, username: str = defaults.USERNAME
) -> DataFrame:
    """Return the accounts that match `username` exactly."""
    return accounts.lookup_account(scan_accounts(spark, data_dir), username)


def sort_by_created(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry sorted in account listing order."""
    return scan_accounts(spark, data_dir).orderBy(accounts.account_listing_order())


def read_account_batch_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of well-formed batch documents, before length validation."""
    decoded = batches.decode_batches(batches.load_batches(spark, data_dir))
    return decoded.filter(F.col("entry_index") != batches.WHOLE_BATCH_INDEX)


def count_entries_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries by requested status. An omitted status defaults to active."""
    return (
        read_account_batch_entries(spark, data_dir)
        .groupBy("status")
        .agg(F.count("*").alias("entries"))
    )


def validate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid batches and entries as quarantine records."""
    raw_batches = batches.load_batches(spark, data_dir)
    return batches.invalid_entries(batches.read_entries(raw_batches), raw_batches)


def deduplicate_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each username's first valid entry, with the status from its last valid entry."""
    return _flatten_changes(_load_changes(spark, data_dir))


def existing_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch usernames that are already registered."""
    return _flatten_changes(
        upsert.filter_existing_usernames(
            _load_changes(spark, data_dir), scan_accounts(spark, data_dir)
        )
    )


def new_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch usernames that are not registered yet."""
    return _flatten_changes(
        upsert.new_names(_load_changes(spark, data_dir), scan_accounts(spark, data_dir))
    )


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts that the batches insert, with ids assigned in arrival order."""
    registry = scan_accounts(spark, data_dir)
    changes = _load_changes(spark, data_dir)
    return upsert.build_new_accounts(
        registry, changes, accounts.max_account_id(registry)
    )


def insert_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry with the new accounts inserted, before any status updates."""
    return scan_accounts(spark, data_dir).unionByName(assign_ids(spark, data_dir))


def update_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the existing accounts with the batches' status updates applied."""
    return upsert.update_status(
        scan_accounts(spark, data_dir), _load_changes(spark, data_dir)
    )


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshots that remain after the delete requests are applied."""
    profiles = load(spark, data_dir, PROFILES)
    requests = load(spark, data_dir, DELETE_REQUESTS)
    matched = delete.match_requests(requests.distinct(), scan_accounts(spark, data_dir))
    return delete.exclude_removed_snapshots(
        profiles, materialize(delete.removed_accounts(matched))
    )
