"""Upsert batch entries into the registry, with the same result as applying them sequentially.

Only two entries per username matter: the first inserts the account if it is new, and the last
determines its status. Entries are reduced to these two before any join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followtrail.operators.ordered import with_global_row_number
from followtrail.operators.skew import can_broadcast, salted_join
from followtrail.registry.batches import ENTRY_ORDER, REFUSED, VALID, valid_entries

ADDED = "added"
UPDATED = "updated"
REJECTED = "rejected"

# Message text for batch replies.
UPDATED_REASON = "Account already exists, status updated"
REPLY_MESSAGE = "Added %d new accounts, skipped %d"


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Return one change per username, with its `first` and `last` valid entries as structs."""
    entry = F.struct(*ENTRY_ORDER, "status")
    by_username = valid_entries(entries).groupBy("username")
    return by_username.agg(F.min(entry).alias("first"), F.max(entry).alias("last"))


def _registered_usernames(accounts: DataFrame) -> DataFrame:
    """Return the registered usernames. Deduplication is only needed if they will be shuffled."""
    usernames = accounts.select("username")
    return F.broadcast(usernames) if can_broadcast(usernames) else usernames.distinct()


def filter_existing_usernames(changes: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the changes for usernames that are already registered."""
    return changes.join(_registered_usernames(accounts), "username", "left_semi")


def new_names(changes: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the changes for usernames that are not registered yet."""
    return changes.join(_registered_usernames(accounts), "username", "left_anti")


def number_new_usernames(changes: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return `new_names` with an `arrival` sequence number.

    Pass the result as `numbered_inserts` to avoid recomputing it.
    """
    return with_global_row_number(new_names(changes, accounts), ["first"], "arrival")


def build_new_accounts(
    accounts: DataFrame,
    changes: DataFrame,
    last_id: int,
    numbered_inserts: DataFrame | None = None,
) -> DataFrame:
    """Build an account for each new username, assigning ids after `last_id` in arrival order."""
    inserts = (
        number_new_usernames(changes, accounts)
        if numbered_inserts is None
        else numbered_inserts
    )
    return inserts.select(
        (F.col("arrival") + last_id).alias("id"),
        "username",
        "last.status",
        F.col("first.received_at").alias("created_at"),
    )


def join_changes(
    accounts: DataFrame, changes: DataFrame, how: str = "left"
) -> DataFrame:
    """Join accounts to their changes on username."""
    return salted_join(accounts, changes, ["username"], how, spread_by="id")


def update_status(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply status updates to the existing accounts. The new status may be null."""
    status = F.when(F.col("last").isNull(), F.col("status")).otherwise(
        F.col("last.status")
    )
    return (
        join_changes(accounts, changes)
        .withColumn("status", status)
        .select(accounts.columns)
    )


def upsert_accounts(
    accounts: DataFrame,
    changes: DataFrame,
    last_id: int,
    numbered_inserts: DataFrame | None = None,
) -> DataFrame:
    """Return the full registry after upserting the changes."""
    new_accounts = build_new_accounts(accounts, changes, last_id, numbered_inserts)
    return update_status(accounts, changes).unionByName(new_accounts)


def entry_outcomes(
    entries: DataFrame,
    changes: DataFrame,
    accounts: DataFrame,
    numbered_inserts: DataFrame | None = None,
) -> DataFrame:
    """Return each entry's outcome (added, updated or rejected) and the reason."""
    inserts = (
        new_names(changes, accounts) if numbered_inserts is None else numbered_inserts
    )
    insert_flags = inserts.select(
        "first.batch_id", "first.entry_index", F.lit(True).alias("inserts")
    )
    is_rejected = F.col("verdict") != VALID
    is_update = F.col("inserts").isNull()
    return (
        entries.filter(F.col("verdict") != REFUSED)
        .join(insert_flags, ["batch_id", "entry_index"], "left")
        .select(
            "batch_id",
            "entry_index",
            "username",
            F.when(is_rejected, REJECTED)
            .when(is_update, UPDATED)
            .otherwise(ADDED)
            .alias("outcome"),
            F.when(is_rejected, F.col("verdict"))
            .when(is_update, UPDATED_REASON)
            .alias("reason"),
        )
    )


def _collect_sorted_if(condition: Column, item: Column) -> Column:
    indexed = F.when(condition, F.struct("entry_index", item.alias("item")))
    return F.sort_array(F.collect_list(indexed))["item"]


def batch_replies(
    batches: DataFrame, entries: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Build each batch's reply: counts, a message, and ordered `added` and `skipped` usernames.

    Updates count as skipped. A reply's size is bounded by that of its batch document.
    """
    was_added = F.col("outcome") == ADDED
    usernames_by_batch = outcomes.groupBy("batch_id").agg(
        _collect_sorted_if(was_added, F.col("username")).alias("added"),
        _collect_sorted_if(~was_added, F.struct("username", "reason")).alias("skipped"),
    )
    refused_batches = entries.filter(F.col("verdict") == REFUSED).select(
        "batch_id", "verdict"
    )
    is_accepted = F.col("verdict").isNull()
    added, skipped = (
        F.when(is_accepted, F.coalesce(c, F.array())) for c in ("added", "skipped")
    )
    n_added = F.array_size(added).cast("bigint")
    n_skipped = F.array_size(skipped).cast("bigint")
    return (
        batches.select("batch_id")
        .join(refused_batches, "batch_id", "left")
        .join(usernames_by_batch, "batch_id", "left")
        .select(
            "batch_id",
            (~is_accepted).alias("refused"),
            n_added.alias("n_added"),
            n_skipped.alias("n_skipped"),
            F.when(
                is_accepted, F.format_string(REPLY_MESSAGE, n_added, n_skipped)
            ).alias("message"),
            added.alias("added"),
            skipped.alias("skipped"),
        )
    )
