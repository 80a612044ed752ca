"""Rebuild the registry by replaying batches and delete requests in event-time order.

No sequential state is needed. The first deletes for a username remove its existing accounts, lowest
id first. After that the username has at most one account: an entry inserts it exactly when the
previous event was not an entry, and the next delete removes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followtrail.operators.ordered import (
    with_window_columns,
    last_known,
    previous_row,
    running_count,
    running_min,
    with_global_row_number,
)
from followtrail.operators.skew import salted_join
from followtrail.registry.accounts import is_active
from followtrail.registry.batches import valid_entries
from followtrail.registry.delete import with_deletion_rank
from followtrail.sources.scratch import materialize

# Entries sort before deletes when timestamps tie.
_EVENT_ORDER = ["at", "is_delete", "source_id", "entry_index"]


def _events(entries: DataFrame, requests: DataFrame) -> DataFrame:
    upserts = valid_entries(entries).withColumnsRenamed(
        {"received_at": "at", "batch_id": "source_id"}
    )
    deletes = requests.withColumnsRenamed(
        {"requested_at": "at", "request_id": "source_id"}
    )
    events = upserts.unionByName(deletes, allowMissingColumns=True)
    return events.withColumn("is_delete", F.col("entry_index").isNull())


def _totals_by_name(events: DataFrame, accounts: DataFrame) -> DataFrame:
    entry = F.when(~F.col("is_delete"), F.struct(*_EVENT_ORDER, "status"))
    return (
        events.groupBy("username")
        .agg(F.count_if("is_delete").alias("deletes"), F.max(entry).alias("last"))
        .join(accounts.groupBy("username").count(), "username", "left")
        .select(
            "username", "deletes", "last", F.coalesce("count", F.lit(0)).alias("held")
        )
    )


def _remaining_existing_accounts(accounts: DataFrame, totals: DataFrame) -> DataFrame:
    ranked_accounts = with_deletion_rank(accounts)
    status = F.when(F.col("last").isNull(), F.col("status")).otherwise(
        F.col("last.status")
    )
    return (
        salted_join(
            ranked_accounts,
            totals,
            ["username"],
            "left",
            spread_by="id",
            sized_like=accounts,
        )
        .filter(F.col("turn") > F.coalesce("deletes", F.lit(0)))
        .select("id", "username", status.alias("status"), "created_at")
    )


def _inserts(events: DataFrame, totals: DataFrame, last_id: int) -> DataFrame:
    """Return every inserted account. Accounts that are later deleted still consume an id."""
    no_adjacent_prior_entry = F.coalesce("before.is_delete", F.lit(True))
    candidates = events.filter(~F.col("is_delete") & no_adjacent_prior_entry)
    inserts = salted_join(
        candidates, totals, ["username"], spread_by="source_id", sized_like=events
    ).filter(F.col("deletes_so_far") >= F.col("held"))
    numbered_inserts = with_global_row_number(inserts, _EVENT_ORDER, "arrival")
    return numbered_inserts.withColumn("id", F.col("arrival") + last_id)


class Replay:
    """Replay entries and deduplicated delete requests on a registry. New ids follow `last_id`."""

    def __init__(
        self, accounts: DataFrame, entries: DataFrame, requests: DataFrame, last_id: int
    ) -> None:
        activates = F.when(~F.col("is_delete"), is_active())
        events = with_window_columns(
            _events(entries, requests).withColumn("activates", activates),
            ["username"],
            _EVENT_ORDER,
            deletes_so_far=running_count(F.col("is_delete")),
            before=previous_row("is_delete"),
            was_activated=last_known("activates"),
        )
        self._accounts = accounts
        self._events = materialize(events)
        self._totals = materialize(_totals_by_name(self._events, accounts))
        self._inserts = _inserts(self._events, self._totals, last_id)

    def final_accounts(self) -> DataFrame:
        """Return the accounts that remain after all events are applied."""
        inserted = self._inserts.filter(
            F.col("deletes_so_far") == F.col("deletes")
        ).select("id", "username", "last.status", F.col("at").alias("created_at"))
        return _remaining_existing_accounts(self._accounts, self._totals).unionByName(
            inserted
        )

    def short_lived_ids(self) -> DataFrame:
        """Return the ids of accounts that are both inserted and deleted during the replay."""
        return self._inserts.filter(F.col("deletes_so_far") < F.col("deletes")).select(
            "id"
        )

    def owners(self) -> DataFrame:
        """Return each username's lowest active `account_id`, if any, as of each event time `at`.

        A null `at` marks the initial state. When timestamps tie, the last row in event order
        takes precedence.
        """
        original_accounts = with_window_columns(
            with_deletion_rank(self._accounts),
            ["username"],
            [F.desc("id")],
            sized_like=self._accounts,
            next_active=running_min(F.when(is_active(), F.col("id"))),
        )
        join_keys = ["username", "deletes_so_far"]
        min_remaining_ids = materialize(
            original_accounts.withColumn(
                "deletes_so_far", F.col("turn") - F.lit(1).cast("bigint")
            )
            .select(*join_keys, "id", "next_active", F.lit(True).alias("is_original"))
            .unionByName(
                self._inserts.select(*join_keys, "id"), allowMissingColumns=True
            )
        )
        # An entry sets the status of every account with its username, so after an entry only the
        # lowest id matters.
        is_activated = F.coalesce(
            "activates", F.when(F.col("is_original"), F.col("was_activated"))
        )
        owner_id = F.when(is_activated.isNull(), F.col("next_active")).when(
            is_activated, F.col("id")
        )
        changes = salted_join(
            self._events, min_remaining_ids, join_keys, "left", spread_by="source_id"
        )
        initial_owners = min_remaining_ids.filter("deletes_so_far = 0").select(
            "username", F.col("next_active").alias("account_id")
        )
        changes = changes.select(
            "username", *_EVENT_ORDER, owner_id.alias("account_id")
        )
        return changes.unionByName(initial_owners, allowMissingColumns=True)
