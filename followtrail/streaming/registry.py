"""Apply account batches and delete requests as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followtrail.registry import jobs, upsert
from followtrail.sources.scratch import materialize
from followtrail.sources.store import Transaction, Store
from followtrail.sources.tables import ACCOUNTS, Table
from followtrail.streaming.runner import apply_exactly_once, run_per_batch

# State for each upserted account: whether the stream inserted it, and its latest batch entry.
LATEST_ENTRIES = Table(
    "deciding_entries",
    {
        "id": "bigint",
        "inserted": "boolean",
        "decider": (
            "struct<received_at: timestamp_ntz, batch_id: bigint, entry_index: int, status: string>"
        ),
    },
    by_bucket_of="id",
)


def _get_affected_accounts(
    draft: Transaction, changes: DataFrame, arrivals: DataFrame
) -> DataFrame:
    """Return the accounts inserted or matched by `changes`, each with its latest batch entry.

    A late-arriving entry does not override a newer one, but it can backdate `created_at` for an
    account that the stream inserted.
    """
    accounts = draft.read(ACCOUNTS)
    new_accounts = upsert.build_new_accounts(
        accounts, changes, jobs.last_issued_id(draft), arrivals
    )
    all_accounts = accounts.join(draft.read(LATEST_ENTRIES), "id", "left").unionByName(
        new_accounts.withColumn("inserted", F.lit(True)), allowMissingColumns=True
    )
    is_late = F.col("last") < F.col("decider")
    earliest_created_at = F.when(
        F.col("inserted"), F.least("created_at", "first.received_at")
    )
    return upsert.join_changes(all_accounts, changes, "inner").select(
        "id",
        "username",
        F.when(is_late, F.col("status"))
        .otherwise(F.col("last.status"))
        .alias("status"),
        F.coalesce(earliest_created_at, "created_at").alias("created_at"),
        F.coalesce("inserted", F.lit(False)).alias("inserted"),
        F.greatest("decider", "last").alias("decider"),
    )


def _merge_batches(draft: Transaction, batches: DataFrame) -> None:
    changes, arrivals, _ = jobs.record_batch_outcomes(
        draft, jobs.unapplied_batches(draft, batches)
    )
    affected_accounts = materialize(_get_affected_accounts(draft, changes, arrivals))
    draft.merge(ACCOUNTS, affected_accounts, ["id"])
    draft.merge(LATEST_ENTRIES, affected_accounts, ["id"])


def stream_batches(store: Store, batches: DataFrame) -> None:
    """Upsert incoming batches into the registry. Arrival order affects only newly assigned IDs."""
    apply_exactly_once(batches, store, "batches", _merge_batches)


def stream_deletes(store: Store, requests: DataFrame) -> None:
    """Remove accounts and their history as delete requests arrive."""
    run_per_batch(
        requests, store, "deletes", lambda batch: jobs.apply_deletes(store, batch)
    )
