"""Jobs that write datasets derived from profile content."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from followtrail.content.biographies import build_account_batches, discover_accounts
from followtrail.content.changes import profile_versions
from followtrail.sources.scratch import materialize
from followtrail.sources.store import Store
from followtrail.sources.tables import ACCOUNTS, PROFILES, Table

PROFILE_VERSIONS = Table(
    "profile_versions",
    {
        "account_id": "bigint",
        "version": "bigint",
        "full_name": "string",
        "biography": "string",
        "picture": "string",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "snapshots": "bigint",
    },
)


def rebuild_versions(store: Store) -> DataFrame:
    """Rebuild the profile versions table from the stored history and return it."""
    with store.change() as txn:
        txn.replace(PROFILE_VERSIONS, profile_versions(txn.read(PROFILES)))
    return store.read(PROFILE_VERSIONS)


def propose_accounts(
    store: Store, delete_requests: DataFrame, output: str, now: datetime
) -> DataFrame:
    """Write registration batches for mentioned but unregistered handles and return the handles."""
    store_state = store.current()
    candidates = materialize(
        discover_accounts(
            store_state.read(ACCOUNTS), store_state.read(PROFILES), delete_requests
        )
    )
    build_account_batches(candidates, now).write.parquet(output)
    return candidates
