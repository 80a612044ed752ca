"""Jobs that ingest vendor data into the store or erase it.

Each job commits once and skips data that is already stored, so it is safe to rerun if interrupted.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followtrail.ingest import dump, erasure, landing
from followtrail.ingest.extract import is_ok
from followtrail.ingest.snapshots import (
    build_snapshots,
    compare_with_history,
    extract_tracked_fetches,
)
from followtrail.ingest.worklist import DEFAULT_TARGET, with_payload
from followtrail.operators.keyed import filter_new_rows
from followtrail.operators.skew import with_size_stats
from followtrail.registry.jobs import bootstrap
from followtrail.sources.listings import publish_lines
from followtrail.sources.scratch import materialize, scratch_scope
from followtrail.sources.store import Transaction, Store
from followtrail.sources.tables import (
    ACCOUNTS,
    FETCH_CALLS,
    PROFILE_DUMP,
    PROFILES,
    RESPONSE_LINES,
    RESPONSES,
    Table,
)

QUARANTINED_RESPONSES = Table(
    "quarantined_responses",
    {**RESPONSES.types, "account_id": "bigint", "outcome": "string"},
)
QUARANTINED_RESPONSE_LINES = Table("quarantined_response_lines", RESPONSE_LINES.types)
QUARANTINED_DUMP_LINES = Table(
    "quarantined_dump_lines", {**PROFILE_DUMP.types, "outcome": "string"}
)
SEEN_LINES = Table("seen_lines", {"origin": "bigint", "fingerprint": "bigint"})


def publish_worklist(
    accounts: DataFrame, output_path: str, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Write one vendor request per row as JSON Lines, and return the rows with their payload."""
    requests = with_payload(accounts, target)
    publish_lines(requests.select("payload"), output_path)
    return requests


def quarantine_failures(draft: Transaction, fetches: DataFrame) -> None:
    """Append failed fetches to the quarantine table, skipping those already quarantined."""
    failures = fetches.filter(~is_ok())
    if draft.locations(QUARANTINED_RESPONSES):
        failures = filter_new_rows(
            failures, draft.read(QUARANTINED_RESPONSES), "response_id"
        )
    draft.append(QUARANTINED_RESPONSES, failures)


@scratch_scope()
def _store_fetches(
    draft: Transaction, responses: DataFrame, run_time: datetime
) -> DataFrame:
    fetches = materialize(
        extract_tracked_fetches(draft.read(ACCOUNTS), responses), draft.spark
    )
    quarantine_failures(draft, fetches)
    snapshots = filter_new_rows(
        build_snapshots(fetches, run_time), draft.read(PROFILES), "id"
    )
    return draft.append(PROFILES, snapshots)


def ingest(
    store: Store,
    responses: DataFrame,
    run_time: datetime,
    seed_usernames: Sequence[str] = (),
) -> DataFrame:
    """Ingest a scrape run, storing a snapshot per new, successful response of an active account.

    Failed responses of active accounts are quarantined. Returns the snapshots that were added.
    """
    bootstrap(store, run_time, seed_usernames)
    with store.change() as draft:
        return _store_fetches(draft, responses, run_time)


def ingest_loaded(
    store: Store, run_time: datetime, seed_usernames: Sequence[str] = ()
) -> DataFrame:
    """Incrementally ingest the responses loaded into the store since this job last ran."""
    bootstrap(store, run_time, seed_usernames)
    with store.change() as draft:
        new_responses = draft.take_unseen(RESPONSES, "ingest")
        if new_responses.isEmpty():
            return PROFILES.read(store.spark)
        return _store_fetches(draft, new_responses, run_time)


def reprocess(store: Store, responses: DataFrame, run_time: datetime) -> DataFrame:
    """Backfill and repair the history from raw responses. Returns every rebuilt snapshot."""
    with store.change() as draft:
        fetches = extract_tracked_fetches(draft.read(ACCOUNTS), responses)
        rebuilt = materialize(build_snapshots(fetches, run_time))
        compared = compare_with_history(rebuilt, draft.read(PROFILES))
        draft.merge(
            PROFILES,
            with_size_stats(compared.filter(F.col("action") == "corrected")),
            ["id"],
        )
        draft.append(PROFILES, compared.filter(F.col("action") == "inserted"))
    return compared


def _register_new_lines(draft: Transaction, lines: DataFrame) -> DataFrame:
    """Record the fingerprints of lines not seen in earlier loads and return their `line_id`."""
    origin = F.col("origin" if "origin" in lines.columns else "line_id").alias("origin")
    fingerprint = F.xxhash64(*lines.drop("origin", "line_id").columns).alias(
        "fingerprint"
    )
    fingerprints = lines.select("line_id", origin, fingerprint)
    new_lines = materialize(
        fingerprints.join(draft.read(SEEN_LINES), SEEN_LINES.columns, "left_anti")
    )
    draft.append(SEEN_LINES, new_lines)
    return new_lines.select("line_id")


def load_response_lines(store: Store, lines: DataFrame) -> DataFrame:
    """Append new, valid lines to the responses table. Returns every line's outcome."""
    with store.change() as draft:
        validated = materialize(
            landing.validate_response_lines(lines, draft.read(RESPONSES))
        )
        draft.append(RESPONSES, validated.filter(F.col("outcome") == landing.LOADED))
        malformed = validated.filter(F.col("outcome") == landing.MALFORMED)
        new_line_ids = _register_new_lines(
            draft, lines.join(malformed, "line_id", "left_semi")
        )
        draft.append(
            QUARANTINED_RESPONSE_LINES, malformed.join(new_line_ids, "line_id")
        )
    return validated.drop("line_text")


def _store_dump(
    draft: Transaction, table: Table, lines: DataFrame, outcomes: DataFrame
) -> DataFrame:
    validated = materialize(outcomes)
    is_imported = F.col("outcome") == dump.IMPORTED
    draft.append(table, validated.filter(is_imported))
    # On a rerun, previously imported lines are flagged as duplicates but must not be quarantined.
    new_line_ids = _register_new_lines(draft, lines)
    draft.append(
        QUARANTINED_DUMP_LINES,
        validated.filter(~is_imported).join(new_line_ids, "line_id"),
    )
    return validated.drop("line_text")


def import_dump(store: Store, lines: DataFrame) -> DataFrame:
    """Append new, valid lines of a database dump to the history. Returns every line's outcome."""
    with store.change() as draft:
        outcomes = dump.validate_profile_lines(
            lines, draft.read(ACCOUNTS), draft.read(PROFILES)
        )
        return _store_dump(draft, PROFILES, lines, outcomes)


def import_accounts(store: Store, lines: DataFrame) -> DataFrame:
    """Import a registry dump in the same way as `import_dump`, preserving account ids."""
    with store.change() as draft:
        outcomes = dump.validate_account_lines(lines, draft.read(ACCOUNTS))
        return _store_dump(draft, ACCOUNTS, lines, outcomes)


def erase(store: Store, requests: DataFrame) -> DataFrame:
    """Erase the requested usernames from the responses, quarantined responses and call log.

    Returns the erased and retained row counts per username.
    """
    cutoffs = materialize(erasure.get_erasure_cutoffs(requests))
    logs = [
        (RESPONSES, erasure.RESPONSE_LOG),
        (QUARANTINED_RESPONSES, erasure.RESPONSE_LOG),
        (FETCH_CALLS, erasure.CALL_LOG),
    ]
    with store.change() as draft:
        report = erasure.build_erasure_report(
            cutoffs, draft.read(RESPONSES), draft.read(FETCH_CALLS)
        )
        for table, log in logs:
            find_erased = partial(erasure.erased_rows, log=log, limits=cutoffs)
            draft.rewrite(
                table,
                find_erased,
                partial(erasure.without_erased, log=log, limits=cutoffs),
            )
    return report
