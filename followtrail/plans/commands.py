"""Path-based job entry points for schedulers. Each function is a command of the same name.

`store` is the directory of the tables that the jobs maintain. `data` may be a store or a plain
directory of `<table>.parquet`. Inputs are Parquet, or the raw landed files if `text` is set. Where
`responses` is optional, it defaults to the responses already loaded into the store.

Commands that ingest rows return counts by outcome for the scheduler's log.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from followtrail.content import jobs as content
from followtrail.functions.ids import derive_id
from followtrail.functions.time import timestamp_literal
from followtrail.history import jobs as history
from followtrail.history.export import export_tables
from followtrail.ingest import jobs as ingesting
from followtrail.ingest.worklist import DEFAULT_TARGET, load_unfetched
from followtrail.models import jobs as models
from followtrail.plans.cycle import run_cycle
from followtrail.plans.replay import replay_history
from followtrail.plans.retention import enforce_retention
from followtrail.plans.stored_tables import get_table
from followtrail.registry import jobs as registry
from followtrail.registry.accounts import active_accounts
from followtrail.sources import tables
from followtrail.sources.datasets import load
from followtrail.sources.listings import show_or_save
from followtrail.sources.store import Store
from followtrail.sources.tables import (
    ACCOUNT_BATCHES,
    ACCOUNTS,
    DELETE_REQUESTS,
    FETCH_CALLS,
    PROFILES,
    RESPONSES,
)
from followtrail.sources.text import read_batch_files, read_lines
from followtrail.streaming import alerts, bursts, health, snapshots, unanswered
from followtrail.streaming import registry as streamed_registry
from followtrail.streaming.runner import read_parquet_stream
from followtrail.trends.jobs import refresh_sketches

Counts = dict[str, int]


def _count_by_outcome(rows: DataFrame, outcome: Column | str) -> Counts:
    return dict(sorted(rows.groupBy(outcome).count().collect()))


def _load_lines(
    spark: SparkSession, table: tables.Table, location: str, text: bool
) -> DataFrame:
    return read_lines(spark, location) if text else table.read(spark, location)


def _load_batches(spark: SparkSession, location: str, text: bool) -> DataFrame:
    return (
        read_batch_files(spark, location)
        if text
        else ACCOUNT_BATCHES.read(spark, location)
    )


def _load_responses(store: Store, location: str | None) -> DataFrame:
    return RESPONSES.read(store.spark, location) if location else store.read(RESPONSES)


def bootstrap(
    spark: SparkSession, *, store: str, now: datetime, starters: Sequence[str] = ()
) -> None:
    """Create the registry, seeded with `starters`, and the history table if they do not exist."""
    registry.bootstrap(Store(spark, store), now, starters)


def attach(spark: SparkSession, *, store: str, table: str, location: str) -> None:
    """Attach existing Parquet data to a stored table without copying it."""
    with Store(spark, store).change() as draft:
        draft.attach(get_table(table), location)


def upsert(
    spark: SparkSession,
    *,
    store: str,
    batches: str,
    text: bool = False,
    replies: str | None = None,
) -> Counts:
    """Upsert account batches into the registry, and optionally write their replies as JSON."""
    target = Store(spark, store)
    batches_df = _load_batches(spark, batches, text)
    replies_df = registry.apply_batches(target, batches_df)
    if replies:
        batch_ids = batches_df.select("batch_id").distinct()
        registry.publish_replies(
            target.read(registry.BATCH_REPLIES).join(batch_ids, "batch_id"), replies
        )
    return _count_by_outcome(
        replies_df, F.when(F.col("refused"), "refused").otherwise("accepted")
    )


def delete(
    spark: SparkSession, *, store: str, requests: str, replies: str | None = None
) -> Counts:
    """Delete the requested accounts and their history, and optionally write JSON replies."""
    target = Store(spark, store)
    requests_df = DELETE_REQUESTS.read(spark, requests)
    outcomes = registry.apply_deletes(target, requests_df)
    if replies:
        replies_df = target.read(registry.DELETE_OUTCOMES).join(
            requests_df, "request_id", "left_semi"
        )
        registry.publish_delete_replies(replies_df, replies)
    return _count_by_outcome(outcomes, "outcome")


def delete_names(
    spark: SparkSession, *, store: str, names: Sequence[str], now: datetime
) -> Counts:
    """Delete one account per username. Idempotent when rerun with the same `now`."""
    username = F.explode(F.lit(list(names))).alias("username")
    names_df = spark.range(1).select(
        username, timestamp_literal(now).alias("requested_at")
    )
    requests_df = names_df.select(
        derive_id("username", "requested_at").alias("request_id"), "*"
    )
    return _count_by_outcome(
        registry.apply_deletes(Store(spark, store), requests_df), "outcome"
    )


def replay(spark: SparkSession, *, store: str, batches: str, requests: str) -> None:
    """Apply batches and delete requests in event-time order."""
    changes = ACCOUNT_BATCHES.read(spark, batches), DELETE_REQUESTS.read(
        spark, requests
    )
    registry.replay_changes(Store(spark, store), *changes)


def replay_all(
    spark: SparkSession,
    *,
    store: str,
    batches: str,
    requests: str,
    run_time: datetime,
    responses: str | None = None,
) -> None:
    """Apply batches, delete requests and responses together in event-time order."""
    target = Store(spark, store)
    changes = ACCOUNT_BATCHES.read(spark, batches), DELETE_REQUESTS.read(
        spark, requests
    )
    replay_history(target, *changes, _load_responses(target, responses), run_time)


def follow_renames(spark: SparkSession, *, store: str, lookups: str) -> Counts:
    """Merge the accounts and histories of renamed users under their new username."""
    lookups_df = tables.USER_LOOKUPS.read(spark, lookups)
    return {"renamed": registry.apply_renames(Store(spark, store), lookups_df).count()}


def merge_duplicates(spark: SparkSession, *, store: str) -> Counts:
    """Merge accounts that share a username, along with their histories."""
    return {"merged": registry.merge_duplicates(Store(spark, store)).count()}


def pause_vanished(
    spark: SparkSession, *, store: str, responses: str | None = None
) -> Counts:
    """Pause the active accounts whose profile no longer exists."""
    target = Store(spark, store)
    return {
        "paused": registry.pause_missing_accounts(
            target, _load_responses(target, responses)
        ).count()
    }


def worklist(
    spark: SparkSession,
    *,
    data: str,
    output: str,
    target: str = DEFAULT_TARGET,
    resume: bool = False,
) -> None:
    """Write the vendor requests for a run; with `resume`, only those pending from the last run."""
    to_fetch = (
        load_unfetched(spark, data)
        if resume
        else active_accounts(load(spark, data, ACCOUNTS))
    )
    ingesting.publish_worklist(to_fetch, output, target)


def load_responses(
    spark: SparkSession, *, store: str, lines: str, text: bool = False
) -> Counts:
    """Load landed JSON Lines into the responses table."""
    lines_df = _load_lines(spark, tables.RESPONSE_LINES, lines, text)
    return _count_by_outcome(
        ingesting.load_response_lines(Store(spark, store), lines_df), "outcome"
    )


def import_accounts(
    spark: SparkSession, *, store: str, lines: str, text: bool = False
) -> Counts:
    """Import a database text dump into the registry, preserving account ids."""
    lines_df = _load_lines(spark, tables.PROFILE_DUMP, lines, text)
    return _count_by_outcome(
        ingesting.import_accounts(Store(spark, store), lines_df), "outcome"
    )


def import_dump(
    spark: SparkSession, *, store: str, lines: str, text: bool = False
) -> Counts:
    """Import a database text dump into the history."""
    lines_df = _load_lines(spark, tables.PROFILE_DUMP, lines, text)
    return _count_by_outcome(
        ingesting.import_dump(Store(spark, store), lines_df), "outcome"
    )


def ingest(
    spark: SparkSession,
    *,
    store: str,
    run_time: datetime,
    responses: str | None = None,
    starters: Sequence[str] = (),
) -> Counts:
    """Store a snapshot for each new, successful response for an active account."""
    target = Store(spark, store)
    if responses:
        new_snapshots = ingesting.ingest(
            target, RESPONSES.read(spark, responses), run_time, starters
        )
    else:
        new_snapshots = ingesting.ingest_loaded(target, run_time, starters)
    return {"stored": new_snapshots.count()}


def reprocess(
    spark: SparkSession, *, store: str, run_time: datetime, responses: str | None = None
) -> Counts:
    """Backfill and repair the history from raw responses."""
    target = Store(spark, store)
    return _count_by_outcome(
        ingesting.reprocess(target, _load_responses(target, responses), run_time),
        "action",
    )


def erase(spark: SparkSession, *, store: str, requests: str) -> None:
    """Erase the requested usernames from the stored responses and the call log."""
    ingesting.erase(Store(spark, store), DELETE_REQUESTS.read(spark, requests))


def retain(
    spark: SparkSession,
    *,
    store: str,
    requests: str,
    run_time: datetime,
    cutoff: datetime,
) -> Counts:
    """Ingest, delete, erase, downsample and compact, and count the rows removed from each table."""
    requests_df = DELETE_REQUESTS.read(spark, requests)
    return enforce_retention(Store(spark, store), requests_df, run_time, cutoff)


def cycle(
    spark: SparkSession,
    *,
    store: str,
    batches: str,
    requests: str,
    responses: str,
    output: str,
    run_time: datetime,
    starters: Sequence[str] = (),
) -> None:
    """Apply batches, then deletes, then responses, and publish the leaderboard."""
    run_cycle(
        Store(spark, store),
        ACCOUNT_BATCHES.read(spark, batches),
        DELETE_REQUESTS.read(spark, requests),
        RESPONSES.read(spark, responses),
        output,
        run_time,
        starters,
    )


def publish_leaderboard(spark: SparkSession, *, data: str, output: str) -> None:
    """Write the sorted leaderboard as JSON Lines."""
    latest = history.load_latest(spark, data)
    history.publish_leaderboard(load(spark, data, ACCOUNTS), latest, output)


def publish_accounts(spark: SparkSession, *, data: str, output: str) -> None:
    """Write the sorted account listing as JSON Lines."""
    registry.publish_accounts(load(spark, data, ACCOUNTS), output)


def export_history(spark: SparkSession, *, data: str, output: str) -> None:
    """Export all snapshots as JSON Lines."""
    history.export_history(
        load(spark, data, ACCOUNTS), load(spark, data, PROFILES), output
    )


def export_dump(spark: SparkSession, *, data: str, output: str) -> Counts:
    """Export the registry and history as database text dumps, and report the excluded rows."""
    exported = export_tables(
        load(spark, data, ACCOUNTS), load(spark, data, PROFILES), output
    )
    return _count_by_outcome(exported, F.concat_ws(" ", "table_name", "outcome"))


def compact(
    spark: SparkSession,
    *,
    store: str,
    table: str = PROFILES.name,
    days: Sequence[str] = (),
) -> None:
    """Compact a table, or only the given day partitions, into fewer files."""
    history.compact(Store(spark, store), get_table(table), days or None)


def thin(spark: SparkSession, *, store: str, cutoff: datetime) -> None:
    """Downsample the history before `cutoff` to one snapshot per account and week."""
    history.downsample(Store(spark, store), cutoff)


def refresh(spark: SparkSession, *, store: str, versions: bool = False) -> None:
    """Update the latest snapshots and daily sketches; with `versions`, the profile versions too."""
    target = Store(spark, store)
    history.refresh_latest(target)
    refresh_sketches(target)
    if versions:
        content.rebuild_versions(target)


def show(
    spark: SparkSession, *, store: str, table: str, output: str | None = None
) -> None:
    """Show the first rows of a stored table, such as a quarantine table, or copy it to `output`."""
    show_or_save(Store(spark, store).read(get_table(table)), output)


def obsolete(spark: SparkSession, *, store: str) -> None:
    """Print the directories that the store no longer uses."""
    for folder in Store(spark, store).obsolete_folders():
        print(folder)


def propose(
    spark: SparkSession, *, store: str, requests: str, output: str, now: datetime
) -> None:
    """Write proposed batches to register the handles mentioned by tracked accounts."""
    requests_df = DELETE_REQUESTS.read(spark, requests)
    content.propose_accounts(Store(spark, store), requests_df, output, now)


def forecast(spark: SparkSession, *, data: str, first_day: date, output: str) -> None:
    """Write a one-week follower forecast and its error report."""
    result = models.run_forecast(
        load(spark, data, PROFILES), first_day, f"{output}/report"
    )
    result.write.parquet(f"{output}/forecast")


def predict_failures(
    spark: SparkSession, *, data: str, cutoff: datetime, output: str
) -> None:
    """Write each username's fetch failure probability and a prediction error report."""
    result = models.predict_failures(
        load(spark, data, RESPONSES), cutoff, f"{output}/report"
    )
    result.write.parquet(f"{output}/chances")


def segment(spark: SparkSession, *, data: str, start: date, output: str) -> None:
    """Write each account's growth segment, and each segment's mean and size."""
    result = models.segment_accounts(
        load(spark, data, PROFILES), start, f"{output}/report"
    )
    result.write.parquet(f"{output}/segments")


def train_detector(
    spark: SparkSession,
    *,
    data: str,
    reviews: str,
    cutoff: datetime,
    model: str,
    report: str,
) -> None:
    """Train and save a model that detects purchased followers, and write an evaluation report."""
    accounts = load(spark, data, ACCOUNTS)
    profiles = load(spark, data, PROFILES)
    reviews_df = tables.ACCOUNT_REVIEWS.read(spark, reviews)
    models.train_detector(accounts, profiles, reviews_df, cutoff, model, report)


def score_accounts(spark: SparkSession, *, data: str, model: str, output: str) -> None:
    """Score every account for purchased followers with a saved model."""
    scores = models.score_accounts(
        load(spark, data, ACCOUNTS), load(spark, data, PROFILES), model
    )
    scores.write.parquet(output)


def stream_ingest(
    spark: SparkSession,
    *,
    store: str,
    responses: str,
    run_time: datetime,
    leaderboard: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Ingest newly arrived responses, and optionally keep publishing the top of the leaderboard."""
    stream = read_parquet_stream(spark, RESPONSES, responses, files_per_batch)
    if leaderboard:
        snapshots.stream_leaderboard(Store(spark, store), stream, leaderboard, run_time)
    else:
        snapshots.stream_ingest(Store(spark, store), stream, run_time)


def stream_latest(
    spark: SparkSession,
    *,
    store: str,
    profiles: str,
    files_per_batch: int | None = None,
) -> None:
    """Maintain a table of latest snapshots from a history stream outside the store."""
    stream = read_parquet_stream(spark, PROFILES, profiles, files_per_batch)
    snapshots.stream_latest(Store(spark, store), stream)


def stream_upserts(
    spark: SparkSession, *, store: str, batches: str, files_per_batch: int | None = None
) -> None:
    """Upsert new batches into the registry, even if they arrive out of order."""
    stream = read_parquet_stream(spark, ACCOUNT_BATCHES, batches, files_per_batch)
    streamed_registry.stream_batches(Store(spark, store), stream)


def stream_deletes(
    spark: SparkSession,
    *,
    store: str,
    requests: str,
    files_per_batch: int | None = None,
) -> None:
    """Apply newly arrived delete requests."""
    stream = read_parquet_stream(spark, DELETE_REQUESTS, requests, files_per_batch)
    streamed_registry.stream_deletes(Store(spark, store), stream)


def stream_alerts(
    spark: SparkSession,
    *,
    store: str,
    profiles: str,
    files_per_batch: int | None = None,
) -> None:
    """Update the follower alerts from newly arrived snapshots."""
    alerts.stream_alerts(
        Store(spark, store),
        read_parquet_stream(spark, PROFILES, profiles, files_per_batch),
    )


def stream_health(
    spark: SparkSession,
    *,
    store: str,
    responses: str,
    files_per_batch: int | None = None,
) -> None:
    """Update the sliding-window counts of fetch outcomes from newly arrived responses."""
    stream = read_parquet_stream(spark, RESPONSES, responses, files_per_batch)
    health.stream_health(Store(spark, store), stream)


def stream_bursts(
    spark: SparkSession, *, store: str, calls: str, files_per_batch: int | None = None
) -> None:
    """Update the bursts from newly arrived calls."""
    bursts.stream_bursts(
        Store(spark, store),
        read_parquet_stream(spark, FETCH_CALLS, calls, files_per_batch),
    )


def stream_unanswered(
    spark: SparkSession,
    *,
    store: str,
    calls: str,
    responses: str,
    files_per_batch: int | None = None,
) -> None:
    """Update the unanswered calls from newly arrived calls and responses."""
    unanswered.stream_unanswered(
        Store(spark, store),
        read_parquet_stream(spark, FETCH_CALLS, calls, files_per_batch),
        read_parquet_stream(spark, RESPONSES, responses, files_per_batch),
    )
