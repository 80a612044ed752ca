"""Tests that jobs are atomic when interrupted and idempotent when rerun."""

import pytest
from pyspark import TaskContext

from followtrail.plans import commands
from followtrail.plans.cycle import run_cycle
from followtrail.sources.datasets import load
from followtrail.sources.store import Store
from followtrail.sources.tables import (
    ACCOUNT_BATCHES,
    ACCOUNTS,
    DELETE_REQUESTS,
    FETCH_CALLS,
    PROFILES,
    RESPONSES,
)
from tests.support import (
    assert_matches_spec,
    at,
    attach,
    contents,
    read_published_lines,
    stop_at_commit,
)

INPUTS = {
    "batches": "account_batches",
    "requests": "delete_requests",
    "responses": "responses",
}
JOBS = {
    commands.upsert: {"batches": "account_batches"},
    commands.delete: {"requests": "delete_requests"},
    commands.replay: {"batches": "account_batches", "requests": "delete_requests"},
    commands.replay_all: {**INPUTS, "run_time": at("04-15")},
    commands.follow_renames: {"lookups": "user_lookups"},
    commands.merge_duplicates: {},
    commands.pause_vanished: {"responses": "responses"},
    commands.load_responses: {"lines": "response_lines"},
    commands.import_dump: {"lines": "profile_dump"},
    commands.ingest: {"responses": "responses", "run_time": at("04-15")},
    commands.reprocess: {"responses": "responses", "run_time": at("04-15")},
    commands.erase: {"requests": "delete_requests"},
    commands.thin: {"cutoff": at("03-04")},
}


def resolve_option_paths(options, data_dir):
    return {
        name: str(data_dir / f"{value}.parquet") if isinstance(value, str) else value
        for name, value in options.items()
    }


@pytest.mark.parametrize("job", JOBS)
def test_job_is_atomic_and_idempotent(spark, store, odd_dir, job):
    attach(store, odd_dir, ACCOUNTS, PROFILES, RESPONSES, FETCH_CALLS)
    options = {"store": store.root.uri, **resolve_option_paths(JOBS[job], odd_dir)}
    before = contents(store)
    with stop_at_commit(1):
        job(spark, **options)
    assert contents(store) == before
    job(spark, **options)
    after = contents(store)
    assert after != before
    job(spark, **options)
    assert contents(store) == after


def test_cycle_interrupted_after_each_step_matches_uninterrupted_run(
    spark, odd_dir, tmp_path
):
    def run(store, output):
        options = resolve_option_paths(INPUTS, odd_dir) | {
            "output": str(output),
            "run_time": at("04-15"),
        }
        commands.cycle(spark, store=store.root.uri, **options)

    baseline, interrupted = (
        attach(Store(spark, str(tmp_path / name)), odd_dir, ACCOUNTS, PROFILES)
        for name in "ab"
    )
    run(baseline, tmp_path / "unbroken")
    for _ in ("batches", "deletes", "responses", "latest"):
        with stop_at_commit(1, after=True):
            run(interrupted, tmp_path / "broken")
    run(interrupted, tmp_path / "broken")
    assert contents(interrupted) == contents(baseline)
    leaderboard = read_published_lines(spark, tmp_path / "unbroken")
    assert read_published_lines(spark, tmp_path / "broken") == leaderboard


def test_retention_interrupted_after_each_step_matches_uninterrupted_run(
    spark, odd_dir, tmp_path
):
    def run(store):
        options = {
            "requests": "delete_requests",
            "run_time": at("04-15"),
            "cutoff": at("04-08"),
        }
        return commands.retain(
            spark, store=store.root.uri, **resolve_option_paths(options, odd_dir)
        )

    tables = ACCOUNTS, PROFILES, RESPONSES, FETCH_CALLS
    baseline, interrupted = (
        attach(Store(spark, str(tmp_path / n)), odd_dir, *tables) for n in "ab"
    )
    assert all(deleted_count > 0 for deleted_count in run(baseline).values())
    for _ in ("ingest", "delete", "erase", "thin", "compact"):
        with stop_at_commit(1, after=True):
            run(interrupted)
    final_folders = interrupted.current().folders
    assert set(run(interrupted).values()) == {0}
    assert interrupted.current().folders == final_folders
    assert contents(interrupted) == contents(baseline)


def test_task_retries_do_not_change_results(spark, store, odd_dir, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("task killed by the test")

    inputs = [
        load(spark, str(odd_dir), table).mapInArrow(fail_first_attempt, table.schema)
        for table in (ACCOUNT_BATCHES, DELETE_REQUESTS, RESPONSES)
    ]
    attach(store, odd_dir, ACCOUNTS, PROFILES)
    leaderboard = run_cycle(store, *inputs, str(tmp_path / "out"), at("04-15"))
    assert_matches_spec(leaderboard, "tracking_cycle", odd_dir)
