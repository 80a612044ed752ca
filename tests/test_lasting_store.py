"""Test that jobs sharing a store preserve each other's changes and avoid unnecessary I/O.

All data is synthetic.
"""

import json
from pathlib import Path
from unittest import mock

import pytest

from followtrail.history import jobs as history
from followtrail.history.queries import leaderboard_as_of
from followtrail.ingest import jobs as ingesting
from followtrail.ingest.queries import resume_stopped_run
from followtrail.plans import commands
from followtrail.plans.replay import replay_history
from followtrail.registry import jobs as registry
from followtrail.sources import tables
from followtrail.sources.datasets import load
from followtrail.sources.listings import list_complete_versions
from followtrail.sources.store import IDS_PER_STRIPE, Store
from followtrail.sources.tables import (
    ACCOUNT_BATCHES,
    ACCOUNTS,
    PROFILES,
    RESPONSES,
    Table,
)
from tests.support import (
    at,
    make_batch_body,
    make_body_with_count,
    append_rows,
    make_df,
    read_published_lines,
    sorted_rows,
    snapshot,
    write_rows,
)

NOW = at("04-15")
ANN = (1, "ann", "active", None)
BO = (IDS_PER_STRIPE, "bo", "active", None)


def response(id, username, time, status=200):
    return (id, username, status, make_body_with_count(id), at(time))


def make_delete_requests(spark, *names, time="04-15"):
    return make_df(
        spark, tables.DELETE_REQUESTS, [(id, n, at(time)) for id, n in enumerate(names)]
    )


def make_batches(spark, *entries, id=1, time="04-15"):
    return make_df(spark, ACCOUNT_BATCHES, [(id, at(time), make_batch_body(*entries))])


@pytest.fixture
def tracked(store):
    """Return a store with two accounts in different buckets, each fetched on three days in one week."""
    append_rows(store, ACCOUNTS, [ANN, BO])
    days = ["04-01", "04-01", "04-02", "04-02", "04-03", "04-03"]
    append_rows(
        store,
        RESPONSES,
        [response(id, ("ann", "bo")[id % 2], d) for id, d in enumerate(days)],
    )
    ingesting.ingest_loaded(store, NOW)
    return store


def get_scanned_days(table, operation):
    with mock.patch.object(
        Table, "read", autospec=True, side_effect=Table.read
    ) as read_spy:
        operation()
    scanned_paths = [
        path
        for call in read_spy.mock_calls
        if call.args[0] is table
        for path in call.args[2:]
    ]
    return {path.partition("stored_day=2024-")[2][:5] for path in scanned_paths}


def test_rewritten_responses_do_not_restore_downsampled_snapshots(spark, tracked):
    history.downsample(tracked, NOW)
    append_rows(
        tracked, RESPONSES, [response(6, "ann", "04-03"), response(7, "bo", "04-03")]
    )
    ingesting.erase(tracked, make_delete_requests(spark, "bo"))
    assert sorted_rows(ingesting.ingest_loaded(tracked, NOW), "id") == [(6,)]
    assert sorted_rows(tracked.read(PROFILES), "id") == [(4,), (5,), (6,)]


def test_reregistering_username_does_not_restore_deleted_history(spark, tracked):
    registry.apply_deletes(tracked, make_delete_requests(spark, "ann"))
    registry.apply_batches(tracked, make_batches(spark, "ann"))
    append_rows(tracked, RESPONSES, [response(6, "ann", "04-16")])
    history.compact(tracked, RESPONSES)
    assert sorted_rows(ingesting.ingest_loaded(tracked, NOW), "id") == [(6,)]


def test_bootstrap_preserves_existing_parquet_tables(spark, tmp_path):
    write_rows(tmp_path / "accounts.parquet", ACCOUNTS, [ANN])
    registry.bootstrap(Store(spark, str(tmp_path)), NOW, ["starter"])
    assert sorted_rows(load(spark, str(tmp_path), ACCOUNTS)) == [ANN]


def test_delete_rewrites_only_affected_bucket(spark, tracked):
    history.refresh_latest(tracked)
    paths_before = {
        path for paths in tracked.current().folders.values() for path in paths
    }
    [outcome] = registry.apply_deletes(
        tracked, make_delete_requests(spark, "bo")
    ).collect()
    assert outcome.snapshots_removed == 3
    replaced_paths = paths_before.difference(*tracked.current().folders.values())
    assert [path.rpartition("=")[2] for path in replaced_paths] == ["1-of-64"] * 5


def test_repeated_downsample_is_noop(tracked):
    history.downsample(tracked, NOW)
    paths_before = tracked.current().folders
    history.downsample(tracked, NOW)
    assert tracked.current().folders == paths_before


def test_reports_prune_day_partitions(spark, tracked):
    append_rows(tracked, tables.SCRAPE_RUNS, [(1, at("04-03"), "cron")])
    data_dir = tracked.root.uri
    as_of = at("04-01 12:00")
    assert get_scanned_days(
        PROFILES, lambda: leaderboard_as_of(spark, data_dir, moment=as_of)
    ) == {"04-01"}
    assert get_scanned_days(RESPONSES, lambda: resume_stopped_run(spark, data_dir)) == {
        "04-03"
    }


def test_publish_after_refresh_scans_only_new_partitions(spark, tracked, tmp_path):
    history.refresh_latest(tracked)
    history.compact(tracked, PROFILES)
    history.downsample(tracked, NOW)
    append_rows(tracked, PROFILES, [snapshot(9, 1, 99, "04-09")])
    options = {"data": tracked.root.uri, "output": str(tmp_path / "out")}
    assert get_scanned_days(
        PROFILES, lambda: commands.publish_leaderboard(spark, **options)
    ) == {"04-09"}
    lines = read_published_lines(spark, tmp_path / "out")
    assert [json.loads(line)["follower_count"] for line in lines] == [99, 5]


def test_replay_quarantines_by_point_in_time_status_and_advances_id_sequence(
    spark, store
):
    append_rows(store, ACCOUNTS, [ANN])
    times = ["04-01", "04-02", "04-03"]
    failures = make_df(
        spark, RESPONSES, [response(id, "cy", t, 500) for id, t in enumerate(times)]
    )
    changes = make_batches(spark, "cy", time="04-02"), make_delete_requests(
        spark, "cy", time="04-03"
    )
    replay_history(store, *changes, failures, NOW)
    quarantined = store.read(ingesting.QUARANTINED_RESPONSES)
    assert sorted_rows(quarantined, "response_id", "account_id") == [(1, 2)]
    registry.apply_batches(store, make_batches(spark, "di", id=2))
    assert sorted_rows(store.read(ACCOUNTS), "id", "username") == [
        (1, "ann"),
        (3, "di"),
    ]


def test_renamed_accounts_are_merged_under_new_username(spark, tracked):
    results = [("ann", 7), ("bo", 7), ("ann", None), ("bo", None), ("cy", 7)]
    lookups = [
        (id, name, 200, user_id, NOW) for id, (name, user_id) in enumerate(results)
    ]
    registry.apply_renames(tracked, make_df(spark, tables.USER_LOOKUPS, lookups))
    assert sorted_rows(tracked.read(ACCOUNTS)) == [(1, "cy", "active", None)]
    assert sorted_rows(tracked.read(PROFILES), "id", "account_id") == [
        (id, 1) for id in range(6)
    ]


@pytest.mark.parametrize(
    ("command", "quarantine"),
    [
        (commands.load_responses, ingesting.QUARANTINED_RESPONSE_LINES),
        (commands.import_dump, ingesting.QUARANTINED_DUMP_LINES),
    ],
)
def test_new_file_sorting_first_does_not_duplicate_quarantined_lines(
    spark, store, tmp_path, command, quarantine
):
    (tmp_path / "landed").mkdir()
    for name in "ba":
        (tmp_path / "landed" / name).write_text(f"junk\njunk\n{name}\n")
        command(spark, store=store.root.uri, lines=str(tmp_path / "landed"), text=True)
    assert sorted_rows(store.read(quarantine), "line_text") == [
        ("a",),
        ("b",),
        *[("junk",)] * 4,
    ]


def test_each_delete_request_gets_one_reply(spark, tracked, tmp_path):
    options = {
        "requests": str(tmp_path / "requests"),
        "replies": str(tmp_path / "replies"),
    }
    make_delete_requests(spark, "ann", "%s").write.parquet(options["requests"])
    for _ in range(2):
        commands.delete(spark, store=tracked.root.uri, **options)
    lines = spark.read.text(list_complete_versions(spark, options["replies"]))
    success_message = (
        "Account 'ann' and all associated profile data deleted successfully"
    )
    assert [json.loads(line) for (line,) in sorted_rows(lines)] == [
        {"request_id": 0, "http_status": 200, "body": {"message": success_message}},
        {
            "request_id": 1,
            "http_status": 404,
            "body": {"detail": "Account '%s' not found"},
        },
    ]


def test_export_dump_round_trips_valid_rows_and_quarantines_invalid_rows(
    spark, store, tmp_path
):
    valid_rows = [(1, "a\t\\N\r\n\\", None, at("03-10 02:30:00.09"))], [
        (1, 1, -5, "\\N", "", "é", None)
    ]
    append_rows(
        store,
        ACCOUNTS,
        [*valid_rows[0], (2, valid_rows[0][0][1], "", None), (3, "\0", "", None)],
    )
    append_rows(
        store, PROFILES, [*valid_rows[1], snapshot(2, 2, 1, "01-01 00:00:00.000001")]
    )
    commands.export_dump(spark, data=store.root.uri, output=str(tmp_path / "dump"))
    target_store = Store(spark, str(tmp_path / "copy"))
    for table, command in (
        (ACCOUNTS, commands.import_accounts),
        (PROFILES, commands.import_dump),
    ):
        [version_dir] = list_complete_versions(
            spark, str(tmp_path / "dump" / table.name)
        )
        command(spark, store=target_store.root.uri, lines=version_dir, text=True)
    assert (
        sorted_rows(target_store.read(ACCOUNTS)),
        sorted_rows(target_store.read(PROFILES)),
    ) == valid_rows
    [orphan] = map(
        json.loads, read_published_lines(spark, tmp_path / "dump/quarantined_profiles")
    )
    assert (orphan["outcome"], orphan["checked_at"]) == (
        "unknown_account",
        "2024-01-01T00:00:00.000001",
    )
    assert len(read_published_lines(spark, tmp_path / "dump/quarantined_accounts")) == 2


def test_jobs_do_not_leak_checkpoint_files(spark, tracked):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    registry.apply_batches(tracked, make_batches(spark, "cy"))
    registry.apply_deletes(tracked, make_delete_requests(spark, "bo"))
    ingesting.ingest(tracked, tracked.read(RESPONSES), NOW)
    assert set(checkpoint_dir.iterdir()) == paths_before
