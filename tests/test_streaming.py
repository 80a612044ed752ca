"""Streaming output matches batch output regardless of order, batching, duplicates and restarts."""

import json
import os
import random
from datetime import datetime, timedelta

import pytest

from followtrail.plans import commands
from followtrail.registry.jobs import pause_missing_accounts
from followtrail.sources.store import IDS_PER_STRIPE
from followtrail.sources.tables import (
    ACCOUNT_BATCHES,
    ACCOUNTS,
    DELETE_REQUESTS,
    FETCH_CALLS,
    PROFILES,
    RESPONSES,
)
from followtrail.streaming.alerts import FOLLOWER_ALERTS
from followtrail.streaming.bursts import CALL_SPANS, read_bursts
from followtrail.streaming.health import FETCH_HEALTH
from followtrail.streaming.snapshots import STREAMED_LATEST
from followtrail.streaming.unanswered import UNANSWERED_CALLS
from tests.support import (
    assert_matches_spec,
    assert_same_rows,
    at,
    attach,
    make_batch_body,
    make_response_body,
    append_rows,
    make_df,
    read_published_lines,
    read_rows,
    sorted_rows,
    snapshot,
    run_spec,
    stop_at_commit,
    write_rows,
)


class LandingZone:
    """Input directories that feed files to a streaming command."""

    def __init__(self, store, base_dir, command, streams, **options):
        self.store = store
        self.folder = base_dir
        self.command = command
        self.streams = streams
        self.options = options | {name: str(base_dir / name) for name in streams}
        self.files = 0
        for name in streams:
            (base_dir / name).mkdir()

    def deliver(self, **rows):
        for name, stream_rows in rows.items():
            self.files += 1
            write_rows(
                self.folder / name / f"{self.files}.parquet",
                self.streams[name],
                stream_rows,
            )
        return self

    def start(self):
        self.command(self.store.spark, store=self.store.root.uri, **self.options)

    def deliver_roughly(self, data_dir):
        """Process the input as three shuffled, overlapping batches, yielding after each.

        Simulate a failure before the second batch commits and after the third commits.
        Finally, check that a rerun with no new input is a no-op.
        """
        shuffled = {
            name: read_rows(data_dir, table) for name, table in self.streams.items()
        }
        for rows in shuffled.values():
            random.Random(0).shuffle(rows)
        for batch in range(3):
            self.deliver(
                **{name: rows[batch::3] + rows[:4] for name, rows in shuffled.items()}
            )
            if batch:
                with stop_at_commit(1, after=batch == 2):
                    self.start()
            self.start()
            yield
        committed_folders = self.store.current().folders
        self.start()
        assert self.store.current().folders == committed_folders

    def run_roughly(self, data_dir):
        for _ in self.deliver_roughly(data_dir):
            pass


@pytest.fixture
def landing(store, tmp_path):
    return lambda command, streams, **options: LandingZone(
        store, tmp_path, command, streams, **options
    )


def test_ingest_matches_spec(store, landing, odd_dir):
    attach(store, odd_dir, ACCOUNTS, PROFILES)
    stream = landing(
        commands.stream_ingest, {"responses": RESPONSES}, run_time=at("04-15")
    )
    stream.run_roughly(odd_dir)
    assert_matches_spec(store.read(PROFILES), "ingest_snapshots", odd_dir)


def test_leaderboard_matches_spec(spark, store, landing, sample_dir, tmp_path):
    attach(store, sample_dir, ACCOUNTS, PROFILES)
    options = {
        "run_time": at("04-15"),
        "leaderboard": str(tmp_path / "top"),
        "files_per_batch": 1,
    }
    landing(commands.stream_ingest, {"responses": RESPONSES}, **options).run_roughly(
        sample_dir
    )
    lines = read_published_lines(spark, tmp_path / "top")
    published = [tuple(json.loads(line).values()) for line in lines]
    expected = sorted(run_spec("stream_leaderboard", sample_dir))
    assert published == [
        (*row[:-1], row[-1] and row[-1].isoformat()) for row in expected
    ]


def test_latest_snapshots_match_spec(store, landing, odd_dir):
    landing(commands.stream_latest, {"profiles": PROFILES}).run_roughly(odd_dir)
    assert_matches_spec(store.read(STREAMED_LATEST), "incremental_latest", odd_dir)


def test_upserts_preserve_account_ids(store, landing, odd_dir):
    attach(store, odd_dir, ACCOUNTS)
    current = set(sorted_rows(store.read(ACCOUNTS), "id", "username"))
    stream = landing(commands.stream_upserts, {"batches": ACCOUNT_BATCHES})
    for _ in stream.deliver_roughly(odd_dir):
        previous = current
        current = set(sorted_rows(store.read(ACCOUNTS), "id", "username"))
        assert previous <= current and len(dict(current)) == len(current)
    expected = [row[1:] for row in run_spec("upsert_accounts", odd_dir)]
    assert_same_rows(store.read(ACCOUNTS).drop("id"), expected)


def test_deletes_match_spec(store, landing, odd_dir):
    attach(store, odd_dir, ACCOUNTS, PROFILES)
    landing(commands.stream_deletes, {"requests": DELETE_REQUESTS}).run_roughly(odd_dir)
    assert_matches_spec(store.read(PROFILES), "cascade_delete", odd_dir)
    deleted_ids = {row[3] for row in run_spec("delete_outcomes", odd_dir)}
    expected = [
        row for row in read_rows(odd_dir, ACCOUNTS) if row[0] not in deleted_ids
    ]
    assert_same_rows(store.read(ACCOUNTS), expected)


def test_fetch_health_matches_spec(store, landing, odd_dir):
    landing(commands.stream_health, {"responses": RESPONSES}).run_roughly(odd_dir)
    assert_matches_spec(store.read(FETCH_HEALTH), "stream_fetch_health", odd_dir)


def test_alerts_match_spec(store, landing, odd_dir):
    landing(commands.stream_alerts, {"profiles": PROFILES}).run_roughly(odd_dir)
    assert_matches_spec(store.read(FOLLOWER_ALERTS), "stream_follower_alerts", odd_dir)


def test_bursts_match_spec(store, landing, odd_dir):
    landing(commands.stream_bursts, {"calls": FETCH_CALLS}).run_roughly(odd_dir)
    assert_matches_spec(read_bursts(store.current()), "stream_fetch_bursts", odd_dir)


def test_unanswered_calls_match_spec(store, landing, odd_dir):
    stream = landing(
        commands.stream_unanswered, {"calls": FETCH_CALLS, "responses": RESPONSES}
    )
    stream.run_roughly(odd_dir)
    assert_matches_spec(
        store.read(UNANSWERED_CALLS), "stream_unanswered_calls", odd_dir
    )


def test_file_is_processed_regardless_of_modification_time(store, landing, tmp_path):
    stream = landing(commands.stream_latest, {"profiles": PROFILES})
    stream.deliver(profiles=[snapshot(1, 1, 10, "03-01")]).start()
    stream.deliver(profiles=[snapshot(2, 2, 10, "03-01")])
    os.utime(tmp_path / "profiles/2.parquet", (0, 0))
    stream.start()
    assert sorted_rows(store.read(STREAMED_LATEST), "id") == [(1,), (2,)]


def test_late_batch_backdates_account_and_preserves_status(store, landing):
    stream = landing(commands.stream_upserts, {"batches": ACCOUNT_BATCHES})
    stream.deliver(batches=[(2, at("04-02"), make_batch_body("ann"))]).start()
    not_found_rows = [
        (id, "ann", 200, make_response_body(None), at("04-03")) for id in range(3)
    ]
    pause_missing_accounts(store, make_df(store.spark, RESPONSES, not_found_rows))
    stream.deliver(batches=[(1, at("04-01"), make_batch_body("ann"))]).start()
    assert sorted_rows(store.read(ACCOUNTS)) == [(1, "ann", "paused", at("04-01"))]


def test_late_snapshot_retracts_next_day_alert(store, landing):
    stream = landing(commands.stream_alerts, {"profiles": PROFILES})
    stream.deliver(
        profiles=[snapshot(1, 1, 1000, "03-01"), snapshot(2, 1, 1100, "03-02")]
    ).start()
    assert sorted_rows(store.read(FOLLOWER_ALERTS), "snapshot_id") == [(2,)]
    stream.deliver(profiles=[snapshot(3, 1, 1001, "03-01 12:00")]).start()
    assert store.read(FOLLOWER_ALERTS).isEmpty()


def test_late_call_merges_two_bursts_across_midnight(store, landing):
    def make_calls(*minute_offsets):
        return [
            (m, None, "ann", at("04-02") + timedelta(minutes=m)) for m in minute_offsets
        ]

    stream = landing(commands.stream_bursts, {"calls": FETCH_CALLS})
    stream.deliver(calls=make_calls(-12, -5, 15, 16)).start()
    assert sorted_rows(read_bursts(store.current()), "calls") == [(2,), (2,)]
    stream.deliver(calls=make_calls(5)).start()
    merged_burst = ("ann", at("04-01 23:48"), at("04-02 00:16"), 5)
    assert sorted_rows(read_bursts(store.current())) == [merged_burst]


def test_late_response_matches_call_from_previous_day(store, landing):
    stream = landing(
        commands.stream_unanswered, {"calls": FETCH_CALLS, "responses": RESPONSES}
    )
    times = ["04-01 23:59:39.999999", "04-01 23:59:40"]
    stream.deliver(
        calls=[(id, None, "ann", at(time)) for id, time in enumerate(times)]
    ).start()
    stream.deliver(responses=[(1, "ann", None, None, at("04-02 00:00:10"))]).start()
    assert sorted_rows(store.read(UNANSWERED_CALLS), "call_id") == [(0,)]


def test_fetch_health_includes_arbitrarily_late_responses(store, landing):
    stream = landing(
        commands.stream_health, {"responses": RESPONSES}, files_per_batch=1
    )
    for id, day in enumerate(["04-10", "04-09", "01-01"]):
        stream.deliver(responses=[(id, "ann", 500, None, at(f"{day} 12:00"))])
    stream.start()
    assert store.current().last_batches == {"health": 2}
    assert {row.window_start.day for row in store.read(FETCH_HEALTH).collect()} == {
        1,
        9,
        10,
    }


def test_alerts_handle_min_and_max_dates(store, landing):
    days = [datetime(1, 1, 1), datetime(9999, 12, 30), datetime(9999, 12, 31)]
    snapshots = [(id, 1, 1000 * id, "", "", "", day) for id, day in enumerate(days)]
    landing(commands.stream_alerts, {"profiles": PROFILES}).deliver(
        profiles=snapshots
    ).start()
    assert sorted_rows(store.read(FOLLOWER_ALERTS), "snapshot_id") == [(2,)]


def test_refresh_preserves_streamed_latest_snapshots(spark, store, landing):
    stream = landing(commands.stream_latest, {"profiles": PROFILES})
    stream.deliver(profiles=[snapshot(1, 1, 10, "03-01")]).start()
    commands.refresh(spark, store=store.root.uri)
    assert sorted_rows(store.read(STREAMED_LATEST), "id") == [(1,)]


def count_replaced_folders(store, table, stream):
    old_folders = set(store.current().locations(table))
    stream.start()
    return len(old_folders - set(store.current().locations(table))), len(old_folders)


def test_single_snapshot_rewrites_one_bucket(store, landing):
    stream = landing(commands.stream_latest, {"profiles": PROFILES})
    stream.deliver(
        profiles=[snapshot(n, n * IDS_PER_STRIPE, 10, "03-01") for n in range(4)]
    ).start()
    stream.deliver(profiles=[snapshot(9, IDS_PER_STRIPE, 10, "03-02")])
    assert count_replaced_folders(store, STREAMED_LATEST, stream) == (1, 4)
    assert sorted_rows(store.read(STREAMED_LATEST), "id") == [(0,), (2,), (3,), (9,)]


def test_single_upsert_rewrites_one_bucket(store, landing):
    append_rows(
        store,
        ACCOUNTS,
        [(n * IDS_PER_STRIPE, f"user{n}", "paused", None) for n in range(4)],
    )
    stream = landing(commands.stream_upserts, {"batches": ACCOUNT_BATCHES})
    stream.deliver(batches=[(1, at("04-01"), make_batch_body("user2"))])
    assert count_replaced_folders(store, ACCOUNTS, stream) == (1, 4)
    assert sorted_rows(
        store.read(ACCOUNTS).filter("status = 'active'"), "username"
    ) == [("user2",)]


def test_late_call_rewrites_only_affected_date_partition(store, landing):
    stream = landing(commands.stream_bursts, {"calls": FETCH_CALLS})
    stream.deliver(
        calls=[(day, None, "ann", at(f"04-0{day} 12:00")) for day in range(1, 6)]
    ).start()
    stream.deliver(calls=[(9, None, "ann", at("04-02 12:05"))])
    assert count_replaced_folders(store, CALL_SPANS, stream) == (1, 5)
