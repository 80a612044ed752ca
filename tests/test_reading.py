"""Tests that jobs avoid redundant table scans. All test data is synthetic."""

from unittest import mock
from uuid import uuid4

import pytest

from followtrail.history import jobs as history
from followtrail.ingest.jobs import QUARANTINED_RESPONSES
from followtrail.plans.replay import replay_history
from followtrail.plans.retention import enforce_retention
from followtrail.registry import jobs as registry
from followtrail.registry import upsert
from followtrail.sources.tables import (
    ACCOUNT_BATCHES,
    ACCOUNTS,
    DELETE_REQUESTS,
    FETCH_CALLS,
    PROFILES,
    RESPONSES,
)
from tests.support import (
    at,
    attach,
    make_batch_body,
    make_body_with_count,
    append_rows,
    make_df,
    sorted_rows,
    snapshot,
    write_rows,
)

NOW = at("04-15")
LARGE_COUNT = 1000


def count_rows_read(spark, action):
    """Run `action` and return the number of rows it reads from files."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = {stage for job in jobs for stage in job.stageIds}
    return sum(status_store.lastStageAttempt(stage).inputRecords() for stage in stages)


def test_downsampling_scans_old_partitions_twice(spark, store):
    append_rows(
        store,
        PROFILES,
        [snapshot(id, 1, id, f"04-0{1 + id % 2}") for id in range(LARGE_COUNT)],
    )
    assert (
        count_rows_read(spark, lambda: history.downsample(store, at("04-03")))
        == 2 * LARGE_COUNT
    )
    assert sorted_rows(store.read(PROFILES), "id") == [(LARGE_COUNT - 1,)]


@pytest.mark.parametrize("attached", [0, 5])
@pytest.mark.parametrize(
    ("cutoff", "thinned"), [("04-03", {1}), ("04-03 12:00", {1, 2})]
)
def test_downsampling_preserves_duplicates_of_exempt_rows(
    store, tmp_path, attached, cutoff, thinned
):
    exempt = [snapshot(4, None, 0, "04-01"), snapshot(5, 1, 0, "04-03 18:00")]
    exempt += [snapshot(6, 1, 0, None), snapshot(7, 1, 0, "04-04")]
    later_rows = [snapshot(2, 1, None, "04-02"), snapshot(3, 1, 0, "04-03")]
    rows = [snapshot(1, 1, 0, "04-01"), *exempt, *exempt, *later_rows]
    if attached:
        write_rows(tmp_path / "profiles.parquet", PROFILES, rows[:attached])
        attach(store, tmp_path, PROFILES)
    append_rows(store, PROFILES, rows[attached:])
    history.downsample(store, at(cutoff))
    assert sorted_rows(store.read(PROFILES)) == sorted_rows(
        row for row in rows if row[0] not in thinned
    )


def test_deleted_rows_are_counted_without_full_scan(spark, store):
    append_rows(store, ACCOUNTS, [(1, "ann", "active", None), (2, "bo", None, None)])
    append_rows(
        store,
        PROFILES,
        [snapshot(id, 1 + id % 2, id, "04-01") for id in range(LARGE_COUNT)],
    )
    append_rows(
        store, RESPONSES, [(LARGE_COUNT, "ann", 200, make_body_with_count(1), None)] * 2
    )
    append_rows(store, FETCH_CALLS, [(1, 1, "bo", NOW), (2, 1, None, NOW)])
    before = store.current()
    requests = make_df(spark, DELETE_REQUESTS, [(1, "ann", NOW)])
    deleted_counts = {
        "accounts": 1,
        "profiles": LARGE_COUNT,
        "responses": 2,
        "fetch_calls": 0,
    }
    assert enforce_retention(store, requests, NOW, NOW) == deleted_counts
    assert enforce_retention(store, requests, NOW, NOW) == dict.fromkeys(
        deleted_counts, 0
    )
    assert store.current().locations(FETCH_CALLS) == before.locations(FETCH_CALLS)
    assert (
        count_rows_read(
            spark, lambda: store.current().rows_lost_since(before, [PROFILES])
        )
        < 10
    )


def remove_accounts(store, *ids):
    keys = make_df(store.spark, registry.RETIRED_IDS, [(id,) for id in ids])
    with store.change() as txn:
        return sorted_rows(txn.remove(PROFILES, keys))


def test_delete_scans_attached_history_once(spark, store, tmp_path):
    rows = [snapshot(id, id % 100, id, "04-01") for id in range(50 * LARGE_COUNT)]
    write_rows(tmp_path / "profiles.parquet", PROFILES, rows)
    attach(store, tmp_path, PROFILES)
    assert count_rows_read(spark, lambda: remove_accounts(store, 7)) < 1.2 * len(rows)


@pytest.mark.usefixtures("either_layout")
def test_delete_from_attached_history_handles_nulls_and_duplicates(
    spark, store, tmp_path
):
    retained_rows = [
        snapshot(1, None, 1, None),
        (2, 2, None, None, None, None, NOW),
    ] * 2
    write_rows(
        tmp_path / "profiles.parquet",
        PROFILES,
        retained_rows + [snapshot(3, 1, 5, "04-01")] * 2,
    )
    attached_folders = attach(store, tmp_path, PROFILES).current().folders
    assert remove_accounts(store) == remove_accounts(store, 9) == []
    assert store.current().folders == attached_folders
    assert remove_accounts(store, 1, 1, None, 9) == [(1, 2)]
    assert sorted_rows(store.read(PROFILES)) == sorted_rows(retained_rows)
    assert (
        sorted_rows(PROFILES.read(spark, *store.obsolete_folders()))
        == [(None, 1, *[None] * 5)] * 2
    )
    append_rows(store, PROFILES, [snapshot(4, 2, 0, "04-02")])
    assert remove_accounts(store, 2) == [(2, 3)]
    assert sorted_rows(store.read(PROFILES), "id") == [(1,), (1,)]


def test_apply_batches_computes_new_usernames_once(spark, store):
    append_rows(store, ACCOUNTS, [(1, "ann", None, None), (2, None, None, None)])
    batches = [
        (1, NOW, make_batch_body("bo", "ann", "bo", "x" * 256)),
        (2, NOW, None),
    ] * 2
    with mock.patch.object(
        upsert, "new_names", side_effect=upsert.new_names
    ) as new_names_spy:
        result = registry.apply_batches(store, make_df(spark, ACCOUNT_BATCHES, batches))
    assert new_names_spy.call_count == 1
    outcomes = sorted_rows(result, "batch_id", "refused", "n_added", "n_skipped")
    assert outcomes == [(1, False, 1, 3), (2, True, None, None)]
    assert sorted_rows(store.read(ACCOUNTS), "id", "username") == [
        (1, "ann"),
        (2, None),
        (3, "bo"),
    ]


def replay_responses(store, responses):
    changes = (table.read(store.spark) for table in (ACCOUNT_BATCHES, DELETE_REQUESTS))
    replay_history(store, *changes, make_df(store.spark, RESPONSES, responses), NOW)


def test_replay_does_not_scan_responses_for_id_range(spark, store):
    append_rows(store, ACCOUNTS, [(1, "ann", "active", None)])
    responses = [
        (id, "ann", 200, make_body_with_count(id), NOW) for id in range(LARGE_COUNT)
    ]
    assert (
        count_rows_read(spark, lambda: replay_responses(store, responses))
        < 6.5 * LARGE_COUNT
    )
    assert store.read(PROFILES).count() == LARGE_COUNT


def test_replay_skips_duplicates_nulls_and_existing_rows(store):
    append_rows(store, ACCOUNTS, [(1, "ann", "active", None)])
    append_rows(store, PROFILES, [snapshot(1, None, 0, None), snapshot(3, 1, 0, None)])
    names = {1: "ann", 2: "ann", 4: None, None: "ann", 5: "ann"}
    responses = [(3, "ann", 200, None, NOW)]
    responses += [
        (id, name, 200, make_body_with_count(7), None) for id, name in names.items()
    ]
    for batch in (responses[:-1] * 2, responses):
        replay_responses(store, batch)
    assert sorted_rows(store.read(PROFILES), "id", "follower_count") == [
        (1, 0),
        (2, 7),
        (3, 0),
        (5, 7),
    ]
    assert sorted_rows(store.read(QUARANTINED_RESPONSES), "response_id") == [(3,)]
