"""Check stored and published job output against hand-calculated results. All data is synthetic."""

import json

import pytest

from followtrail.history import jobs as history
from followtrail.history.latest import get_latest_snapshots
from followtrail.history.lookup import get_account_history
from followtrail.ingest import jobs as ingesting
from followtrail.plans import commands
from followtrail.registry import jobs as registry
from followtrail.registry.accounts import active_accounts
from followtrail.sources.tables import (
    ACCOUNT_BATCHES,
    ACCOUNTS,
    DELETE_REQUESTS,
    FETCH_CALLS,
    PROFILE_DUMP,
    PROFILES,
    RESPONSE_LINES,
    RESPONSES,
)
from tests.support import (
    at,
    make_batch_body,
    make_response_body,
    make_body_with_count,
    append_rows,
    make_df,
    read_published_lines,
    sorted_rows,
    snapshot,
)

NOW = at("04-15")
REGISTRY = [
    (1, "ann", "active", at("01-01")),
    (2, "bo", "active", at("01-01")),
    (3, "cy", "paused", at("01-02")),
    (4, "di", "active", at("01-03")),
    (5, "ed", "Active", at("01-04")),
    (6, "flo", "active", at("03-10 02:30")),
    (7, "gus", None, None),
]
HISTORY = [
    snapshot(1, 1, 900, "02-01"),
    snapshot(2, 1, 100, "02-02 00:00:00.12"),
    snapshot(3, 2, 500, "02-02"),
    snapshot(4, 2, None, "02-02"),
    snapshot(5, 3, 999, "02-02"),
    snapshot(6, 5, 999, "02-02"),
    snapshot(7, 6, 100, None),
    snapshot(8, 6, 700, "02-03"),
    snapshot(9, 7, 999, "02-02"),
]


@pytest.fixture
def loaded(store):
    append_rows(store, ACCOUNTS, REGISTRY)
    append_rows(store, PROFILES, HISTORY)
    return store


def read_published_records(spark, output):
    return [json.loads(line) for line in read_published_lines(spark, output)]


def make_delete_requests(spark, *names):
    return make_df(spark, DELETE_REQUESTS, [(id, n, NOW) for id, n in enumerate(names)])


def test_bootstrap_seeds_only_new_registry(store):
    for seed_usernames in (["a", "b", "a"], ["c"]):
        registry.bootstrap(store, NOW, seed_usernames)
    assert sorted_rows(store.read(ACCOUNTS)) == [
        (1, "a", "active", NOW),
        (2, "b", "active", NOW),
    ]
    assert store.current().has(PROFILES)


def test_bootstrap_does_not_seed_existing_empty_registry(store):
    append_rows(store, ACCOUNTS, [])
    registry.bootstrap(store, NOW, ["a"])
    assert store.read(ACCOUNTS).isEmpty()


def test_leaderboard_is_published_in_order_with_nulls(
    spark, loaded, split_groups, tmp_path
):
    latest = get_latest_snapshots(loaded.read(PROFILES))
    history.publish_leaderboard(loaded.read(ACCOUNTS), latest, str(tmp_path))
    fields = ["list_position", "username", "follower_count", "checked_at"]
    assert [
        [row[name] for name in fields]
        for row in read_published_records(spark, tmp_path)
    ] == [
        [1, "bo", None, "2024-02-02T00:00:00"],
        [2, "ann", 100, "2024-02-02T00:00:00.120000"],
        [3, "flo", 100, None],
    ]


def test_accounts_are_published_newest_first(spark, loaded, split_groups, tmp_path):
    registry.publish_accounts(loaded.read(ACCOUNTS), str(tmp_path))
    records = read_published_records(spark, tmp_path)
    assert [row["id"] for row in records] == [7, 6, 5, 4, 3, 2, 1]
    assert [row["created_at"] for row in records[:2]] == [None, "2024-03-10T02:30:00"]


def test_history_lookup_handles_missing_snapshots_and_unknown_username(loaded):
    tables = loaded.read(ACCOUNTS), loaded.read(PROFILES)
    assert sorted_rows(get_account_history(*tables, "di")) == [
        (4, 1, "active", *[None] * 6)
    ]
    assert sorted_rows(get_account_history(*tables, "Ann")) == []


def test_json_exports_round_trip_special_characters(spark, tmp_path):
    text = 'a/"b"\\\n\t\x01\x7f é😀'
    accounts = make_df(spark, ACCOUNTS, [(1, text, "active", None)])
    profiles = make_df(spark, PROFILES, [(1, 1, 0, "", None, text, NOW)])
    history.export_history(accounts, profiles, str(tmp_path))
    assert [list(row.values()) for row in read_published_records(spark, tmp_path)] == [
        [text, 0, "", None, text, "2024-04-15T00:00:00"]
    ]
    ingesting.publish_worklist(active_accounts(accounts), str(tmp_path), "page")
    request = {"target": "page", "query": text}
    compact_json = json.dumps(request, ensure_ascii=False, separators=(",", ":"))
    assert read_published_lines(spark, tmp_path) == [compact_json]


def test_batch_entries_are_upserted_in_order(spark, loaded, tmp_path):
    batch_body = make_batch_body(
        "cy",
        {"username": "ann", "status": None},
        {"username": "hal", "status": "x" * 51},
        "Ann",
        "hal",
        {"username": "hal", "status": "paused"},
        {"username": "bo", "status": "x" * 51},
    )
    invalid_body = make_batch_body("ivy", {"username": 5})
    batches = make_df(
        spark, ACCOUNT_BATCHES, [(1, NOW, batch_body), (2, NOW, invalid_body)] * 2
    )
    registry.publish_replies(registry.apply_batches(loaded, batches), str(tmp_path))

    changed_rows = set(sorted_rows(loaded.read(ACCOUNTS))) - set(REGISTRY)
    assert changed_rows == {
        (1, "ann", None, at("01-01")),
        (3, "cy", "active", at("01-02")),
        (8, "Ann", "active", NOW),
        (9, "hal", "paused", NOW),
    }
    [reply] = read_published_records(spark, tmp_path)
    assert (reply["message"], reply["added"]) == (
        "Added 2 new accounts, skipped 5",
        ["Ann", "hal"],
    )
    assert [entry["username"] for entry in reply["skipped"]] == [
        "cy",
        "ann",
        "hal",
        "hal",
        "bo",
    ]
    assert reply["skipped"][0]["reason"] == "Account already exists, status updated"
    assert sorted_rows(
        loaded.read(registry.QUARANTINED_ENTRIES), "reason", "username", "body"
    ) == [
        ("refused", None, invalid_body),
        ("status_too_long", "bo", None),
        ("status_too_long", "hal", None),
    ]


def test_deletes_cascade_to_snapshots(spark, loaded):
    outcomes = registry.apply_deletes(
        loaded, make_delete_requests(spark, "ann", "di", "zed")
    )
    assert [row[2:] for row in sorted_rows(outcomes)] == [
        ("deleted", 1, 2),
        ("deleted", 4, 0),
        ("not_found", None, 0),
    ]
    assert sorted_rows(loaded.read(ACCOUNTS)) == [
        row for row in REGISTRY if row[0] not in (1, 4)
    ]
    assert sorted_rows(loaded.read(PROFILES)) == HISTORY[2:]


def test_deleted_id_is_not_reused(spark, loaded):
    registry.apply_deletes(loaded, make_delete_requests(spark, "gus"))
    registry.apply_batches(
        loaded, make_df(spark, ACCOUNT_BATCHES, [(1, NOW, make_batch_body("gus"))])
    )
    assert sorted_rows(loaded.read(ACCOUNTS))[-1] == (8, "gus", "active", NOW)


def test_replay_creates_new_account_for_reregistered_username(spark, loaded):
    batches = [
        (1, at("04-16"), make_batch_body("ann")),
        (2, NOW, make_batch_body("bo")),
        (3, NOW, "{"),
    ]
    requests = make_delete_requests(spark, "ann", "bo")
    registry.replay_changes(loaded, make_df(spark, ACCOUNT_BATCHES, batches), requests)
    assert sorted_rows(loaded.read(ACCOUNTS)) == [
        *REGISTRY[2:],
        (8, "ann", "active", at("04-16")),
    ]
    assert sorted_rows(loaded.read(PROFILES)) == HISTORY[4:]
    assert sorted_rows(loaded.read(registry.QUARANTINED_ENTRIES), "body") == [("{",)]


def test_merge_duplicates_reassigns_snapshots_to_lowest_id(loaded):
    append_rows(loaded, ACCOUNTS, [(8, "ann", "paused", NOW)])
    append_rows(
        loaded, PROFILES, [snapshot(10, 8, 1, "02-05"), snapshot(11, 99, 1, "02-05")]
    )
    registry.merge_duplicates(loaded)
    assert sorted_rows(loaded.read(ACCOUNTS)) == REGISTRY
    merged_rows = [snapshot(10, 1, 1, "02-05"), snapshot(11, 99, 1, "02-05")]
    assert sorted_rows(loaded.read(PROFILES)) == HISTORY + merged_rows


def test_missing_accounts_are_paused(spark, loaded):
    missing = (200, make_response_body(None))
    found = (200, make_body_with_count(1))
    results = {
        "ann": [found, missing, (500, None), missing, missing],
        "bo": [missing, missing, found, missing, missing],
    }
    fetches = [(name, *result, NOW) for name in results for result in results[name]]
    responses = make_df(
        spark, RESPONSES, [(id, *fetch) for id, fetch in enumerate(fetches)]
    )
    registry.pause_missing_accounts(loaded, responses)
    assert sorted_rows(loaded.read(ACCOUNTS)) == [
        (1, "ann", "paused", at("01-01")),
        *REGISTRY[1:],
    ]


def test_ingest_stores_successes_and_quarantines_failures(spark, loaded):
    body = make_body_with_count(100)
    responses = [
        (2, "ann", 200, make_body_with_count(7), NOW),
        *[(20, "ann", 200, body, at("04-01")), (21, "ann", 200, body, None)] * 2,
        (22, "bo", 500, "oops", NOW),
        *[
            (23, "cy", 200, body, NOW),
            (24, "zed", 200, body, NOW),
            (25, "cy", 500, None, NOW),
        ],
    ]
    ingesting.ingest(loaded, make_df(spark, RESPONSES, responses), NOW)
    inserted_rows = [snapshot(20, 1, 100, "04-01"), snapshot(21, 1, 100, "04-15")]
    assert sorted_rows(loaded.read(PROFILES)) == HISTORY + inserted_rows
    assert sorted_rows(loaded.read(ingesting.QUARANTINED_RESPONSES)) == [
        (22, "bo", 500, "oops", NOW, 2, "http_error")
    ]


def test_reprocessing_corrects_and_backfills(spark, loaded):
    responses = make_df(
        spark,
        RESPONSES,
        [(n, "ann", 200, make_body_with_count(7), NOW) for n in (1, 20)],
    )
    assert sorted_rows(ingesting.reprocess(loaded, responses, NOW), "id", "action") == [
        (1, "corrected"),
        (20, "inserted"),
    ]
    expected = [snapshot(1, 1, 7, "04-15"), *HISTORY[1:], snapshot(20, 1, 7, "04-15")]
    assert sorted_rows(loaded.read(PROFILES)) == expected
    assert (
        sorted_rows(ingesting.reprocess(loaded, responses, NOW), "action")
        == [("unchanged",)] * 2
    )


def test_response_lines_are_loaded_or_quarantined(spark, store):
    valid_line = '{"response_id":1,"username":"ann"}'
    lines = [
        (1, "a.jsonl", valid_line),
        (2, "a.jsonl", valid_line[:-1]),
        (3, "b.jsonl", valid_line),
    ]
    ingesting.load_response_lines(store, make_df(spark, RESPONSE_LINES, lines))
    assert sorted_rows(store.read(RESPONSES)) == [(1, "ann", None, None, None)]
    assert sorted_rows(store.read(ingesting.QUARANTINED_RESPONSE_LINES)) == [lines[1]]


def test_dump_lines_are_imported_or_quarantined(spark, loaded):
    lines = [
        (n, f"30\t{account_id}\t5\t\t\\N\ta\\tb\t\\N")
        for n, account_id in enumerate([99, 1, 2])
    ]
    ingesting.import_dump(loaded, make_df(spark, PROFILE_DUMP, lines))
    assert sorted_rows(loaded.read(PROFILES)) == [
        *HISTORY,
        (30, 1, 5, "", None, "a\tb", None),
    ]
    assert sorted_rows(loaded.read(ingesting.QUARANTINED_DUMP_LINES)) == [
        (*lines[0], "unknown_account"),
        (*lines[2], "duplicate"),
    ]


def test_import_accounts_preserves_ids(spark, loaded):
    lines = {
        "40\tann\t\\N\t2024-01-02 03:04:05.6": "imported",
        "41\t\\N\tactive\t\\N": "bad_value",
        f"42\thal\t{'x' * 51}\t\\N": "bad_value",
        "40\tivy\tactive\t\\N": "duplicate",
        "1\tjo\tactive\t\\N": "duplicate",
        "\\.": "bad_line",
    }
    outcomes = ingesting.import_accounts(
        loaded, make_df(spark, PROFILE_DUMP, enumerate(lines))
    )
    assert sorted_rows(outcomes, "line_id", "outcome") == list(
        enumerate(lines.values())
    )
    assert sorted_rows(loaded.read(ACCOUNTS)) == [
        *REGISTRY,
        (40, "ann", None, at("01-02 03:04:05.6")),
    ]


def test_erase_deletes_from_responses_quarantine_and_calls(spark, loaded):
    events = [(1, "ann", NOW), (2, "ann", at("04-16")), (3, "bo", NOW)]
    append_rows(
        loaded, FETCH_CALLS, [(id, None, name, time) for id, name, time in events]
    )
    events.append((4, "ann", None))
    append_rows(
        loaded, RESPONSES, [(id, name, 500, "x", time) for id, name, time in events]
    )
    ingesting.ingest(loaded, loaded.read(RESPONSES), NOW)
    ingesting.erase(loaded, make_delete_requests(spark, "ann"))
    for table in (RESPONSES, ingesting.QUARANTINED_RESPONSES, FETCH_CALLS):
        assert [row[0] for row in sorted_rows(loaded.read(table))] == [2, 3]


def test_latest_table_reflects_appends_deletes_and_corrections(spark, loaded):
    history.refresh_latest(loaded)
    late_row = snapshot(20, 1, 1, "01-01")
    append_rows(
        loaded,
        PROFILES,
        [late_row, snapshot(21, 2, 2, "03-01"), snapshot(22, 4, 3, "03-01")],
    )
    assert sorted_rows(history.refresh_latest(loaded), "id", "action") == [
        (21, "replaced"),
        (22, "inserted"),
    ]
    assert history.refresh_latest(loaded).isEmpty()
    registry.apply_deletes(loaded, make_delete_requests(spark, "bo"))
    assert loaded.read(history.LATEST_SNAPSHOTS).filter("account_id = 2").isEmpty()
    assert history.refresh_latest(loaded).isEmpty()

    backdated = make_df(
        spark, RESPONSES, [(2, "ann", 200, make_body_with_count(7), at("01-01"))]
    )
    ingesting.reprocess(loaded, backdated, NOW)
    history.refresh_latest(loaded)
    expected = sorted_rows(get_latest_snapshots(loaded.read(PROFILES)))
    assert sorted_rows(loaded.read(history.LATEST_SNAPSHOTS)) == expected


def test_compaction_rewrites_only_selected_partition(loaded):
    late_row = snapshot(10, 1, 1, "02-02")
    append_rows(loaded, PROFILES, [late_row])
    files_before = set(loaded.read(PROFILES).inputFiles())
    history.compact(loaded, PROFILES, ["2024-02-02"])
    files_after = set(loaded.read(PROFILES).inputFiles())
    assert (len(files_before - files_after), len(files_after - files_before)) == (2, 1)
    assert sorted_rows(loaded.read(PROFILES)) == [*HISTORY, late_row]


def test_proposed_batches_register_discovered_usernames(spark, loaded, tmp_path):
    append_rows(
        loaded, PROFILES, [(10, 1, 5, "", "", "@Bo @new.one @left @other", NOW)]
    )
    output_dir = str(tmp_path / "batches")
    requests_dir = str(tmp_path / "requests")
    make_delete_requests(spark, "Left").write.parquet(requests_dir)
    commands.propose(
        spark, store=loaded.root.uri, requests=requests_dir, output=output_dir, now=NOW
    )
    registry.apply_batches(loaded, ACCOUNT_BATCHES.read(spark, output_dir))
    assert [row[1] for row in sorted_rows(loaded.read(ACCOUNTS))[7:]] == [
        "new.one",
        "other",
    ]
