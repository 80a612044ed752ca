"""Compare queries that have no SQL spec against naive reference implementations."""

import json
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from followtrail.ingest.queries import import_profile_dump, read_responses
from followtrail.ingest.steps import first_result_user
from followtrail.network.queries import linked_account_groups
from followtrail.plans.queries import replay_history
from followtrail.registry import lookalikes
from followtrail.registry.queries import lookalike_usernames, replay_registry
from followtrail.sources import tables
from followtrail.streaming.queries import stream_account_upserts
from followtrail.trends.queries import smoothed_followers, trend_turning_points
from tests import naive
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    read_rows,
    sorted_rows,
    run_spec,
)


def ids(data_dir, table):
    return {row[0] for row in read_rows(data_dir, table)}


def test_read_responses(spark, data_dir):
    lines = read_rows(data_dir, tables.RESPONSE_LINES)
    expected = list(naive.load_lines(lines, ids(data_dir, tables.RESPONSES)))
    assert {row[2] for row in expected} == {"malformed", "known", "repeated", "loaded"}
    assert_same_rows(read_responses(spark, str(data_dir)), expected)


def test_import_profile_dump(spark, data_dir):
    lines = read_rows(data_dir, tables.PROFILE_DUMP)
    existing_ids = ids(data_dir, tables.ACCOUNTS), ids(data_dir, tables.PROFILES)
    expected = list(naive.import_lines(lines, *existing_ids))
    assert len({row[1] for row in expected}) == 5
    assert_same_rows(import_profile_dump(spark, str(data_dir)), expected)


def test_replay_registry(spark, data_dir):
    accounts = read_rows(data_dir, tables.ACCOUNTS)
    original_ids = ids(data_dir, tables.ACCOUNTS)
    requests = read_rows(data_dir, tables.DELETE_REQUESTS)
    snapshot_counts = Counter(
        row[1] for row in read_rows(data_dir, tables.PROFILES) if row[1] in original_ids
    )
    final_accounts, _ = naive.replay(
        accounts, run_spec("valid_entries", data_dir), requests
    )
    assert_same_rows(
        replay_registry(spark, str(data_dir)),
        [(*a, snapshot_counts[a[0]]) for a in final_accounts],
    )


def test_replay_history(spark, data_dir):
    accounts, profiles = (
        read_rows(data_dir, table) for table in (tables.ACCOUNTS, tables.PROFILES)
    )
    fetches = {
        id: (name, time or at("04-15"), fields)
        for id, name, time, outcome, *fields in run_spec("extract_profiles", data_dir)
        if outcome == "ok"
    }
    new_fetches = [
        (id, *fetches[id][:2]) for id in fetches.keys() - ids(data_dir, tables.PROFILES)
    ]
    requests = read_rows(data_dir, tables.DELETE_REQUESTS)
    final_accounts, account_by_fetch = naive.replay(
        accounts, run_spec("valid_entries", data_dir), requests, new_fetches
    )
    final_ids = {account[0] for account in final_accounts}
    deleted_ids = ids(data_dir, tables.ACCOUNTS) - final_ids
    inserted_rows = [
        (id, account_by_fetch[id], *fetches[id][2], time)
        for id, _, time in new_fetches
        if account_by_fetch[id] in final_ids
    ]
    retained_rows = [row for row in profiles if row[1] not in deleted_ids]
    assert inserted_rows and deleted_ids
    assert_same_rows(
        replay_history(spark, str(data_dir)), retained_rows + inserted_rows
    )


def test_first_result_user(spark, data_dir):
    expected = {
        row[0]: json.loads(row[-1])
        for row in run_spec("response_users", data_dir)
        if row[-1]
    }
    result = first_result_user(spark, str(data_dir)).collect()
    assert (
        len(result) == len(expected)
        and {id: json.loads(text) for id, text in result} == expected
    )


def test_stream_account_upserts(spark, data_dir):
    original_ids = ids(data_dir, tables.ACCOUNTS)
    expected = [
        (name, id if id in original_ids else -1, id, status, created)
        for id, name, status, created in run_spec("upsert_accounts", data_dir)
    ]
    assert_same_rows(stream_account_upserts(spark, str(data_dir)), expected)


def test_lookalike_usernames(spark, data_dir):
    names = [row[1] for row in read_rows(data_dir, tables.ACCOUNTS)]
    assert_same_rows(
        lookalike_usernames(spark, str(data_dir)), naive.find_similar_names(names)
    )


def test_lookalike_usernames_spreads_skewed_keys_across_partitions(spark):
    case_variants = [
        "".join(letters) for letters in product(*zip("abcdefghijk", "ABCDEFGHIJK"))
    ]
    typos = [f"name{chr(0x4E00 + n)}" for n in range(500)]
    accounts = [
        (id, name, None, None)
        for id, name in enumerate([*case_variants, *typos, "abcdefghij"])
    ]
    pairs = lookalikes.lookalike_usernames(make_df(spark, tables.ACCOUNTS, accounts))
    partition_stats = (
        pairs.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.sum("distance"))
        .collect()
    )
    _, row_counts, distance_sums = zip(*partition_stats)
    assert (
        sum(distance_sums) == 2048 + 500 * 499 // 2
        and sum(row_counts) - sum(distance_sums) == 2048 * 2047 // 2
    )
    assert max(row_counts) < 0.4 * sum(row_counts)


@pytest.mark.parametrize("half_life_days", [7.0, 1 / 64])
def test_smoothed_followers(spark, data_dir, half_life_days):
    result = sorted_rows(
        smoothed_followers(spark, str(data_dir), half_life_days=half_life_days)
    )
    expected = sorted_rows(
        naive.exponential_moving_average(run_spec("readings", data_dir), half_life_days)
    )
    assert [row[:2] for row in result] == [row[:2] for row in expected]
    assert [row[2] for row in result] == pytest.approx(
        [row[2] for row in expected], abs=1e-4
    )


def test_trend_turning_points(spark, data_dir):
    expected = naive.turning_points(run_spec("daily_closes", data_dir))
    assert_same_rows(trend_turning_points(spark, str(data_dir)), expected)


def test_linked_account_groups(spark, data_dir):
    profiles = read_rows(data_dir, tables.PROFILES)
    expected = naive.connected_components(ids(data_dir, tables.ACCOUNTS), profiles)
    assert_same_rows(linked_account_groups(spark, str(data_dir)), expected)
