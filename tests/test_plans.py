"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from followtrail.plans.catalog import QUERIES, STEPS


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(name):
        (QUERIES | STEPS)[name](spark, str(sample_dir)).explain("formatted")
        return capsys.readouterr().out

    return explain


def find_shuffle_inputs(plan):
    return re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan)


@pytest.mark.parametrize(
    "name",
    [
        "extract_profiles",
        "drop_failed",
        "ingest_summary",
        "follow_key_audit",
        "stamp_time",
    ],
)
def test_each_body_is_parsed_once_in_the_jvm(plan_of, name):
    plan = plan_of(name)
    assert plan.count("parseJson") == 1
    assert "Python" not in plan


def test_extraction_does_not_shuffle_response_bodies(plan_of):
    [shuffle_input] = find_shuffle_inputs(plan_of("extract_profiles"))
    assert "body" not in shuffle_input


@pytest.mark.parametrize(
    "name", ["follower_trend", "follower_deltas", "weekly_follower_summary"]
)
def test_trends_prune_text_columns_and_push_down_filters(plan_of, name):
    plan = plan_of(name)
    assert "biography" not in plan
    assert "GreaterThanOrEqual(follower_count,0)" in plan


@pytest.mark.parametrize(
    ("name", "expected"),
    [("latest_per_account", 1), ("growth_streaks", 2), ("follower_anomalies", 2)],
)
def test_snapshots_are_partially_aggregated_before_shuffle(plan_of, name, expected):
    plan = plan_of(name)
    assert "partial_max_by" in plan
    assert len(find_shuffle_inputs(plan)) == expected


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert "row_number(), 10, Partial" in plan_of("top_movers")


def test_lookup_filter_is_pushed_down_to_history_scan(plan_of):
    assert "LessThanOrEqual(account_id,1)" in plan_of("lookup_account_history")
