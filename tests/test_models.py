"""Tests that models beat their baselines on held-out data without data leakage."""

import json
from collections import Counter
from datetime import date, datetime, timedelta
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from followtrail.functions.time import timestamp_literal
from followtrail.models import jobs, queries
from followtrail.models.forecast import forecast_followers
from followtrail.models.niches import NO_NICHE, assign_niches
from followtrail.models.polling import MAX_POLL_INTERVAL_DAYS, build_poll_schedule
from followtrail.sources.datasets import load
from followtrail.sources.tables import ACCOUNT_REVIEWS, ACCOUNTS, PROFILES, RESPONSES
from tests import naive
from tests.support import (
    assert_same_rows,
    at,
    make_response_body,
    make_body_with_count,
    make_df,
    read_published_lines,
    read_rows,
    sorted_rows,
    snapshot,
    run_spec,
)

FIRST_DAY = date(2024, 3, 25)


def read_report(spark, report_dir):
    return [json.loads(line) for line in read_published_lines(spark, report_dir)]


def load_detector_inputs(spark, data_dir):
    return [
        load(spark, str(data_dir), table)
        for table in (ACCOUNTS, PROFILES, ACCOUNT_REVIEWS)
    ]


def make_march_snapshots(account_id, counts):
    return [
        snapshot(account_id * 100 + d, account_id, n, f"03-{d:02d}")
        for d, n in enumerate(counts, 1)
    ]


def test_forecast_covers_accounts_with_enough_recent_history(spark, data_dir):
    expected = []
    for account_id, series in naive.build_curves(
        run_spec("daily_closes", data_dir)
    ).items():
        history = [point for point in series if point[0] < FIRST_DAY]
        if len(history) >= 14 and history[-1][0] >= date(2024, 3, 18):
            days = [FIRST_DAY + timedelta(days=n) for n in range(7)]
            expected += [
                (account_id, day, history[-1][1], dict(series).get(day)) for day in days
            ]
    result = sorted_rows(queries.forecast_followers(spark, str(data_dir)))
    assert expected and [row[:4] for row in result] == expected
    assert all(0 <= row[4] < float("inf") for row in result)


def test_forecast_beats_last_known_count_baseline(spark, sample_dir, tmp_path):
    result = jobs.run_forecast(
        load(spark, str(sample_dir), PROFILES), FIRST_DAY, str(tmp_path)
    )
    scored = [row for row in result.collect() if row.actual]
    model_error, baseline_error = (
        median(abs(row[column] - row.actual) / row.actual for row in scored)
        for column in ("predicted", "last_known")
    )
    assert model_error < 0.6 * baseline_error
    metrics = {
        "days_compared": len(scored),
        "forecast_error": model_error,
        "last_known_error": baseline_error,
    }
    assert read_report(spark, tmp_path) == [pytest.approx(metrics, rel=0.02)]


def test_forecast_ignores_future_data_and_trailing_outlier(spark):
    trend = [1000 + 10 * day for day in range(1, 25)]
    profiles = make_df(
        spark,
        PROFILES,
        make_march_snapshots(1, trend + [5] * 7)
        + make_march_snapshots(2, trend[:-1] + [0]),
    )
    predicted = [row[4] for row in sorted_rows(forecast_followers(profiles, FIRST_DAY))]
    assert predicted[:7] == [1000 + 10 * day for day in range(25, 32)]
    assert predicted[7:] == pytest.approx(predicted[:7], rel=0.05)


def test_failure_probabilities_beat_base_rate(spark, sample_dir, tmp_path):
    cutoff = at("04-11")
    responses = load(spark, str(sample_dir), RESPONSES)
    result = sorted_rows(jobs.predict_failures(responses, cutoff, str(tmp_path)))
    probabilities = {row[0]: row[1] for row in result}
    extracted = run_spec("extract_profiles", sample_dir)
    fetches = [
        (name, time, outcome != "ok")
        for _, name, time, outcome, *_ in extracted
        if time
    ]
    assert set(probabilities) == {name for name, time, _ in fetches if time < cutoff}
    holdout = [
        (name, failed)
        for name, time, failed in fetches
        if time >= cutoff and name in probabilities
    ]
    counts = Counter(holdout)
    assert [r[2:] for r in result] == [
        (counts[n, 0] + counts[n, 1], counts[n, 1]) for n in probabilities
    ]

    base_rate = mean(failed for _, time, failed in fetches if time < cutoff)
    model_brier = mean((probabilities[name] - failed) ** 2 for name, failed in holdout)
    baseline_brier = mean((base_rate - failed) ** 2 for _, failed in holdout)
    assert model_brier < 0.85 * baseline_brier
    assert list(read_report(spark, tmp_path)[0].values()) == pytest.approx(
        [len(holdout), model_brier, baseline_brier]
    )

    train_responses = responses.filter(F.col("fetched_at") < timestamp_literal(cutoff))
    train_only_result = jobs.predict_failures(train_responses, cutoff, str(tmp_path))
    assert_same_rows(
        train_only_result.select("username", "failure_chance"), probabilities.items()
    )


def test_labels_come_from_latest_non_null_verdict(spark, odd_dir):
    reviews = sorted(
        read_rows(odd_dir, ACCOUNT_REVIEWS), key=lambda row: (row[3], row[0])
    )
    labels = {
        account_id: (verdict, "train" if time < at("04-10") else "test")
        for _, account_id, verdict, time in reviews
        if verdict is not None
    }
    result = sorted_rows(queries.detect_bought_followers(spark, str(odd_dir)))
    assert [row[:3] for row in result] == [
        (id, *labels.get(id, (None, "unlabelled")))
        for id, *_ in read_rows(odd_dir, ACCOUNTS)
    ]
    assert all(0 <= row[3] <= 1 for row in result)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_detector_ranks_held_out_accounts_and_can_be_reloaded(
    spark, data_root, tmp_path, scale
):
    tables = load_detector_inputs(spark, data_root / scale)
    model_path = str(tmp_path / "model")
    scored = jobs.train_detector(*tables, at("04-10"), model_path, str(tmp_path))
    holdout = sorted_rows(scored.filter("subset = 'test'"), "label", "score")
    positives, negatives = (
        [score for label, score in holdout if label is target]
        for target in (True, False)
    )
    auc = mean((pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives)
    assert auc > 0.85
    assert read_report(spark, tmp_path)[0]["auc"] == pytest.approx(auc)
    assert_same_rows(
        jobs.score_accounts(*tables[:2], model_path),
        scored.select("account_id", "score"),
    )


def test_test_labels_do_not_leak_into_detector(spark, sample_dir, tmp_path):
    *tables, reviews = load_detector_inputs(spark, sample_dir)
    is_held_out = F.col("reviewed_at") >= timestamp_literal(at("04-10"))
    flipped = reviews.withColumn(
        "bought_followers", F.col("bought_followers") != is_held_out
    )
    original_scores, flipped_scores = (
        jobs.train_detector(
            *tables, reviews_df, at("04-10"), str(tmp_path / name), str(tmp_path)
        )
        for name, reviews_df in [("plain", reviews), ("flipped", flipped)]
    )
    assert_same_rows(original_scores.drop("label"), flipped_scores.drop("label"))


def test_segments_are_compact_clusters_of_weekly_growth(spark, data_dir, tmp_path):
    sundays = [date(2024, 3, 3) + timedelta(weeks=n) for n in range(5)]
    counts_by_account = naive.daily_count_vectors(
        run_spec("daily_closes", data_dir), sundays
    )
    counts = np.array(list(counts_by_account.values()))
    growth = np.clip(np.diff(counts) / np.maximum(counts[:, :-1], 1), -0.2, 0.2)
    profiles = load(spark, str(data_dir), PROFILES)
    result = np.array(
        sorted_rows(jobs.segment_accounts(profiles, sundays[0], str(tmp_path)))
    )
    assert result[:, 0].tolist() == list(counts_by_account) and np.allclose(
        result[:, 1:5], growth
    )

    segment_ids, labels, sizes = np.unique(
        result[:, 5], return_inverse=True, return_counts=True
    )
    centroids = np.array(
        [growth[labels == n].mean(axis=0) for n in range(len(segment_ids))]
    )
    distances = ((growth[:, None] - centroids) ** 2).sum(axis=2)
    assert set(segment_ids) <= set(range(1, 9))
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert ((growth - centroids[labels]) ** 2).sum() <= (
        (growth - growth.mean(axis=0)) ** 2
    ).sum() / 2
    published = {
        row["segment"]: row["accounts"] for row in read_report(spark, tmp_path)
    }
    assert published == dict(zip(segment_ids, sizes))


def test_niches_group_by_topic_and_ignore_filler_words(spark, either_layout):
    biographies = [
        *[
            "mostly bread, sometimes #cake",
            "notes on Cake and #pie",
            "#bread and pie",
            "just pie",
        ],
        *[
            "mostly #judo, sometimes boxing",
            "notes on #boxing and #rowing",
            "rowing and judo",
        ],
        *[None, "mostly nothing @judo https://pie.example"],
    ]
    accounts = make_df(
        spark, ACCOUNTS, [(id, f"u{id}", "active", None) for id in range(9)]
    )
    profiles = [
        (id, id, id, "", "", text, at("03-01")) for id, text in enumerate(biographies)
    ]
    result = assign_niches(accounts, make_df(spark, PROFILES, profiles))
    assert [
        row[1:]
        for row in sorted_rows(result, "account_id", "niche", "place", "niche_size")
    ] == [
        *[("pie, bread, cake", rank, 4) for rank in (4, 3, 2, 1)],
        *[("boxing, judo, rowing", rank, 3) for rank in (3, 2, 1)],
        *[(NO_NICHE, rank, 2) for rank in (2, 1)],
    ]


@pytest.mark.parametrize(
    ("query", "spec"),
    [
        (queries.biography_niches, "join_latest"),
        (queries.adaptive_poll_schedule, "active_accounts"),
    ],
)
def test_output_covers_every_eligible_account(spark, data_dir, query, spec):
    expected = sorted(row[:1] for row in run_spec(spec, data_dir))
    assert sorted_rows(query(spark, str(data_dir)), "account_id") == expected


def test_poll_budget_prioritizes_changing_and_reachable_accounts(spark):
    names = ["lively", "still", "gone", "new"]
    now = datetime(2024, 4, 1)
    accounts = [(id, name, "active", None) for id, name in enumerate(names)]
    growing_counts = [1000 + 60 * day for day in range(30)]
    profiles = (
        make_march_snapshots(0, growing_counts)
        + make_march_snapshots(1, [1000] * 30)
        + make_march_snapshots(2, growing_counts)
    )
    bodies = dict.fromkeys(names, make_body_with_count(1)) | {
        "gone": make_response_body(None)
    }
    responses = [
        (id, n, 200, bodies[n], at("03-30")) for id, n in enumerate(names * 20)
    ]
    tables = zip((ACCOUNTS, PROFILES, RESPONSES), (accounts, profiles, responses))
    schedule = build_poll_schedule(
        *(make_df(spark, *table) for table in tables), now, 3
    ).collect()
    calls = {row.username: row.calls_per_day for row in schedule}
    assert sum(calls.values()) == pytest.approx(3)
    assert (
        calls["lively"]
        > calls["new"]
        > calls["still"]
        > calls["gone"]
        >= 1 / MAX_POLL_INTERVAL_DAYS
    )
    assert all(
        now <= r.next_fetch_at < now + timedelta(hours=r.interval_hours)
        for r in schedule
    )


def test_schedule_ignores_future_data_and_uses_base_rate_for_unfetched_accounts(spark):
    accounts = make_df(
        spark, ACCOUNTS, [(1, "ann", "active", None), (2, "bo", "active", None)]
    )
    response_rows = [
        (1, "ann", 200, make_body_with_count(1), at("03-01")),
        (2, "ann", 500, None, at("03-01")),
    ]
    history = make_march_snapshots(1, [1000] * 9) + make_march_snapshots(
        2, range(1000, 1009)
    )
    responses = make_df(spark, RESPONSES, response_rows)
    schedules = [
        build_poll_schedule(
            accounts, make_df(spark, PROFILES, profiles), responses, at("03-10")
        )
        for profiles in (history, [*history, snapshot(10**6, 1, 9000, "03-20")])
    ]
    assert_same_rows(*schedules)
    assert sorted_rows(schedules[0], "success_chance") == [(pytest.approx(0.5),)] * 2


@pytest.mark.parametrize("size", [400, 20_000])
def test_four_disjoint_vocabularies_yield_four_niches_at_any_size(spark, size):
    tags = np.random.default_rng(0).integers(300, size=(size, 12))
    texts = [
        " ".join(f"#v{id % 4}t{tag}" for tag in account_tags)
        for id, account_tags in enumerate(tags)
    ]
    accounts = make_df(
        spark, ACCOUNTS, [(id, f"u{id}", "active", None) for id in range(size)]
    )
    profiles = make_df(
        spark, PROFILES, [(id, id, 1, "", "", t, None) for id, t in enumerate(texts)]
    )
    niches = (
        assign_niches(accounts, profiles)
        .select(F.col("account_id") % 4, "niche")
        .distinct()
    )
    assert sorted(row[0] for row in niches.collect()) == [0, 1, 2, 3]
