"""Check sketches and samples against exact results, within their stated error bounds."""

from collections import Counter, defaultdict
from datetime import date

import pytest

from followtrail.monitoring.failures import sample_failures
from followtrail.monitoring.queries import (
    approx_heavy_usernames,
    sample_failed_responses,
)
from followtrail.sources.tables import FETCH_CALLS, PROFILES, RESPONSES
from followtrail.trends.audience import (
    QUANTILES,
    estimate_accounts_checked,
    estimate_accounts_checked_between,
)
from followtrail.trends.jobs import refresh_sketches
from followtrail.trends.queries import (
    approx_accounts_checked,
    approx_follower_quantiles,
)
from tests.support import (
    append_rows,
    make_df,
    read_rows,
    sorted_rows,
    snapshot,
    run_spec,
)


@pytest.fixture(params=["large", "odd"])
def data_dir(request, data_root, odd_dir):
    """Return a dataset directory. The large dataset is big enough to make sketches approximate."""
    return data_root / "sf0.1" if request.param == "large" else odd_dir


def test_approx_accounts_checked_within_error_bounds(spark, data_dir):
    checks = defaultdict(list)
    for _, account_id, *_, checked_at in read_rows(data_dir, PROFILES):
        if account_id is not None and checked_at:
            checks[checked_at.date()].append(account_id)

    def expected_distinct(day, window_days):
        exact = len(
            {a for d in checks if 0 <= (day - d).days < window_days for a in checks[d]}
        )
        return pytest.approx(exact, rel=0.03)

    assert sorted_rows(approx_accounts_checked(spark, str(data_dir))) == [
        (day, len(checks[day]), *(expected_distinct(day, n) for n in (1, 7, 30)))
        for day in sorted(checks)
    ]


def test_refresh_sketches_counts_each_snapshot_once(store):
    append_rows(
        store, PROFILES, [snapshot(1, 1, 0, "03-01"), snapshot(2, 2, 0, "03-01")]
    )
    refresh_sketches(store)
    append_rows(
        store, PROFILES, [snapshot(3, 1, 0, "03-01"), snapshot(4, 3, 0, "03-09")]
    )
    refresh_sketches(store)
    sketches = refresh_sketches(store)
    start, end = date(2024, 3, 1), date(2024, 3, 9)
    assert sorted_rows(estimate_accounts_checked(sketches)) == [
        (start, 3, 2, 2, 2),
        (end, 1, 1, 1, 3),
    ]
    assert estimate_accounts_checked_between(sketches, start, end) == 3


def test_approx_follower_quantiles_within_error_bounds(spark, data_dir):
    closing_counts = defaultdict(list)
    for _, day, count, *_ in run_spec("daily_closes", data_dir):
        closing_counts[day].append(count)
    result = sorted_rows(approx_follower_quantiles(spark, str(data_dir)))
    assert [row[:2] for row in result] == [
        (day, len(closing_counts[day])) for day in sorted(closing_counts)
    ]
    for day, size, *estimates in result:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip(QUANTILES.values(), estimates):
            min_rank = sorted(closing_counts[day]).index(estimate) + 1
            max_rank = min_rank + closing_counts[day].count(estimate) - 1
            tolerance = 0.001 * size + 1
            assert min_rank - tolerance <= quantile * size <= max_rank + tolerance


def test_approx_heavy_usernames_within_error_bounds(spark, data_dir):
    calls = [
        (time.date(), name)
        for _, _, name, time in set(read_rows(data_dir, FETCH_CALLS))
    ]
    call_counts = Counter(calls)
    daily_totals = Counter(day for day, _ in calls)
    result = sorted_rows(approx_heavy_usernames(spark, str(data_dir)))
    heavy_hitters = {
        key
        for key, count in call_counts.items()
        if count >= 0.01 * daily_totals[key[0]]
    }
    assert heavy_hitters and heavy_hitters <= {row[:2] for row in result}
    for day, name, estimate, total in result:
        assert total == daily_totals[day]
        assert abs(estimate - call_counts[day, name]) <= 0.001 * total
        assert call_counts[day, name] >= 0.005 * total


def test_failure_sample_is_stratified_by_outcome(spark, data_dir):
    outcomes = {
        row[0]: row[3]
        for row in run_spec("extract_profiles", data_dir)
        if row[3] != "ok"
    }
    outcome_counts = Counter(outcomes.values())
    responses = {r[0]: r for r in read_rows(data_dir, RESPONSES)}
    sample = sorted_rows(sample_failed_responses(spark, str(data_dir)))
    assert Counter(row[1] for row in set(sample)) == {
        outcome: min(n, 20) for outcome, n in outcome_counts.items()
    }
    for id, *fields in sample:
        _, name, status, body, _ = responses[id]
        assert fields == [
            outcomes[id],
            name,
            status,
            body and body[:500],
            outcome_counts[outcomes[id]],
        ]


def test_sample_depends_on_seed_but_not_row_order_or_duplicates(spark):
    failures = [(id, "ann", 500, None, None) for id in range(200)]

    def sample_rows(rows, seed):
        return sorted_rows(sample_failures(make_df(spark, RESPONSES, rows), 10, seed))

    assert (
        sample_rows(failures, 1)
        == sample_rows(failures[::-1] + failures[:50] * 3, 1)
        != sample_rows(failures, 2)
    )
