"""Boundary-case tests for each report, using synthetic rows and hand-calculated expected results."""

from datetime import date

import pytest

from followtrail.plans.catalog import QUERIES, STEPS
from followtrail.sources.tables import INPUT_TABLES
from tests.support import (
    assert_same_rows,
    at,
    make_batch_body,
    make_response_body,
    make_body_with_count,
    snapshot,
    write_rows,
)

ANN, BO, CY = (
    (id, name, "active", None) for id, name in enumerate(["ann", "bo", "cy"], 1)
)
PAUSE_ANN = make_batch_body({"username": "ann", "status": "paused"})


def day(text):
    return at(text).date()


def make_responses(*rows):
    """Build response rows from (username, HTTP status, timestamp) tuples."""
    return [
        (id, n, s, make_body_with_count(1), t and at(t))
        for id, (n, s, t) in enumerate(rows, 1)
    ]


def make_calls(*rows):
    """Build fetch call rows from (run ID, username, timestamp) tuples."""
    return [
        (id, run_id, name, at(time)) for id, (run_id, name, time) in enumerate(rows, 1)
    ]


def make_count_snapshots(*rows):
    """Build snapshot rows from (account ID, follower count, timestamp) tuples."""
    return [snapshot(id, *row) for id, row in enumerate(rows, 1)]


def make_text_snapshots(*rows):
    """Build snapshot rows for account 1 from (count, picture, name, biography, timestamp) tuples."""
    return [(id, 1, *row[:-1], at(row[-1])) for id, row in enumerate(rows, 1)]


CASES = {
    "status_history": (
        {
            "accounts": [ANN],
            "account_batches": [
                (1, at("04-01"), make_batch_body("ann")),
                (2, at("04-02"), PAUSE_ANN),
                (3, at("04-02"), make_batch_body("ann")),
            ],
        },
        [
            (1, 1, "ann", "active", None, at("04-02")),
            (1, 2, "ann", "paused", at("04-02"), at("04-02")),
            (1, 3, "ann", "active", at("04-02"), None),
        ],
    ),
    "failure_streaks": (
        {
            "responses": make_responses(
                *[("ann", 500, "04-01"), ("ann", 200, None), ("ann", None, "04-09")],
                *[("ann", 200, "04-09"), ("ann", 500, "04-10"), ("bo", 500, "04-10")],
            )
        },
        [(1, "ann", at("04-01"), at("04-09"), 2, "http_error", at("04-09"))],
    ),
    "vendor_outages": (
        {
            "responses": make_responses(
                *[("ann", 500, "04-01 23:50"), ("ann", None, "04-02 00:09:59.999999")],
                *[("bo", 500, "04-02 00:10"), ("bo", 200, "04-02 00:11")],
            )
        },
        [(at("04-01 23:50"), at("04-02 00:10"), 2, 2, 1)],
    ),
    "fetch_latency": (
        {
            "fetch_calls": make_calls(
                *[(1, "ann", f"04-01 00:00:{s}") for s in ("09.999999", 10, 40, 41)]
            ),
            "responses": make_responses(("ann", 500, "04-01 00:00:40")),
        },
        [(day("04-01"), 4, 2, 0, 30_000_000, 30_000_000)],
    ),
    "vendor_usage": (
        {
            "fetch_calls": make_calls((None, "ann", "04-01"), (1, "ann", "04-01")),
            "scrape_runs": [(1, at("04-01"), "Cron")],
        },
        [
            (label, *row)
            for label in ("2024-04-01", "all")
            for row in [("on_demand", 1, 0, 1), ("unknown", 1, 1, 1), ("all", 2, 1, 1)]
        ],
    ),
    "untracked_calls": (
        {
            "accounts": [ANN],
            "account_batches": [(1, at("04-02"), PAUSE_ANN)],
            "fetch_calls": make_calls(
                (1, "ann", "04-01 23:59"), (1, "ann", "04-02"), (1, "Ann", "04-01")
            ),
        },
        [
            (2, "ann", at("04-02"), "not_active"),
            (3, "Ann", at("04-01"), "unregistered"),
        ],
    ),
    "response_schema_drift": (
        {
            "responses": [
                (1, "ann", 200, make_response_body('{"a":1,"a":null}'), at("04-01")),
                (2, "ann", 200, make_response_body({}), None),
                (3, "ann", 201, make_response_body({"a": 1}), None),
            ]
        },
        [("a", "null", 1, 0.5, at("04-01"), at("04-01"))],
    ),
    "run_report": (
        {
            "scrape_runs": [(1, at("04-02"), None), (2, at("04-02"), None)],
            "responses": make_responses(
                ("ann", 500, "04-02"), ("ann", 200, "04-03"), ("bo", 500, "04-02")
            ),
            "profiles": make_count_snapshots(
                (1, 1, "04-01 23:59"), (1, 1, "04-05"), (1, 1, None)
            ),
        },
        [(1, at("04-02"), 0, 0, 0, 0, None), (2, at("04-02"), 1, 3, 1, 1, at("04-05"))],
    ),
    "snapshot_coverage": (
        {
            "accounts": [(1, "ann", "active", at("03-02"))],
            "scrape_runs": [
                *((n, at(f"03-0{n}"), None) for n in range(1, 6)),
                (9, at("04-01"), None),
            ],
            "profiles": make_count_snapshots(
                (1, 1, "03-01"), (1, None, "03-03"), (1, 1, "04-01")
            ),
        },
        [(1, 4, 1, 2)],
    ),
    "stale_accounts": (
        {
            "accounts": [ANN, BO, CY],
            "profiles": make_count_snapshots(
                (1, 1, "03-30"), (2, 1, "03-29 23:01"), (3, 1, "04-01 00:01")
            ),
        },
        [(2, "bo", at("03-29 23:01"), 48), (3, "cy", None, None)],
    ),
    "history_quality": (
        {
            "accounts": [(1, "ann", "active", at("03-02"))],
            "profiles": make_text_snapshots(
                (0, " ", None, "b", "03-02"), (-1, "p", "", "", "03-02")
            ),
        },
        [
            *(
                (f"no_{field}", 0, 0, 0.0)
                for field in ("account", "time", "count", "picture")
            ),
            *(
                (rule, 1, 1, 0.5)
                for rule in ("negative_count", "no_biography", "same_instant")
            ),
            ("no_name", 2, 1, 1.0),
            ("before_registration", 0, 0, 0.0),
        ],
    ),
    "daily_follower_series": (
        {
            "profiles": make_count_snapshots(
                (1, 5, "02-28"), (1, 6, "02-28"), (1, -1, "02-29"), (1, 0, "03-01")
            )
        },
        [
            (1, day("02-28"), 6, 2, 0),
            (1, day("02-29"), 6, 0, 1),
            (1, day("03-01"), 0, 1, 0),
        ],
    ),
    "follower_growth": (
        {
            "accounts": [ANN],
            "profiles": make_count_snapshots(
                (1, 0, "03-02"),
                (1, 4, "03-25 00:01"),
                (1, 9, "04-01"),
                (1, 99, "04-02"),
            ),
        },
        [(1, "ann", 9, 5, 9, 9, None)],
    ),
    "follower_moving_average": (
        {
            "profiles": make_count_snapshots(
                (1, 10, "03-01"), (1, 20, "03-07"), (1, 60, "03-08")
            )
        },
        [
            (1, day("03-01"), 10, 10.0, 10.0, 1, 1),
            (1, day("03-07"), 20, 15.0, 15.0, 2, 2),
            (1, day("03-08"), 60, 40.0, 30.0, 2, 3),
        ],
    ),
    "follower_milestones": (
        {
            "profiles": make_count_snapshots(
                *((1, n, f"03-0{d}") for d, n in enumerate([1000, 10**5, 9, 10**5], 1))
            )
        },
        [(1, 10**4, 2, at("03-02"), 1), (1, 10**5, 2, at("03-02"), 1)],
    ),
    "follower_drawdown": (
        {
            "profiles": make_count_snapshots(
                *((1, n, f"03-0{d}") for d, n in enumerate([9, 9, 4, 8, 9, 20, 15], 1))
            )
        },
        [(1, 9, at("03-01"), 5, at("03-03"), at("03-05"))],
    ),
    "rank_history": (
        {
            "accounts": [ANN, BO],
            "profiles": make_count_snapshots(
                (1, 5, "03-10 23:59"), (2, 4, "03-04"), (2, 5, "03-11"), (2, 6, "03-25")
            ),
        },
        [
            *[(day("03-04"), 1, 5, 1, None), (day("03-04"), 2, 4, 2, None)],
            *[(day("03-11"), 1, 5, 1, 0), (day("03-11"), 2, 5, 1, 1)],
            *[(day("03-25"), 1, 5, 2, None), (day("03-25"), 2, 6, 1, None)],
        ],
    ),
    "peer_growth_percentile": (
        {
            "accounts": [ANN, BO, CY],
            "profiles": make_count_snapshots(
                *[(1, 10, "02-29 23:59"), (2, 80, "01-01"), (3, 0, "02-01")],
                *[
                    (1, 20, "03-01"),
                    (2, 80, "03-31 23:59"),
                    (3, 5, "03-05"),
                    (2, 999, "04-01"),
                ],
            ),
        },
        [(1, 2, 1.0, 0.5, 1.0), (2, 2, 0.0, 0.5, 0.0)],
    ),
    "tier_transitions": (
        {
            "profiles": make_count_snapshots(
                (1, 99, "01-31"), (1, 100, "02-01"), (2, 0, "02-01"), (2, 1, "04-01")
            )
        },
        [(day("02-01"), 2, 3, 1), (day("02-01"), 0, 1, 1)],
    ),
    "cohort_growth": (
        {
            "accounts": [(1, "ann", None, at("02-01")), (2, "bo", "", at("02-29")), CY],
            "profiles": make_count_snapshots(
                (1, 10, "01-31"), (1, 15, "03-01"), (2, 0, "02-02"), (2, 7, "03-02")
            ),
        },
        [(day("02-01"), 0, 2, 1, None), (day("02-01"), 1, 2, 2, 0.5)],
    ),
    "follower_concentration": (
        {
            "profiles": make_count_snapshots(
                (1, 1, "03-01"), (2, 1, "03-01"), (3, 4, "03-01"), (1, 0, "03-02")
            )
        },
        [(day("03-01"), 3, 6, 4 / 6, 6 / 18), (day("03-02"), 1, 0, None, None)],
    ),
    "profile_changes": (
        {
            "profiles": make_text_snapshots(
                (1, "a?1", "Ann", None, "03-01"),
                (1, "a?2", "", "b", "03-02"),
                (1, "?3", "ann", "b", "03-02"),
            )
        },
        [(3, "full_name", 1, at("03-02"), "Ann", "ann")],
    ),
    "profile_change_impact": (
        {
            "profiles": make_text_snapshots(
                (10, "", "A", "", "03-01"),
                (25, "", "B", "", "03-10"),
                (90, "", "B", "", "03-14 23:59"),
            )
        },
        [(2, "full_name", 1, at("03-10"), 15, None)],
    ),
    "biography_hashtags": (
        {
            "profiles": make_text_snapshots(
                (5, "", "", "#old", "03-04"), (-2, "", "", "a#Ü_1#ü_1 # #b-c", "03-10")
            )
        },
        [(date(2024, 3, 4), "ü_1", 1, 0), (date(2024, 3, 4), "b", 1, 0)],
    ),
    "retry_yield": (
        {
            "responses": make_responses(
                ("ann", 500, "04-01"),
                ("ann", 500, "04-01 00:01"),
                ("ann", 200, "04-01 00:02:00.000001"),
            )
        },
        [
            ("http_error", "up_to_minute", 1, 0, 0.0),
            ("http_error", "up_to_hour", 1, 1, 1.0),
        ],
    ),
    "misread_counts": (
        {
            "profiles": make_count_snapshots(
                *((1, n, "03-01") for n in [90, 400, 100, 399, 100, 999, 89])
            )
        },
        [(2, 1, at("03-01"), 400, 90, 100)],
    ),
    "delivery_delays": (
        {
            "fetch_calls": make_calls(
                (1, "ann", "04-01 01:00"), (1, "ann", "04-01 00:00")
            ),
            "call_deliveries": [
                (1, 1, at("04-01 00:59:59")),
                (2, 2, at("04-01 01:00")),
                (3, 2, None),
            ],
        },
        [
            (
                "fetch_calls",
                "first",
                day("04-01"),
                2,
                -(10**6),
                *[3600 * 10**6] * 3,
                0,
                0,
            )
        ],
    ),
}


def write_data_dir(path, tables):
    for table in INPUT_TABLES:
        write_rows(path / f"{table.name}.parquet", table, tables.get(table.name, []))
    return str(path)


@pytest.mark.parametrize("name", CASES)
def test_boundary_case(spark, tmp_path, name):
    tables, expected = CASES[name]
    assert_same_rows(QUERIES[name](spark, write_data_dir(tmp_path, tables)), expected)


def test_sort_steps_put_nulls_first_and_break_ties(spark, tmp_path):
    timestamps = [at("01-02"), None, at("01-02"), at("01-03")]
    tables = {
        "accounts": [
            (id, name, "active", timestamps[id]) for id, name in enumerate("bzaa")
        ],
        "profiles": make_count_snapshots(
            (0, 5, None), (1, 9, None), (2, 5, None), (3, None, None)
        ),
    }
    data_dir = write_data_dir(tmp_path, tables)
    assert [row.id for row in STEPS["sort_by_created"](spark, data_dir).collect()] == [
        1,
        3,
        2,
        0,
    ]
    assert [
        row[0] for row in STEPS["sort_by_followers"](spark, data_dir).collect()
    ] == [3, 1, 2, 0]
