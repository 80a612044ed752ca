"""Parametrized tests for profile extraction. The malformed response bodies are synthetic."""

import pytest

from followtrail.ingest.extract import extract_profiles
from followtrail.monitoring.drift import follow_key_audit
from followtrail.sources.tables import RESPONSES
from tests.support import make_response_body, make_body_with_count, make_df, sorted_rows

FAILED_PROFILE = (-1, "", "", "")
VALID_BODY = '{"content":{"data":{"user":{"edge_followed_by":{"count":1}}}}}'


def make_user_body(count=10, **fields):
    return make_response_body({"edge_followed_by": {"count": count}, **fields})


def make_raw_count_body(count):
    return make_response_body('{"edge_followed_by":{"count":' + count + "}}")


PROFILE_CASES = {
    "hd picture wins and text is verbatim": (
        make_user_body(
            profile_pic_url_hd="hd",
            profile_pic_url="sd",
            full_name=" Ann",
            biography="é\n😀",
        ),
        (10, "hd", " Ann", "é\n😀"),
    ),
    "absent keys take defaults": (
        make_user_body(profile_pic_url="sd"),
        (10, "sd", "", ""),
    ),
    "null keys stay null": (
        make_user_body(profile_pic_url_hd=None, profile_pic_url="sd", full_name=None),
        (10, None, None, ""),
    ),
    "empty hd wins": (
        make_user_body(0, profile_pic_url_hd="", profile_pic_url="sd"),
        (0, "", "", ""),
    ),
    "null count": (make_user_body(None), (None, "", "", "")),
    "negative count": (make_user_body(-5), (-5, "", "", "")),
    "quoted count": (make_user_body("123"), (123, "", "", "")),
    "both limits": (
        make_user_body(2**31 - 1, full_name="😀" * 255),
        (2**31 - 1, "", "😀" * 255, ""),
    ),
    "other types as json": (
        make_user_body(full_name=7, biography=[1, "a"]),
        (10, "", "7", '[1,"a"]'),
    ),
    "last repeated count": (make_raw_count_body('1,"count":2'), (2, "", "", "")),
    "last repeated envelope": (
        '{"results":[],"results":[' + VALID_BODY + "]}",
        (1, "", "", ""),
    ),
    "white space around": (f" \n{make_user_body()}\r\n", (10, "", "", "")),
}
FAILURE_CASES = {
    "http_error": [(500, make_user_body()), (201, make_user_body()), (None, None)],
    "bad_json": [
        (200, body)
        for body in [
            *[
                None,
                "",
                " ",
                '{"results":[',
                make_user_body() + " x",
                make_user_body() + "]",
                make_user_body() + ",1",
            ],
            make_user_body() + ',"followtrail:end"] junk',
        ]
    ],
    "no_user": [
        (200, body)
        for body in [
            *[
                '{"results":[]}',
                '{"results":null}',
                f"[{VALID_BODY}]",
                '{"results":[{},' + VALID_BODY + "]}",
            ],
            *[
                '{"results":[{"content":"no data"}]}',
                "null",
                make_response_body(None),
                make_response_body([]),
            ],
            make_user_body().replace("results", "Results"),
        ]
    ],
    "no_count": [
        (200, body)
        for body in [
            *[
                make_user_body(-1),
                make_user_body("-1"),
                make_response_body({}),
                make_response_body({"edge_followed_by": None}),
            ],
            make_response_body(
                {"Followers": {"count": 7}, "edge_follow": {"count": 9}}
            ),
        ]
    ],
    "bad_count": [
        (200, make_raw_count_body(count))
        for count in [
            "2147483648",
            "true",
            "12.5",
            "12.0",
            "1e3",
            '"1 "',
            '"+1"',
            '"1\\n"',
            "[7]",
        ]
    ],
    "name_too_long": [(200, make_user_body(full_name="x" * 256))],
}


def run_extract(spark, responses):
    rows = [
        (id, "ann", status, body, None) for id, (status, body) in enumerate(responses)
    ]
    return [
        row[3:]
        for row in sorted_rows(extract_profiles(make_df(spark, RESPONSES, rows * 2)))
    ]


@pytest.mark.parametrize("case", PROFILE_CASES)
def test_extracts_valid_profiles(spark, case):
    body, expected = PROFILE_CASES[case]
    assert run_extract(spark, [(200, body)]) == [("ok", *expected)]


@pytest.mark.parametrize("outcome", FAILURE_CASES)
def test_classifies_failures_without_affecting_valid_rows(spark, outcome):
    results = run_extract(
        spark, [(200, make_body_with_count(1)), *FAILURE_CASES[outcome]]
    )
    assert results == [
        ("ok", 1, "", "", ""),
        *[(outcome, *FAILED_PROFILE)] * len(FAILURE_CASES[outcome]),
    ]


def test_audit_reports_follow_key_schema_drift(spark):
    drifted_user = {
        "Followers": {"count": "7"},
        "edge_follow": {"count": 1.5},
        "follows": 3,
        "posts": {"count": 1},
    }
    responses = make_df(
        spark, RESPONSES, [(1, "ann", 200, make_response_body(drifted_user), None)]
    )
    assert sorted_rows(follow_key_audit(responses)) == [
        (1, "Followers", 7, False),
        (1, "edge_follow", None, False),
    ]
