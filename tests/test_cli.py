"""End-to-end CLI tests, from raw text files to a published leaderboard. All data is synthetic."""

import json
import re
import shlex
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from followtrail.cli import build_parser, main
from followtrail.plans.catalog import COMMANDS, QUERIES, STEPS
from followtrail.session import settings
from followtrail.sources.store import Store
from followtrail.sources.tables import ACCOUNTS, PROFILES
from followtrail.sources.text import read_lines
from tests.support import (
    make_batch_body,
    make_body_with_count,
    read_published_lines,
    read_rows,
    sorted_rows,
    run_spec,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands `~` to the test's temporary directory."""
    return lambda command: main(
        [arg.replace("~", str(tmp_path)) for arg in shlex.split(command)]
    )


def write_lines(path, *lines):
    path.parent.mkdir(exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))


def test_pipeline_from_text_files_to_leaderboard(spark, run, tmp_path, capsys):
    response = {
        "response_id": 7,
        "username": "bo",
        "http_status": 200,
        "body": make_body_with_count(50),
    }
    write_lines(
        tmp_path / "batches/first.json",
        json.dumps(json.loads(make_batch_body("bo", "ann")), indent=2),
    )
    write_lines(
        tmp_path / "dump/old.txt", "1\t1\t20\t\tAnn\t\\N\t2023-12-29 02:00:57.09"
    )
    write_lines(tmp_path / "landed/run.jsonl", "starting worker", json.dumps(response))

    run("bootstrap --store ~/store --now 2024-04-01 --starters ann")
    run("upsert --store ~/store --batches ~/batches --text --replies ~/replies")
    run("import-dump --store ~/store --lines ~/dump --text")
    run("worklist --data ~/store --output ~/worklist")
    run("load-responses --store ~/store --lines ~/landed --text")
    run("ingest --store ~/store --run-time 2024-04-02T03:00")
    run("publish-leaderboard --data ~/store --output ~/leaderboard")
    run("publish-accounts --data ~/store --output ~/accounts")
    run("export-history --data ~/store --output ~/export")

    def read_output(name, *fields):
        records = map(json.loads, read_published_lines(spark, tmp_path / name))
        return [[record[field] for field in fields] for record in records]

    assert read_output("replies", "message") == [["Added 1 new accounts, skipped 1"]]
    assert sorted(read_output("worklist", "query")) == [["ann"], ["bo"]]
    assert read_output("accounts", "id", "username") == [[2, "bo"], [1, "ann"]]
    assert read_output("leaderboard", "username", "follower_count", "checked_at") == [
        ["bo", 50, "2024-04-02T03:00:00"],
        ["ann", 20, "2023-12-29T02:00:57.090000"],
    ]
    assert sorted(read_output("export", "follower_count")) == [[20], [50]]

    for _ in range(2):
        run("delete-names --store ~/store --names ann zed --now 2024-04-03")
    assert sorted_rows(Store(spark, str(tmp_path / "store")).read(PROFILES), "id") == [
        (7,)
    ]
    assert [json.loads(line) for line in capsys.readouterr().out.splitlines()] == [
        {"accepted": 1},
        {"imported": 1},
        {"loaded": 1, "malformed": 1},
        {"stored": 1},
        {"deleted": 1, "not_found": 1},
        {},
    ]


def test_maintenance_commands_on_attached_history(
    spark, run, odd_dir, tmp_path, capsys
):
    run(
        f"attach --store ~/store --table profiles --location {odd_dir}/profiles.parquet"
    )
    run("compact --store ~/store")
    run("compact --store ~/store --days 2024-03-01 undated")
    run("refresh --store ~/store --versions")
    run("obsolete --store ~/store")
    obsolete_days = [
        re.search("day=([^/]+)", line)[1]
        for line in capsys.readouterr().out.splitlines()
    ]
    assert obsolete_days == ["2024-03-01", "undated"]
    profiles = Store(spark, str(tmp_path / "store")).read(PROFILES)
    assert sorted_rows(profiles) == sorted_rows(read_rows(odd_dir, PROFILES))

    run("compact --store ~/store --table profile_versions")
    run("show --store ~/store --table profile_versions --output ~/versions")
    assert len(pq.read_table(tmp_path / "versions")) == len(
        run_spec("profile_versions", odd_dir)
    )


def test_model_commands_write_results_and_reports(spark, run, odd_dir, tmp_path):
    review_args = f"--reviews {odd_dir}/account_reviews.parquet --cutoff 2024-04-10"
    run(
        f"train-detector --data {odd_dir} {review_args} --model ~/model --report ~/detector/report"
    )
    run(f"score-accounts --data {odd_dir} --model ~/model --output ~/scores")
    run(f"forecast --data {odd_dir} --first-day 2024-03-25 --output ~/forecast")
    run(f"predict-failures --data {odd_dir} --cutoff 2024-04-11 --output ~/failures")
    run(f"segment --data {odd_dir} --start 2024-03-03 --output ~/segments")
    assert len(pq.read_table(tmp_path / "scores")) == len(read_rows(odd_dir, ACCOUNTS))
    for name in ("detector", "forecast", "failures", "segments"):
        assert read_published_lines(spark, tmp_path / name / "report")


def test_query_command_passes_parameters(run, odd_dir, tmp_path):
    run(f"query top_movers --data {odd_dir} --places 1 --output ~/movers")
    assert set(pq.read_table(tmp_path / "movers")["place"].to_pylist()) == {1}


def test_every_command_and_query_is_documented():
    root = Path(__file__).parents[1]
    readme, query_docs = (
        (root / name).read_text("utf-8") for name in ("README.md", "docs/queries.md")
    )
    batch_commands = [
        name.replace("_", "-") for name in COMMANDS if not name.startswith("stream")
    ]
    assert [name for name in batch_commands if name not in readme] == []
    assert [name for name in QUERIES | STEPS if f"`{name}`" not in query_docs] == []


def test_error_message_includes_missing_option(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["thin", "--store", "somewhere"])
    assert "--cutoff" in capsys.readouterr().err


def test_query_requires_explicit_now_option(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["query", "follower_growth", "--data", "somewhere"])
    assert "required: --now" in capsys.readouterr().err


def test_line_ids_are_monotonic_and_stable_across_input_splits(spark, tmp_path):
    lines = [f"line {number}" for number in range(600)]
    write_lines(tmp_path / "a.txt", *lines[:100])
    write_lines(tmp_path / "b.txt", *lines[100:])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        split_rows = sorted_rows(read_lines(spark, str(tmp_path)))
    assert [row[2] for row in split_rows] == lines
    assert split_rows == sorted_rows(read_lines(spark, str(tmp_path)))
