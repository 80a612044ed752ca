"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import itertools
import json
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from followtrail.sources.files import Folder
from followtrail.sources.listings import latest_version_path
from followtrail.sources.store import Store
from followtrail.sources.tables import Table
from followtrail.specs import build_spec_sql

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def at(text: str) -> datetime:
    """Parse an ISO timestamp without a year, such as "03-01 12:00", as a datetime in 2024."""
    return datetime.fromisoformat(f"2024-{text}")


def make_response_body(user: object) -> str:
    """Build a vendor response body from a user given as JSON text or a serializable value."""
    user_json = user if isinstance(user, str) else json.dumps(user)
    return '{"results":[{"content":{"data":{"user":' + user_json + "}}}]}"


def make_body_with_count(count: object) -> str:
    """Build a vendor response body whose user has only a follower count."""
    return make_response_body({"edge_followed_by": {"count": count}})


def make_batch_body(*entries: object) -> str:
    """Build an account batch JSON body, treating string entries as usernames with no status."""
    return json.dumps(
        {"accounts": [{"username": e} if isinstance(e, str) else e for e in entries]}
    )


def snapshot(
    id: int, account_id: int | None, count: int | None, time: str | None
) -> tuple:
    """Build a profile history row with empty string fields."""
    return (id, account_id, count, "", "", "", at(time) if time else None)


def _to_arrow(table: Table, rows: Iterable[Sequence]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.types.items()}
    )
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, schema)


def make_df(spark: SparkSession, table: Table, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from the rows using the table's schema."""
    return spark.createDataFrame(_to_arrow(table, rows), table.schema)


def write_rows(path: Path, table: Table, rows: Iterable[Sequence]) -> None:
    """Write the rows as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow(table, rows), path)


def read_rows(data_dir: Path, table: Table) -> list[tuple]:
    """Read a table's rows from `data_dir` without Spark."""
    records = pq.read_table(data_dir / f"{table.name}.parquet").to_pylist()
    return [tuple(record.values()) for record in records]


def append_rows(store: Store, table: Table, rows: Iterable[Sequence]) -> None:
    """Append rows to a stored table."""
    with store.change() as transaction:
        transaction.append(table, make_df(store.spark, table, rows))


def sorted_rows(result: DataFrame | Iterable[Sequence], *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first. Floats are used only to break ties."""
    if isinstance(result, DataFrame):
        result = result.select(*columns or result.columns).collect()

    def sort_key(row: tuple) -> list:
        non_float_key = [
            (v is not None, v)
            for v in (None if isinstance(v, float) else v for v in row)
        ]
        return [non_float_key, [v for v in row if isinstance(v, float)]]

    return sorted(map(tuple, result), key=sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows are equal as multisets, within a floating-point tolerance."""
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        for a, b in zip(actual_row, expected_row, strict=True):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(
                    a, b, rel_tol=1e-9, abs_tol=1e-6
                ), f"{actual_row} != {expected_row}"
            else:
                assert a == b, f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for path in data_dir.glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def run_spec(name: str, data_dir: Path) -> list[tuple]:
    """Run the named SQL spec in DuckDB and return its rows."""
    return connect_duckdb(data_dir).sql(build_spec_sql(name)).fetchall()


def assert_matches_spec(result: DataFrame, name: str, data_dir: Path) -> None:
    """Assert that the result has the same schema and rows as the named SQL spec."""
    expected = connect_duckdb(data_dir).sql(build_spec_sql(name))
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result.dtypes == list(zip(expected.columns, types))
    assert_same_rows(result, expected.fetchall())


def read_published_lines(spark: SparkSession, output_dir: Path) -> list[str]:
    """Read the lines of the latest published version in part file order."""
    version_dir = Path(
        latest_version_path(spark, str(output_dir)).removeprefix("file:")
    )
    text = "".join(
        path.read_text(encoding="utf-8") for path in sorted(version_dir.rglob("part-*"))
    )
    return text.split("\n")[:-1]


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_at_commit(number: int, *, after: bool = False) -> Iterator[None]:
    """Simulate a crash in the enclosed job just before or after its nth store commit."""
    original_create_text = Folder.create_text
    commit_counter = itertools.count(1)

    def commit_or_crash(folder: Folder, name: str, text: str) -> None:
        should_crash = next(commit_counter) == number
        if after or not should_crash:
            original_create_text(folder, name, text)
        if should_crash:
            raise SimulatedCrash("stopped by the test")

    with mock.patch.object(Folder, "create_text", commit_or_crash):
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped by the test"
        ):
            yield


def attach(store: Store, data_dir: Path, *tables: Table) -> Store:
    """Attach the given tables from `data_dir` to the store."""
    with store.change() as transaction:
        for table in tables:
            transaction.attach(table, str(data_dir / f"{table.name}.parquet"))
    return store


def contents(store: Store) -> dict[str, list[str]]:
    """Read every table in the store without Spark, returning sorted row reprs by table name."""
    version = store.current()
    return {
        name: sorted(
            repr(row)
            for location in version.locations(Table(name, {}))
            for row in pq.read_table(
                location.removeprefix("file:"), partitioning=None
            ).to_pylist()
        )
        for name in version.folders
    }
