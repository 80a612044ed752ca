"""Explicit schemas for the input tables. Schemas are never inferred from the files."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Table:
    """A table's name and column types.

    `by_day_of` is the timestamp column, if any, that a store uses to partition the table by day.
    `by_bucket_of` is the account id column used for bucketing, within each day partition if any.
    """

    name: str
    types: Mapping[str, str]
    by_day_of: str | None = None
    by_bucket_of: str | None = None

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return list(self.types)

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.types.items())

    def read(self, spark: SparkSession, *locations: str) -> DataFrame:
        """Read the given Parquet files or folders, or return an empty DataFrame if given none."""
        if not locations:
            null_exprs = [
                f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in self.types.items()
            ]
            return spark.range(1).selectExpr(*null_exprs).filter("false")
        return (
            spark.read.schema(self.schema).parquet(*locations).selectExpr(*self.columns)
        )


ACCOUNTS = Table(
    "accounts",
    {
        "id": "bigint",
        "username": "string",
        "status": "string",
        "created_at": "timestamp_ntz",
    },
    by_bucket_of="id",
)
PROFILES = Table(
    "profiles",
    {
        "id": "bigint",
        "account_id": "bigint",
        "follower_count": "int",
        "profile_pic_url": "string",
        "full_name": "string",
        "biography": "string",
        "checked_at": "timestamp_ntz",
    },
    by_day_of="checked_at",
    by_bucket_of="account_id",
)
RESPONSES = Table(
    "responses",
    {
        "response_id": "bigint",
        "username": "string",
        "http_status": "int",
        "body": "string",
        "fetched_at": "timestamp_ntz",
    },
    by_day_of="fetched_at",
)
RESPONSE_LINES = Table(
    "response_lines",
    {"line_id": "bigint", "file_name": "string", "line_text": "string"},
)
FETCH_CALLS = Table(
    "fetch_calls",
    {
        "call_id": "bigint",
        "run_id": "bigint",
        "username": "string",
        "sent_at": "timestamp_ntz",
    },
    by_day_of="sent_at",
)
SCRAPE_RUNS = Table(
    "scrape_runs",
    {"run_id": "bigint", "triggered_at": "timestamp_ntz", "started_by": "string"},
)
ACCOUNT_BATCHES = Table(
    "account_batches",
    {"batch_id": "bigint", "received_at": "timestamp_ntz", "body": "string"},
)
DELETE_REQUESTS = Table(
    "delete_requests",
    {"request_id": "bigint", "username": "string", "requested_at": "timestamp_ntz"},
)
PROFILE_DUMP = Table("profile_dump", {"line_id": "bigint", "line_text": "string"})
ACCOUNT_REVIEWS = Table(
    "account_reviews",
    {
        "review_id": "bigint",
        "account_id": "bigint",
        "bought_followers": "boolean",
        "reviewed_at": "timestamp_ntz",
    },
)
RESPONSE_DELIVERIES = Table(
    "response_deliveries",
    {"delivery_id": "bigint", "response_id": "bigint", "arrived_at": "timestamp_ntz"},
)
CALL_DELIVERIES = Table(
    "call_deliveries",
    {"delivery_id": "bigint", "call_id": "bigint", "arrived_at": "timestamp_ntz"},
)
USER_LOOKUPS = Table(
    "user_lookups",
    {
        "lookup_id": "bigint",
        "username": "string",
        "http_status": "int",
        "platform_id": "bigint",
        "looked_up_at": "timestamp_ntz",
    },
)

INPUT_TABLES = [
    ACCOUNTS,
    PROFILES,
    RESPONSES,
    RESPONSE_LINES,
    FETCH_CALLS,
    SCRAPE_RUNS,
    ACCOUNT_BATCHES,
    DELETE_REQUESTS,
    PROFILE_DUMP,
    ACCOUNT_REVIEWS,
    RESPONSE_DELIVERIES,
    CALL_DELIVERIES,
    USER_LOOKUPS,
]
PROFILE_FIELDS = ["follower_count", "profile_pic_url", "full_name", "biography"]

# Maximum string lengths, in code points, for the account registry and the profile history.
MAX_USERNAME_LENGTH = 255
MAX_STATUS_LENGTH = 50
MAX_FULL_NAME_LENGTH = 255
MAX_LENGTHS = {
    "username": MAX_USERNAME_LENGTH,
    "status": MAX_STATUS_LENGTH,
    "full_name": MAX_FULL_NAME_LENGTH,
}
