"""Validate database text dumps against the table's schema, primary key and foreign key."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followtrail.functions.dump_text import decode_line
from followtrail.functions.text import parse_integer
from followtrail.functions.time import parse_timestamp
from followtrail.operators.keyed import with_dedup_status
from followtrail.operators.skew import salted_join
from followtrail.sources.scratch import materialize
from followtrail.sources.tables import ACCOUNTS, MAX_LENGTHS, PROFILES, Table

IMPORTED = "imported"

_REQUIRED_COLUMNS = {"id", "username"}


def _cast_field(text: Column, data_type: str) -> Column:
    if data_type == "timestamp_ntz":
        return parse_timestamp(text, " ")
    return text if data_type == "string" else parse_integer(text, data_type)


def _is_invalid_field(name: str, text: Column) -> Column:
    is_invalid_null = F.col(name).isNull() & (
        text.isNotNull() | F.lit(name in _REQUIRED_COLUMNS)
    )
    if name not in MAX_LENGTHS:
        return is_invalid_null
    return is_invalid_null | (F.length(text) > MAX_LENGTHS[name])


def _parse_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Parse each line into typed columns, recording any validation error in `fault`."""
    raw_fields = {
        name: F.get("fields", index) for index, name in enumerate(table.columns)
    }
    has_bad_value = reduce(
        or_, (_is_invalid_field(name, text) for name, text in raw_fields.items())
    )
    error = F.when(F.size("fields") != len(raw_fields), "bad_line").when(
        has_bad_value, "bad_value"
    )
    return (
        lines.withColumn("fields", decode_line("line_text"))
        .withColumns(
            {
                name: _cast_field(text, table.types[name])
                for name, text in raw_fields.items()
            }
        )
        .withColumn("fault", error)
        .drop("fields")
    )


def _validate_account_references(parsed: DataFrame, accounts: DataFrame) -> DataFrame:
    """Flag lines that reference an unknown account, preserving any existing `fault`."""
    registered = accounts.select(
        F.col("id").alias("account_id"), F.lit(True).alias("registered")
    )
    is_unknown = F.col("account_id").isNotNull() & F.col("registered").isNull()
    return (
        salted_join(parsed, registered, ["account_id"], "left", spread_by="line_id")
        .withColumn("fault", F.coalesce("fault", F.when(is_unknown, "unknown_account")))
        .drop("registered")
    )


def _with_outcome(parsed: DataFrame, table: Table, existing: DataFrame) -> DataFrame:
    """Add `outcome`, keeping parsed columns for imported lines and raw text for rejected ones."""
    # Null out the ids of invalid lines so they cannot cause valid lines to be marked as duplicates.
    candidates = materialize(
        parsed.withColumn("id", F.when(F.col("fault").isNull(), F.col("id")))
    )
    is_imported = F.col("novelty").eqNullSafe("new")
    return with_dedup_status(candidates, existing, "id", "line_id").select(
        "line_id",
        F.coalesce("fault", F.when(is_imported, IMPORTED).otherwise("duplicate")).alias(
            "outcome"
        ),
        *(F.when(is_imported, F.col(name)).alias(name) for name in table.columns),
        F.when(~is_imported, F.col("line_text")).alias("line_text"),
    )


def validate_profile_lines(
    lines: DataFrame, accounts: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Validate a profile history dump and return each line's outcome."""
    parsed = _validate_account_references(_parse_lines(lines, PROFILES), accounts)
    return _with_outcome(parsed, PROFILES, profiles)


def validate_account_lines(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the outcome of each registry dump line. Ids must be unique; usernames may repeat."""
    return _with_outcome(_parse_lines(lines, ACCOUNTS), ACCOUNTS, accounts)
