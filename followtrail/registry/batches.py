"""Parse the JSON documents that upsert accounts: `{"accounts": [{"username", "status"}]}`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from followtrail.functions import json
from followtrail.registry.accounts import ACTIVE
from followtrail.sources.datasets import load
from followtrail.sources.tables import (
    ACCOUNT_BATCHES,
    MAX_STATUS_LENGTH,
    MAX_USERNAME_LENGTH,
)

VALID = "valid"
REFUSED = "refused"
WHOLE_BATCH_INDEX = -1

# Entries are applied in this order.
ENTRY_ORDER = ["received_at", "batch_id", "entry_index"]


def _is_well_typed(entry: Column) -> Column:
    username = json.get_variant(entry, "$.username")
    status = json.get_variant(entry, "$.status")
    return json.as_string(username).isNotNull() & (
        json.is_missing(status) | json.as_string(status).isNotNull()
    )


def _decoded(entry: Column, index: Column) -> Column:
    return F.struct(
        index.alias("entry_index"),
        json.get_text(entry, "$.username").alias("username"),
        json.get_text_or_default(entry, "$.status", F.lit(ACTIVE)).alias("status"),
    )


def decode_batches(batches: DataFrame) -> DataFrame:
    """Parse deduplicated batches into one row per entry.

    A missing status defaults to active; an explicit null stays null. A malformed document, or one
    with any wrongly typed entry, produces a single row with the index `WHOLE_BATCH_INDEX`.
    """
    entries = F.col("entries")
    null_string = F.lit(None).cast("string")
    rejection_row = F.struct(
        F.lit(WHOLE_BATCH_INDEX).alias("entry_index"),
        null_string.alias("username"),
        null_string.alias("status"),
    )
    parsed_entries = F.when(
        F.forall(entries, _is_well_typed), F.transform(entries, _decoded)
    )
    return (
        json.with_json(batches, F.col("body"), "$.accounts", "entries")
        .withColumn("entries", json.items(entries))
        .select(
            "batch_id",
            "received_at",
            F.inline(parsed_entries.otherwise(F.array(rejection_row))),
        )
        .select("batch_id", "entry_index", "received_at", "username", "status")
    )


def read_entries(batches: DataFrame) -> DataFrame:
    """Parse and validate batch entries, recording each validation result in `verdict`."""
    verdict = (
        F.when(F.col("entry_index") == WHOLE_BATCH_INDEX, REFUSED)
        .when(F.length("username") > MAX_USERNAME_LENGTH, "name_too_long")
        .when(F.length("status") > MAX_STATUS_LENGTH, "status_too_long")
        .otherwise(VALID)
    )
    return decode_batches(batches).withColumn("verdict", verdict)


def load_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and deduplicate the batches in a data directory."""
    return load(spark, data_dir, ACCOUNT_BATCHES).distinct()


def valid_entries(entries: DataFrame) -> DataFrame:
    """Return the entries that passed validation."""
    return entries.filter(F.col("verdict") == VALID).drop("verdict")


def invalid_entries(entries: DataFrame, batches: DataFrame) -> DataFrame:
    """Return rejected entries and batches with their `reason`. Rejected batches include their `body`."""
    bodies = batches.select(
        "batch_id", F.lit(WHOLE_BATCH_INDEX).alias("entry_index"), "body"
    )
    rejected = entries.filter(F.col("verdict") != VALID).withColumnRenamed(
        "verdict", "reason"
    )
    return rejected.join(bodies, ["batch_id", "entry_index"], "left")
