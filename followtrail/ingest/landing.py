"""Validate and deduplicate landed JSON Lines responses before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followtrail.functions import json
from followtrail.functions.time import parse_timestamp
from followtrail.operators.keyed import with_dedup_status
from followtrail.sources.scratch import materialize
from followtrail.sources.tables import RESPONSES

LOADED = "loaded"
MALFORMED = "malformed"

_OPTIONAL_FIELDS = ["http_status", "body", "fetched_at"]


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into response fields.

    Malformed lines get null fields and are the only ones that retain their raw text.
    """
    raw_fields = {
        name: json.get_variant("record", f"$.{name}") for name in RESPONSES.columns
    }
    typed_fields = {
        "response_id": json.as_integer(raw_fields["response_id"], "bigint"),
        "username": json.as_string(raw_fields["username"]),
        "http_status": json.as_integer(raw_fields["http_status"], "int"),
        "body": json.as_string(raw_fields["body"]),
        "fetched_at": parse_timestamp(json.get_text("record", "$.fetched_at"), "T"),
    }
    is_valid = F.col("response_id").isNotNull() & F.col("username").isNotNull()
    for name in _OPTIONAL_FIELDS:
        is_valid &= F.col(name).isNotNull() | json.is_missing(raw_fields[name])
    return (
        json.with_json(lines, F.col("line_text"), "$", "record")
        .withColumns(typed_fields)
        .withColumn("is_sound", is_valid)
        .select(
            "line_id",
            "file_name",
            F.when(~F.col("is_sound"), F.col("line_text")).alias("line_text"),
            *(
                F.when(F.col("is_sound"), F.col(name)).alias(name)
                for name in RESPONSES.columns
            ),
        )
    )


def validate_response_lines(lines: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each line's parsed fields and `outcome`: malformed, known, repeated or loaded."""
    classified = with_dedup_status(
        materialize(_parse_lines(lines)), responses, "response_id", "line_id"
    )
    dedup_status = F.col("novelty")
    outcome = (
        F.when(dedup_status.isNull(), MALFORMED)
        .when(dedup_status == "new", LOADED)
        .otherwise(dedup_status)
    )
    return classified.select(
        "line_id",
        "file_name",
        outcome.alias("outcome"),
        *RESPONSES.columns,
        "line_text",
    )
