"""Detect schema drift in the vendor's user object: added keys, removed keys and type changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followtrail.functions import json
from followtrail.ingest.extract import COUNT_KEY, is_http_ok, with_user
from followtrail.sources.scratch import materialize


def _parse_user_objects(responses: DataFrame) -> DataFrame:
    """Return the responses that contain a user object, parsed into the map column `user`."""
    users = with_user(responses.filter(is_http_ok()))
    return users.withColumn(
        "user", json.prevent_filter_pushdown(json.as_map("user"))
    ).dropna(subset="user")


def follow_key_audit(responses: DataFrame) -> DataFrame:
    """List every counter whose key contains "follow", to detect a renamed follower count key.

    For reporting only: using one of these as the follower count could store the wrong value.
    """
    count = json.get_variant("value", "$.count")
    return (
        _parse_user_objects(responses)
        .select("response_id", F.explode("user").alias("key_name", "value"))
        .filter(F.lower("key_name").contains("follow") & count.isNotNull())
        .select(
            "response_id",
            "key_name",
            json.as_integer(count, "bigint", quoted=True).alias("count_value"),
            (F.col("key_name") == COUNT_KEY).alias("is_expected"),
        )
        .distinct()
    )


def schema_drift(responses: DataFrame) -> DataFrame:
    """Report the frequency and first and last occurrence of each key and JSON type pair.

    There are few distinct schemas, so responses are aggregated by schema first and only those
    schemas are exploded into keys.
    """
    user_schema = F.map_entries(
        F.transform_values("user", lambda _, value: json.json_type(value))
    )
    schema_stats = materialize(
        _parse_user_objects(responses)
        .select("response_id", "fetched_at", user_schema.alias("shape"))
        .distinct()
        .groupBy("shape")
        .agg(
            F.count("*").alias("responses"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    total_responses = schema_stats.agg(F.sum("responses")).scalar()
    return (
        schema_stats.select("*", F.inline("shape").alias("key_name", "json_type"))
        .groupBy("key_name", "json_type")
        .agg(
            F.sum("responses").alias("responses"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("share", F.col("responses") / total_responses)
        .select(
            "key_name", "json_type", "responses", "share", "first_seen", "last_seen"
        )
    )
