"""Export the registry and history as text dumps that satisfy the target database's constraints."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followtrail.functions.dump_text import encode_line
from followtrail.functions.json import json_object
from followtrail.functions.time import format_iso_timestamp
from followtrail.operators.skew import salted_join
from followtrail.sources.listings import publish_lines
from followtrail.sources.scratch import materialize
from followtrail.sources.tables import ACCOUNTS, MAX_LENGTHS, PROFILES, Table

EXPORTED = "exported"


def _has_invalid_value(table: Table) -> Column:
    """Check whether any string is too long or contains NUL, which the database cannot store."""
    string_columns = [
        name for name, data_type in table.types.items() if data_type == "string"
    ]
    violations = [F.col(name).contains("\0") for name in string_columns]
    violations += [
        F.length(name) > MAX_LENGTHS[name]
        for name in string_columns
        if name in MAX_LENGTHS
    ]
    return reduce(or_, violations).eqNullSafe(True)


def _export(
    df: DataFrame, table: Table, key_violation: Column, output: str
) -> DataFrame:
    outcome = F.coalesce(
        F.when(_has_invalid_value(table), "bad_value"), key_violation, F.lit(EXPORTED)
    )
    json_fields = [
        format_iso_timestamp(n).alias(n) if t == "timestamp_ntz" else n
        for n, t in table.types.items()
    ]
    is_exported = F.col("outcome") == EXPORTED
    results = materialize(
        df.withColumn("outcome", outcome).select(
            F.lit(table.name).alias("table_name"),
            "id",
            "outcome",
            F.when(is_exported, encode_line(*table.columns)).alias("line_text"),
            F.when(~is_exported, json_object(*json_fields, "outcome")).alias(
                "rejected"
            ),
        )
    )
    publish_lines(results.select("line_text").dropna(), f"{output}/{table.name}")
    publish_lines(
        results.select("rejected").dropna(), f"{output}/quarantined_{table.name}"
    )
    return results.drop("rejected")


def export_tables(accounts: DataFrame, profiles: DataFrame, output: str) -> DataFrame:
    """Publish a new version of each table's dump and quarantined rows; return every row's outcome.

    Accounts are deduplicated by username, keeping the valid row with the lowest ID. Snapshots that
    reference an account are exported only if that account is.
    """
    valid_accounts = accounts.filter(~_has_invalid_value(ACCOUNTS))
    exported_ids = materialize(
        valid_accounts.groupBy("username").agg(F.min("id").alias("id")).select("id")
    )
    export_flags = exported_ids.withColumn("mark", F.lit(True))
    is_excluded = F.col("mark").isNull()
    accounts = accounts.join(export_flags, "id", "left")
    export_flags = export_flags.withColumnRenamed("id", "account_id")
    profiles = salted_join(
        profiles, export_flags, ["account_id"], "left", spread_by="id"
    )
    is_orphan = F.col("account_id").isNotNull() & is_excluded
    account_results = _export(
        accounts, ACCOUNTS, F.when(is_excluded, "duplicate"), output
    )
    return account_results.union(
        _export(profiles, PROFILES, F.when(is_orphan, "unknown_account"), output)
    )
