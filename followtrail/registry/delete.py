"""Delete accounts by username and cascade the deletes to their snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followtrail.operators.ordered import with_window_columns, row_number
from followtrail.operators.skew import salted_join
from followtrail.sources.scratch import materialize

DELETED = "deleted"
NOT_FOUND = "not_found"

# (HTTP status, body key, message template) of the reply for each outcome.
_DELETED_REPLY = (
    200,
    "message",
    "Account '%s' and all associated profile data deleted successfully",
)
_NOT_FOUND_REPLY = 404, "detail", "Account '%s' not found"


def with_deletion_rank(accounts: DataFrame) -> DataFrame:
    """Add `turn`, the rank by id within a username. The nth delete request removes rank n."""
    return with_window_columns(accounts, ["username"], ["id"], turn=row_number())


def match_requests(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Match already deduplicated requests to the `account_id` each deletes, or null if none."""
    ranked_requests = with_window_columns(
        requests, ["username"], ["requested_at", "request_id"], turn=row_number()
    )
    usernames = requests.select("username").distinct()
    candidates = salted_join(
        accounts, usernames, ["username"], "left_semi", spread_by="id"
    )
    return ranked_requests.join(
        with_deletion_rank(candidates), ["username", "turn"], "left"
    ).select("request_id", "username", F.col("id").alias("account_id"))


def with_outcome(matched: DataFrame, snapshot_counts: DataFrame) -> DataFrame:
    """Add the outcome to each matched request, given each account's snapshot `count`."""
    found = matched.dropna(subset="account_id").join(
        snapshot_counts, "account_id", "left"
    )
    not_found = matched.filter(F.col("account_id").isNull())
    return found.unionByName(not_found, allowMissingColumns=True).select(
        "request_id",
        "username",
        F.when(F.col("account_id").isNull(), NOT_FOUND)
        .otherwise(DELETED)
        .alias("outcome"),
        "account_id",
        F.coalesce("count", F.lit(0)).alias("snapshots_removed"),
    )


def delete_outcomes(
    requests: DataFrame, accounts: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return the account and the number of snapshots that each distinct request deletes."""
    matched = materialize(match_requests(requests.distinct(), accounts))
    removed_snapshots = salted_join(
        profiles, removed_accounts(matched), ["account_id"], spread_by="id"
    )
    return with_outcome(matched, removed_snapshots.groupBy("account_id").count())


def delete_replies(matched: DataFrame) -> DataFrame:
    """Build the HTTP reply for each matched request."""

    def build_reply(status: int, key: str, template: str) -> Column:
        return F.struct(
            F.lit(status).alias("http_status"),
            F.lit(key).alias("reply_key"),
            F.format_string(template, "username").alias("reply_text"),
        )

    reply = F.nvl2(
        "account_id", build_reply(*_DELETED_REPLY), build_reply(*_NOT_FOUND_REPLY)
    )
    return matched.withColumn("reply", reply).select(
        "request_id", "username", "reply.*"
    )


def removed_accounts(outcomes: DataFrame) -> DataFrame:
    """Return the `account_id` of every account that the requests delete."""
    return outcomes.select("account_id").dropna()


def exclude_removed_accounts(accounts: DataFrame, removed_ids: DataFrame) -> DataFrame:
    """Filter out the accounts listed in `removed_ids`."""
    return accounts.join(
        removed_ids.select(F.col("account_id").alias("id")), "id", "left_anti"
    )


def exclude_removed_snapshots(profiles: DataFrame, removed_ids: DataFrame) -> DataFrame:
    """Filter out snapshots of removed accounts, keeping those with a null or unknown account."""
    remaining = salted_join(
        profiles, removed_ids, ["account_id"], "left_anti", spread_by="id"
    )
    return remaining.select(profiles.columns)
