"""Query the registry. Usernames and statuses are matched exactly, without trimming or case folding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followtrail.functions.time import format_iso_timestamp
from followtrail.operators.ordered import with_global_row_number

ACTIVE = "active"


def is_active() -> Column:
    """Return a predicate for whether the account is active (tracked); never null."""
    return F.col("status").eqNullSafe(ACTIVE)


def active_accounts(accounts: DataFrame) -> DataFrame:
    """Return the `account_id` and `username` of every active account."""
    return accounts.filter(is_active()).select(
        F.col("id").alias("account_id"), "username"
    )


def lookup_account(accounts: DataFrame, username: str) -> DataFrame:
    """Return accounts of any status with this username. An imported registry may have duplicates."""
    return accounts.filter(F.col("username") == username)


def max_account_id(accounts: DataFrame) -> int:
    """Return the highest account id, or 0 if there is none. New ids are assigned after it."""
    return accounts.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]


def account_listing_order() -> list[Column]:
    """Return the sort order for the account listing."""
    return [F.desc_nulls_first("created_at"), F.desc("id")]


def list_accounts(accounts: DataFrame) -> DataFrame:
    """Return all accounts with a `list_position`, newest first, and `created_at` as an ISO string."""
    numbered = with_global_row_number(
        accounts, account_listing_order(), "list_position"
    )
    return numbered.withColumn("created_at", format_iso_timestamp("created_at"))
