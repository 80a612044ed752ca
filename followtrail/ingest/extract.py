"""Parse raw vendor responses into flat profile records and classify failures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followtrail.functions import json
from followtrail.sources.tables import MAX_FULL_NAME_LENGTH, PROFILE_FIELDS

# Outcomes, in the order in which they are checked.
NO_RESPONSE = "no_response"
HTTP_ERROR = "http_error"
BAD_JSON = "bad_json"
NO_USER = "no_user"
NO_COUNT = "no_count"
BAD_COUNT = "bad_count"
NAME_TOO_LONG = "name_too_long"
OK = "ok"

# Location of the user object and its follower count in the vendor's JSON.
USER_PATH = "$.results[0].content.data.user"
COUNT_KEY = "edge_followed_by"

# Sentinel values for a failed fetch.
FAILED_COUNT = -1
FAILED_PROFILE = {
    "follower_count": FAILED_COUNT,
    "profile_pic_url": "",
    "full_name": "",
    "biography": "",
}


def is_http_ok() -> Column:
    """Return whether the HTTP status is 200. Other 2xx codes and timeouts fail; never null."""
    return F.col("http_status").eqNullSafe(200)


def is_ok() -> Column:
    """Return whether the row's outcome indicates a valid profile."""
    return F.col("outcome") == OK


def with_user(responses: DataFrame) -> DataFrame:
    """Add `is_json` and the variant column `user`. Bodies of failed calls are not parsed."""
    return json.with_json(
        responses, F.when(is_http_ok(), F.col("body")), USER_PATH, "user"
    )


def _extract_profile_fields() -> dict[str, Column]:
    """Build the column expression for each profile field.

    Defaults apply only to missing keys, so a null HD picture URL does not fall back.
    """
    empty_string = F.lit("")
    standard_pic_url = json.get_text_or_default(
        "user", "$.profile_pic_url", empty_string
    )
    return {
        "follower_count": json.as_integer(F.col("raw_count"), "int", quoted=True),
        "profile_pic_url": json.get_text_or_default(
            "user", "$.profile_pic_url_hd", standard_pic_url
        ),
        "full_name": json.get_text_or_default("user", "$.full_name", empty_string),
        "biography": json.get_text_or_default("user", "$.biography", empty_string),
    }


def _classify_outcome() -> Column:
    raw_count = F.col("raw_count")
    return (
        F.when(~is_http_ok(), HTTP_ERROR)
        .when(~F.col("is_json"), BAD_JSON)
        .when(~json.is_object("user"), NO_USER)
        .when(
            raw_count.isNull() | (json.get_text(raw_count, "$") == str(FAILED_COUNT)),
            NO_COUNT,
        )
        .when(F.col("follower_count").isNull() & ~json.is_missing(raw_count), BAD_COUNT)
        .when(F.length("full_name") > MAX_FULL_NAME_LENGTH, NAME_TOO_LONG)
        .otherwise(OK)
    )


def with_raw_profile(responses: DataFrame) -> DataFrame:
    """Add `is_json`, `user`, the raw profile fields and `outcome`."""
    return (
        with_user(responses)
        .withColumn("raw_count", json.get_variant("user", f"$.{COUNT_KEY}.count"))
        .withColumns(_extract_profile_fields())
        .withColumn("outcome", json.prevent_filter_pushdown(_classify_outcome()))
        .drop("raw_count")
    )


def with_profile(responses: DataFrame) -> DataFrame:
    """Add `outcome` and the profile fields (`FAILED_PROFILE` on failure) without a shuffle."""
    fields = [
        F.when(is_ok(), F.col(name)).otherwise(default).alias(name)
        for name, default in FAILED_PROFILE.items()
    ]
    return with_raw_profile(responses).select(*responses.columns, "outcome", *fields)


def extract_profiles(responses: DataFrame) -> DataFrame:
    """Return one flat record per response, deduplicating last to avoid shuffling bodies."""
    columns = ["response_id", "username", "fetched_at", "outcome", *PROFILE_FIELDS]
    return with_profile(responses).select(columns).distinct()


def get_response_outcomes(responses: DataFrame) -> DataFrame:
    """Return the id, username, fetch time and outcome of each distinct response."""
    columns = ["response_id", "username", "fetched_at", "outcome"]
    return with_profile(responses).select(columns).distinct()
