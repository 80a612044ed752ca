"""Find accounts that are likely to share an owner or an audience."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followtrail.functions.text import extract_links, strip_query_string
from followtrail.operators.graph import connected_components
from followtrail.operators.similarity import find_nearest_neighbours
from followtrail.operators.skew import salted_join
from followtrail.sources.scratch import materialize
from followtrail.trends.readings import daily_count_vectors

PLACEHOLDER_PICTURE = "/blank.jpg"

CO_MOVEMENT_DAYS = 28
MIN_CORRELATION = 0.9
CORRELATION_TOLERANCE = 0.02


def _identifier_struct(kind: str, text: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), text.alias("text"))


def _extract_identifiers(accounts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Extract every picture and link in each registered account's history, as `kind` and `text`.

    Most snapshots repeat the previous one, so biographies are deduplicated before link extraction.
    """
    picture = strip_query_string("profile_pic_url")
    biography = F.col("biography")
    distinct_profiles = profiles.select(
        "account_id",
        F.when(~picture.endswith(PLACEHOLDER_PICTURE), picture).alias("picture"),
        F.when(biography.contains("://"), biography).alias("biography"),
    ).distinct()
    links = F.transform(
        F.coalesce(extract_links(biography), F.array()),
        lambda url: _identifier_struct("link", url),
    )
    identifier_array = F.array_append(
        links, _identifier_struct("picture", F.col("picture"))
    )
    identifiers = (
        distinct_profiles.select("account_id", F.inline(identifier_array))
        .filter(F.col("text") != "")
        .distinct()
    )
    registered_ids = accounts.select(F.col("id").alias("account_id"))
    return salted_join(
        identifiers,
        registered_ids,
        ["account_id"],
        spread_by="text",
        sized_like=profiles,
    )


def find_linked_groups(accounts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Group accounts into connected components based on shared pictures or links.

    Accounts that share an identifier get an edge only to the lowest account id among them, which
    yields the same components as connecting every pair.
    """
    identifiers = materialize(_extract_identifiers(accounts, profiles))
    shared_identifiers = (
        identifiers.groupBy("kind", "text")
        .agg(F.min("account_id").alias("target"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    edges = salted_join(
        identifiers, shared_identifiers, ["kind", "text"], spread_by="account_id"
    )
    components = connected_components(
        accounts.select(F.col("id").alias("node")),
        edges.withColumnRenamed("account_id", "source"),
    )
    return components.toDF("account_id", "group_id", "group_size")


def co_moving_accounts(
    profiles: DataFrame, start: date, days: int = CO_MOVEMENT_DAYS
) -> DataFrame:
    """Match each account to one with correlated daily follower changes after `start`, if any.

    Changes are mean-centred and L2-normalised, so their dot product is the Pearson correlation.
    """
    daily_counts = F.col("levels")
    total_change = (daily_counts[days] - daily_counts[0]).cast("double")
    # Multiplying by the number of days, instead of dividing the total, keeps the values exact.
    centred_changes = F.zip_with(
        F.slice(daily_counts, 1, days),
        F.slice(daily_counts, 2, days),
        lambda previous, current: (current - previous).cast("double") * days
        - total_change,
    )
    l2_norm = F.sqrt(F.aggregate("centred", F.lit(0.0), lambda acc, x: acc + x * x))
    vectors = (
        daily_count_vectors(profiles, start, days)
        .withColumn("centred", centred_changes)
        .withColumn("length", l2_norm)
        .filter(F.col("length") > 0)
        .select("account_id", F.transform("centred", lambda x: x / F.col("length")))
    )
    neighbours = find_nearest_neighbours(
        vectors.toDF("id", "vector"), MIN_CORRELATION, CORRELATION_TOLERANCE
    )
    return neighbours.toDF("account_id", "partner_id", "correlation")
