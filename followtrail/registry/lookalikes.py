"""Find usernames that differ only by case, padding or a single-character edit.

This avoids pairwise comparison. Two strings are one edit apart exactly when deleting a character
from one gives the other, or deleting the same position from both gives the same string. Joining on
these deletion variants yields only true matches, so the cost scales with the output size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followtrail.functions.text import ascii_lower
from followtrail.operators.skew import many_to_many_join
from followtrail.sources.scratch import materialize


def normalize_username(username: Column | str) -> Column:
    """Trim spaces, strip one leading `@` and lowercase ASCII letters."""
    return ascii_lower(F.regexp_replace(F.trim(username), r"\A@", ""))


def _find_single_edit_pairs(normalized_names: DataFrame) -> DataFrame:
    """Return each pair of normalized names at edit distance 1 once, as `plain` and `other`."""
    # Spark estimates the exploded variants at their input size, so hint a sort-merge join to
    # prevent a broadcast.
    variants = (
        normalized_names.filter(F.col("plain") != "")
        .withColumn("at", F.explode(F.sequence(F.lit(1), F.length("plain"))))
        .withColumn("rest", F.overlay("plain", F.lit(""), "at", 1))
        .hint("merge")
    )
    other_variants = variants.withColumnRenamed("plain", "other")
    substitutions = many_to_many_join(
        variants, other_variants, ["rest", "at"], spread_by="plain"
    )
    substitutions = substitutions.filter(F.col("plain") < F.col("other"))
    other_names = normalized_names.select(F.col("plain").alias("other"))
    deletions = variants.join(other_names, F.col("rest") == F.col("other"))
    return substitutions.select("plain", "other").union(
        deletions.select("plain", "other").distinct()
    )


def lookalike_usernames(accounts: DataFrame) -> DataFrame:
    """Return all pairs of distinct usernames whose normalized forms are at edit distance 0 or 1."""
    distinct_usernames = accounts.select("username").distinct()
    usernames = materialize(
        distinct_usernames.withColumn("plain", normalize_username("username"))
    )
    normalized_counts = usernames.groupBy("plain").count()
    exact_matches = normalized_counts.filter(F.col("count") > 1).select(
        "plain", F.col("plain").alias("other")
    )
    pairs = materialize(
        exact_matches.union(_find_single_edit_pairs(normalized_counts.select("plain")))
    )
    distance = (F.col("plain") != F.col("other")).cast("int")
    pairs_with_username = many_to_many_join(
        usernames, pairs, ["plain"], spread_by="username"
    )
    return (
        many_to_many_join(
            usernames.toDF("other_name", "other"),
            pairs_with_username,
            ["other"],
            spread_by="other_name",
        )
        .filter((distance == 1) | (F.col("username") < F.col("other_name")))
        .select(
            F.least("username", "other_name").alias("username_a"),
            F.greatest("username", "other_name").alias("username_b"),
            distance.alias("distance"),
        )
    )
