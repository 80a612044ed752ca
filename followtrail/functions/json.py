"""Strict JSON access on top of Spark's variant type.

Variants are used instead of `from_json` because defaults depend on whether a key is present, and
a struct cannot distinguish a missing key from a null value, or the number 5 from the string "5".
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followtrail.functions.text import parse_integer

# Randomly generated per process so that input data cannot spoof it.
_END_SENTINEL = uuid4().hex


def with_json(df: DataFrame, text: Column, path: str, output_col: str) -> DataFrame:
    """Parse `text`, adding `is_json` and the variant at `path` as `output_col` (null if missing).

    Spark's parser ignores trailing content after the first value. To detect it, the text is
    wrapped in an array with a sentinel, which is only the second element if nothing trails it.
    Also configures the session to allow duplicate keys (last value wins), which Spark would
    otherwise reject.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped_json = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))
    )
    return (
        df.withColumn("_frame", wrapped_json)
        .withColumn("is_json", get_text("_frame", "$[1]").eqNullSafe(_END_SENTINEL))
        .withColumn(
            output_col,
            F.when(F.col("is_json"), get_variant("_frame", "$[0]" + path[1:])),
        )
        .drop("_frame")
    )


def prevent_filter_pushdown(value: Column) -> Column:
    """Wrap `value` in an expression that blocks predicate pushdown.

    Otherwise, Spark rewrites filters on parsed JSON columns in terms of the raw text and reparses
    each document for every field the filter references.
    """
    return F.explode(F.array(value))


def get_variant(document: Column | str, path: str) -> Column:
    """Return the variant at `path`: SQL null for a missing path, variant null for a JSON null."""
    return F.try_variant_get(document, path, "variant")


def get_text(document: Column | str, path: str) -> Column:
    """Return the string at `path`, compact JSON for other types, or null if null or missing."""
    return F.try_variant_get(document, path, "string")


def get_text_or_default(document: Column | str, path: str, default: Column) -> Column:
    """Like `get_text`, but return `default` for a missing key. An explicit null stays null."""
    return F.coalesce(
        get_text(document, path), F.when(get_variant(document, path).isNull(), default)
    )


def as_map(value: Column | str) -> Column:
    """Convert a JSON object to a map of variants; return null for any other value."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def items(value: Column | str) -> Column:
    """Convert a JSON array to an array of variants; return null for any other value."""
    return F.try_variant_get(value, "$", "array<variant>")


def is_object(value: Column | str) -> Column:
    """Check whether the value is a JSON object. The result is never null."""
    return F.try_variant_get(value, "$", "struct<>").isNotNull()


def is_missing(value: Column) -> Column:
    """Check whether the value is absent or JSON null."""
    return value.isNull() | F.is_variant_null(value)


def as_string(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", get_text(value, "$"))


def as_integer(value: Column, data_type: str, *, quoted: bool = False) -> Column:
    """Return the value if it is an integer literal that fits `data_type`, otherwise null.

    A plain cast would also accept `true` and `12.5`. With `quoted`, `"12"` is accepted too.
    """
    allowed_types = ["BIGINT", "STRING"] if quoted else ["BIGINT"]
    number = parse_integer(get_text(value, "$"), data_type)
    return F.when(F.schema_of_variant(value).isin(allowed_types), number)


def json_type(value: Column | str) -> Column:
    """Return the value's JSON type: object, array, string, boolean, null or number."""
    variant_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    return (
        F.when(
            variant_type.isin("OBJECT", "ARRAY", "STRING", "BOOLEAN"),
            F.lower(variant_type),
        )
        .when(variant_type == "VOID", "null")
        .when(variant_type.isNotNull(), "number")
    )


def json_object(*fields: Column | str) -> Column:
    """Serialize the fields as compact JSON, preserving field order and nulls."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
