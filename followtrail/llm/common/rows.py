"""Shared helpers for handling ids and column names in the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followtrail.operators.skew import can_broadcast
from followtrail.sources.scratch import materialize


def own_column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def deduplicate_by_id(df: DataFrame, id_column: str, order_column: str) -> DataFrame:
    """Keep one row per id, with the greatest `order_column`. Rows with a null id are all kept.

    The id column is checked first, which avoids shuffling full rows in the common case of no
    duplicates.
    """
    non_null_df = df.filter(F.col(id_column).isNotNull())
    if non_null_df.groupBy(id_column).count().filter("count > 1").isEmpty():
        return df
    row_struct = F.struct(*map(own_column, df.columns))
    deduped_df = non_null_df.groupBy(id_column).agg(
        F.max_by(row_struct, F.struct(order_column)).alias("row")
    )
    return deduped_df.select("row.*").union(df.filter(F.col(id_column).isNull()))


def join_annotations(docs: DataFrame, annotations: DataFrame, how: str) -> DataFrame:
    """Join documents to sparse, materialized annotations on `doc_id` (inner, left or left anti).

    A bitmap of the annotated ids can be broadcast even when the annotations are far too large. It
    selects the documents that have annotations, so that the remaining texts are not shuffled.
    """
    if can_broadcast(annotations):
        return docs.join(F.broadcast(annotations), "doc_id", how)
    doc_id = F.col("doc_id").cast("bigint")
    word_index = F.shiftright(doc_id, 6)
    bit_index = doc_id.bitwiseAND(63).cast("int")
    bitmask = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index))
    bitmap_columns = make_unique_column_name(docs, "word"), make_unique_column_name(
        docs, "bits"
    )
    bitmap = materialize(
        annotations.groupBy(word_index).agg(bitmask).toDF(*bitmap_columns)
    )
    if not can_broadcast(bitmap):
        return docs.join(annotations, "doc_id", how)
    with_bitmap = docs.join(
        F.broadcast(bitmap), word_index == F.col(bitmap_columns[0]), "left"
    )
    is_annotated = F.getbit(bitmap_columns[1], bit_index).eqNullSafe(1)
    matched_df = (
        with_bitmap.filter(is_annotated)
        .drop(*bitmap_columns)
        .join(annotations, "doc_id")
    )
    unmatched_df = with_bitmap.filter(~is_annotated).drop(*bitmap_columns)
    combined_df = matched_df.unionByName(unmatched_df, allowMissingColumns=True)
    return {"inner": matched_df, "left": combined_df, "left_anti": unmatched_df}[how]


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the `text` column and update `n_chars`, if present, where the text changes."""
    updates = {"text": text}
    if "n_chars" in docs.columns:
        length = F.length(text).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = F.when(text != F.col("text"), length).otherwise(
            F.col("n_chars")
        )
    return docs.withColumns(updates)
