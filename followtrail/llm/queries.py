"""Queries that run the corpus operators on the full tables in a data directory."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from followtrail.llm.dedup.exact_repeats import remove_repeated_bytes
from followtrail.llm.dedup.jaccard_join import JaccardJoin
from followtrail.llm.mixing import plan_mixture, word_count
from followtrail.llm.packing.sequences import pack_pieces
from followtrail.llm.recipe import (
    SEQUENCE_LENGTH,
    is_held_out,
    mixture_options,
    fit_quality_model,
    build_sequence_pieces,
)
from followtrail.llm.search.adaptive_index import AdaptiveIndex
from followtrail.llm.search.voronoi_join import exact_top_k
from followtrail.llm.sharding import assign_shards, shard_for_key
from followtrail.llm.tables import DOCUMENTS, EMBEDDINGS, PAGES
from followtrail.llm.warc.pages import archive_pages, restore_pages, sha1_base32
from followtrail.sources.datasets import load
from followtrail.sources.scratch import materialize, scratch_location


def _utf8(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's sequence and offset, with a checksum of its token ids."""
    pieces_df = build_sequence_pieces(load(spark, data_dir, DOCUMENTS), tokenizer_dir)
    checksummed_df = pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(materialize(checksummed_df), SEQUENCE_LENGTH)


def document_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 8
) -> DataFrame:
    """Return each document's shard and slot, plus its shard if one more shard were added."""
    manifest_df = load(spark, data_dir, DOCUMENTS).select(
        "doc_id",
        (F.octet_length(_utf8("text")).cast("bigint") + 1).alias("size"),
        F.crc32(_utf8("text")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(manifest_df, num_shards).withColumn(
        "grown_shard", shard_for_key("doc_id", num_shards + 1)
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document adds to the mixture, with its source's size and target."""
    docs_df = load(spark, data_dir, DOCUMENTS)
    sizes_df = materialize(
        docs_df.select("doc_id", "source", word_count("text").alias("size"))
    )
    plan_df = plan_mixture(sizes_df, **mixture_options(F.col("size")))
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    score = fit_quality_model(spark, data_dir).score("text").alias("score")
    docs_df = load(spark, data_dir, DOCUMENTS)
    scored_df = docs_df.select("doc_id", is_held_out().alias("held_out"), score)
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def repeated_bytes(
    spark: SparkSession, data_dir: str, min_bytes: int = 200
) -> DataFrame:
    """Count each document's bytes in long duplicate substrings, and hash the remaining text."""
    num_bytes = F.octet_length(_utf8("text")).cast("bigint")
    return remove_repeated_bytes(load(spark, data_dir, DOCUMENTS), min_bytes).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate connected component and identical-set equivalence class."""
    return JaccardJoin(load(spark, data_dir, DOCUMENTS)).components()


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC files and return each payload's size and digest."""

    def summarize_payload(payload: Column) -> Column:
        return F.struct(
            F.length(payload).cast("bigint").alias("payload_bytes"),
            sha1_base32(payload).alias("payload_digest"),
        )

    location = scratch_location(spark, "archives")
    archive_pages(load(spark, data_dir, PAGES), location, datetime.now(UTC))
    restored_df = restore_pages(spark, location, summarize_payload)
    return restored_df.select("page_id", "content.*", "record_type", "refers_to")


def exact_neighbours(
    spark: SparkSession, data_dir: str, k: int = 5, query_stride: int = 50
) -> DataFrame:
    """Return the exact top-k neighbours by inner product for ids divisible by `query_stride`.

    Embeddings are first quantized to integers in steps of 1/256.
    """

    def quantize(x: Column) -> Column:
        return F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * 256))

    vectors_df = load(spark, data_dir, EMBEDDINGS)
    vectors_df = vectors_df.withColumn("embedding", F.transform("embedding", quantize))
    return exact_top_k(
        vectors_df.filter(F.col("vec_id") % query_stride == 0), vectors_df, k
    )


def approximate_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_stride: int = 20
) -> DataFrame:
    """Index all vectors and return approximate top-k inner products for ids divisible by `query_stride`."""
    vectors_df = load(spark, data_dir, EMBEDDINGS)
    return AdaptiveIndex.build(vectors_df).search(
        vectors_df.filter(F.col("vec_id") % query_stride == 0), k
    )
