"""Archive web pages as WARC records with payload deduplication, and restore them."""

from __future__ import annotations

import string
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from followtrail.llm.common.rows import deduplicate_by_id
from followtrail.llm.warc.source import read_warc, write_warc
from followtrail.operators.skew import salted_join
from followtrail.sources.scratch import materialize

PAGE_ID_FIELD = "Page-ID"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEAD_TEMPLATE = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)


def sha1_base32(payload: Column | str) -> Column:
    """Return the SHA-1 digest in Base32 (RFC 4648), the conventional WARC digest encoding."""

    def hex_to_base32(digest: Column) -> Column:
        chunks = (
            F.conv(F.substring(digest, start, 10), 16, 32) for start in range(1, 40, 10)
        )
        digits = F.concat(*(F.lpad(chunk, 8, "0") for chunk in chunks))
        letters = string.ascii_uppercase
        return F.translate(digits, string.digits + letters[:22], letters + "234567")

    return F.transform(F.array(F.sha1(payload)), hex_to_base32)[0]


def _record_id(page_id_col: str, digest_col: str, captured_at: datetime) -> Column:
    """Build a name-based UUID, so a revisit can reference its response without a lookup."""
    name = F.concat_ws(
        " ",
        F.col(page_id_col).cast("string"),
        digest_col,
        F.lit(captured_at.isoformat()),
    )
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return F.regexp_replace(F.sha1(name), uuid_pattern, "<urn:uuid:$1-$2-5$3-8$4-$5>")


def _find_duplicate_payloads(pages_df: DataFrame) -> DataFrame:
    """Map each duplicate's `page_id` to its `owner`, the largest page id with the same payload."""
    digest = F.unhex(F.sha2("payload", 256)).alias("hash")
    hashes_df = materialize(pages_df.select("page_id", digest).dropna())
    owners_df = hashes_df.groupBy("hash").agg(
        F.max("page_id").alias("owner"), F.count("*").alias("n")
    )
    duplicates_df = salted_join(
        hashes_df, materialize(owners_df.filter("n > 1")), ["hash"], spread_by="page_id"
    )
    return materialize(
        duplicates_df.filter("page_id < owner").select("page_id", "owner")
    )


def build_page_records(
    pages_df: DataFrame, captured_at: datetime, min_revisit_bytes: int = 0
) -> DataFrame:
    """Build one WARC record per page, with its UTF-8 encoded `html` as the payload.

    When pages share a payload of at least `min_revisit_bytes`, the one with the largest `page_id`
    becomes a response record, and the others become revisit records with no payload.

    A null `html` is treated as empty and a null `url` is omitted. Rows are deduplicated by id,
    keeping the greatest `html`. Rows with a null id become responses that no revisit references.
    Other columns are ignored.
    """
    page_id = F.col("page_id").cast("bigint")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages_df = pages_df.select(page_id, "url", payload.alias("payload"))
    pages_df = deduplicate_by_id(pages_df, "page_id", "payload")
    revisits_df = _find_duplicate_payloads(
        pages_df.filter(F.length("payload") >= min_revisit_bytes)
    )
    is_revisit = F.col("owner").isNotNull()
    fields = {
        PAGE_ID_FIELD: page_id.cast("string"),
        "WARC-Profile": F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
    }
    record_name = F.coalesce(page_id.cast("string"), F.expr("uuid()"))
    return (
        pages_df.join(revisits_df, "page_id", "left")
        .withColumns({"digest": sha1_base32("payload"), "name": record_name})
        .select(
            F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
            _record_id("name", "digest", captured_at).alias("record_id"),
            F.when(is_revisit, _record_id("owner", "digest", captured_at)).alias(
                "refers_to"
            ),
            F.col("url").alias("target_uri"),
            F.lit(captured_at).alias("date"),
            F.concat(F.lit("sha1:"), "digest").alias("payload_digest"),
            F.lit("application/http; msgtype=response").alias("content_type"),
            F.map_from_arrays(F.lit(list(fields)), F.array(*fields.values())).alias(
                "headers"
            ),
            F.format_string(_HTTP_HEAD_TEMPLATE, F.length("payload")).alias(
                "http_head"
            ),
            F.when(~is_revisit, F.col("payload")).alias("payload"),
        )
    )


def archive_pages(
    pages_df: DataFrame,
    location: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    **options,
) -> None:
    """Write the output of `build_page_records` as WARC files.

    Empty input produces a directory with no archives.
    """
    write_warc(
        build_page_records(pages_df, captured_at, min_revisit_bytes),
        location,
        **options,
    )


def restore_pages(
    spark: SparkSession,
    location: str,
    extract: Callable[[Column], Column] = lambda payload: payload,
    **options,
) -> DataFrame:
    """Read each page's `page_id`, `url`, `record_type` and the `content` of its full payload.

    `extract` computes the content once per response, and the result is joined to its revisits. For
    a revisit, `refers_to` is the page id of its response. Both `refers_to` and `content` are null
    if that response is not found at `location`.
    """

    def read_records(record_type: str, *columns: str) -> DataFrame:
        required_cols = ["record_type", "target_uri", "headers"]
        predicate = F.col("record_type") == record_type
        records_df = read_warc(
            spark, location, *required_cols, *columns, where=predicate, **options
        )
        page_id = (
            F.col("headers")[PAGE_ID_FIELD.lower()].try_cast("bigint").alias("page_id")
        )
        return records_df.select(
            page_id, F.col("target_uri").alias("url"), "record_type", *columns
        )

    content = extract(F.col("payload")).alias("content")
    responses_df = (
        read_records("response", "record_id", "payload")
        .select("*", content)
        .drop("payload")
    )
    revisits_df = read_records("revisit", "refers_to").withColumnRenamed(
        "refers_to", "record_id"
    )
    responses_df = materialize(responses_df)
    revisits_df = materialize(revisits_df)
    originals_df = responses_df.select(
        "record_id", F.col("page_id").alias("refers_to"), "content"
    )
    resolved_df = salted_join(
        revisits_df,
        originals_df,
        ["record_id"],
        "left",
        spread_by=F.struct("page_id", "url"),
    )
    return responses_df.unionByName(resolved_df, allowMissingColumns=True).drop(
        "record_id"
    )
