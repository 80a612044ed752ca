"""Tests for the WARC data source. All pages and URLs are synthetic."""

import base64
import gzip
import hashlib
from datetime import UTC, datetime
from random import Random

import pytest
from pyspark.sql import datasource as ds
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from followtrail.llm.queries import archived_pages
from followtrail.llm.tables import PAGES
from followtrail.llm.warc.pages import archive_pages, restore_pages
from followtrail.llm.warc.reader import WarcReader
from followtrail.llm.warc.records import CorruptArchiveError, encode_record
from followtrail.llm.warc.source import read_warc, write_warc
from tests.llm.support import table, with_conflicting_columns
from tests.support import read_rows, sorted_rows

CAPTURED = datetime(2024, 5, 1, 12, tzinfo=UTC)
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 4\r\n\r\na: b\r\n\r\n",
    b"WARC/1.0\r\nwarc-type:response\r\nWARC-Target-URI: http://a.example/\r\n"
    b"WARC-Date: 2024-05-01T12:00:00Z\r\nNote: one\r\n two\r\nNote: three\r\n"
    b"Content-Type: application/http\r\nContent-Length: 23\r\n\r\n"
    b"HTTP/1.1 404 No\r\n\r\ngone\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: request\r\nWARC-Target-URI: http://b.example/\r\n"
    b"Content-Length: 90000\r\n\r\n" + Random(0).randbytes(90000) + b"\r\n\r\n",
]


def read_directly(location, schema, filters=(), **options):
    reader = WarcReader(
        {"path": str(location), "pushDownPredicate": "true", **options},
        StructType.fromDDL(schema),
    )
    assert reader.pushFilters(list(filters)) == []
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


@pytest.fixture
def foreign(tmp_path):
    (tmp_path / "a.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS))
    )
    (tmp_path / "unfinished.warc.gz.open").write_bytes(b"half a file")
    return str(tmp_path)


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_edge_case_pages_round_trip(spark, tmp_path, compression):
    nested_record = THIRD_PARTY_RECORDS[1].decode()
    large_html = Random(0).randbytes(10**6).hex()
    pages = [
        (1, None, None),
        (2, "u", ""),
        (3, "ü", "é\x00\r\n\r\n"),
        (4, "u", nested_record),
        (5, "u", large_html),
    ]
    pages += [(None, "u", "same"), *((id, f"u{id}", "same") for id in range(6, 40))]
    input_df = with_conflicting_columns(
        table(spark, PAGES.schema, [*pages, pages[2], (40, "a\r\nb: c", "x")])
    )
    location = str(tmp_path / "with space")
    archive_pages(
        input_df, f"file:{location}", CAPTURED, compression=compression, splitBytes=900
    )
    restored = restore_pages(spark, location, maxPartitionBytes=5000)
    canonical_ids = {1: 2} | {id: 39 for id in range(6, 39)}
    expected = [
        (
            id,
            url,
            "revisit" if id in canonical_ids else "response",
            (html or "").encode(),
            canonical_ids.get(id),
        )
        for id, url, html in [*pages, (40, "a%0D%0Ab: c", "x")]
    ]
    assert sorted_rows(restored) == sorted_rows(expected)
    assert read_warc(spark, location, maxPartitionBytes=5000).rdd.getNumPartitions() > 3
    for path in tmp_path.glob("*/*.gz"):
        assert gzip.decompress(path.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: re"
        )


def test_reads_and_rewrites_third_party_archives(spark, foreign, tmp_path_factory):
    responses = read_warc(spark, foreign, where="record_type = 'response'")
    copy_dir = str(tmp_path_factory.mktemp("copy"))
    write_warc(responses.withColumn("record_id", F.lit("<urn:example:1>")), copy_dir)
    for records in (responses, read_warc(spark, copy_dir)):
        result = records.select(
            "http_status", "payload", "headers.note", F.unix_seconds("date")
        )
        assert (
            sorted_rows(result.collect())
            == [(404, b"gone", "one two, three", CAPTURED.timestamp())] * 2
        )


@pytest.mark.parametrize(
    ("condition", "kinds"),
    [
        (
            "record_type IN ('request', 'warcinfo') AND content_length < 10",
            ["warcinfo"],
        ),
        ("target_uri NOT LIKE 'http://a.%'", ["request"]),
        (
            "NOT target_uri <=> 'http://a.example/' AND length(payload) = 4",
            ["warcinfo"],
        ),
    ],
)
def test_predicate_pushdown_follows_sql_semantics(spark, foreign, condition, kinds):
    result = read_warc(spark, foreign, where=condition).select("record_type")
    assert (
        "PushedFilters: []"
        not in result._jdf.queryExecution().executedPlan().toString()
    )
    assert sorted_rows(result) == sorted_rows(zip(kinds * 2))


def test_filter_does_not_affect_other_queries_on_same_dataframe(spark, foreign):
    records = read_warc(spark, foreign)
    requests, non_requests = (
        records.filter(f"record_type {operator} 'request'") for operator in ("=", "!=")
    )
    assert (
        requests.count(),
        records.count(),
        requests.union(non_requests).count(),
    ) == (2, 6, 6)


def test_filtered_or_pruned_payloads_are_not_decoded(spark, tmp_path):
    corrupt_record = bytearray(
        encode_record([("WARC-Type", "resource")], Random(0).randbytes(9000), 3)
    )
    corrupt_record[5000] ^= 0xFF
    path = tmp_path / "a.warc.gz"
    path.write_bytes(
        corrupt_record + encode_record([("WARC-Type", "metadata")], b"fine", 3)
    )
    schema = "record_type string, payload binary"
    metadata_filter = ds.EqualTo(("record_type",), "metadata")
    assert read_directly(path, schema, [metadata_filter]) == [("metadata", b"fine")]
    assert read_directly(path, "record_type string") == [("resource",), ("metadata",)]
    with pytest.raises(CorruptArchiveError, match="a.warc.gz"):
        read_directly(path, schema)


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_truncated_files_raise_unless_ignoring_corrupt_files(spark, tmp_path, pack):
    (tmp_path / "a.warc").write_bytes(b"".join(map(pack, THIRD_PARTY_RECORDS))[:-500])
    with pytest.raises(CorruptArchiveError, match="cut short"):
        read_directly(tmp_path, "payload binary")
    assert read_directly(tmp_path, "payload binary", ignoreCorruptFiles="true") == [
        (b"a: b",),
        (b"gone",),
    ]


def test_empty_table(spark, tmp_path):
    archive_pages(table(spark, PAGES.schema, []), str(tmp_path / "new"), CAPTURED)
    assert restore_pages(spark, str(tmp_path / "new")).count() == 0


def test_sample_pages(spark, sample_dir):
    pages = [
        (id, html.encode()) for id, _, html in sorted(read_rows(sample_dir, PAGES))
    ]
    canonical_ids = {payload: id for id, payload in pages}
    expected = []
    for id, payload in pages:
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        dedup_fields = (
            ("response", None)
            if canonical_ids[payload] == id
            else ("revisit", canonical_ids[payload])
        )
        expected.append((id, len(payload), digest, *dedup_fields))
    assert sorted_rows(archived_pages(spark, str(sample_dir))) == expected
