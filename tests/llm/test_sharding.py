"""Tests for sharding with jump consistent hashing."""

import zlib
from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from followtrail.llm.queries import document_shards
from followtrail.llm.sharding import (
    assign_shards,
    jump_hash,
    find_shard_moves,
    write_shards,
)
from followtrail.llm.tables import DOCUMENTS
from followtrail.session import settings
from tests.llm.support import make_documents, plan_uses_python, table
from tests.support import read_rows, sorted_rows


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    counts = Counter(row.shard for row in rows)
    assignments = sorted((row.shard, row.slot) for row in rows)
    assert assignments == [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]


def test_jump_hash_matches_reference_implementation(spark):
    rng = Random(0)
    shard_counts = [1, 2, 8, 1000, 2**31 - 1]
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(300)),
    ]
    shard_columns = [jump_hash(F.col("key"), count) for count in shard_counts]
    result = (
        table(spark, "key bigint", zip(keys))
        .select("key", *shard_columns)
        .toDF(*"abcdef")
    )
    assert sorted_rows(result) == sorted_rows(
        (k, *(reference_jump_hash(k, n) for n in shard_counts)) for k in keys
    )
    with pytest.raises(ValueError):
        jump_hash(F.col("key"), 0)


def test_adding_shards_moves_keys_proportionally_and_only_to_new_shards(spark):
    moves = find_shard_moves(spark.range(20_000), 8, 10, key="id").collect()
    assert {row.new_shard for row in moves} == {8, 9}
    assert all(
        400 < count < 600 for count in Counter(row.shard for row in moves).values()
    )


def test_sharding_null_and_duplicate_keys_is_independent_of_partitioning(spark):
    docs = make_documents(
        spark, [(None, "a"), (None, None), *[(5, "")] * 3, *enumerate("x" * 99)]
    )
    sharded = assign_shards(docs.withColumn("slot", F.lit("old")), 3)
    rows = sharded.collect()
    assert len(rows) == 104 and not plan_uses_python(sharded)
    assert_contiguous_slots(rows)
    assert len({(row.doc_id, row.shard) for row in rows}) == 100
    assert {row.cell for row in rows} == {"mine"}
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        repartitioned_rows = sorted_rows(
            assign_shards(docs.repartition(5), 3), "doc_id", "shard", "slot"
        )
    assert repartitioned_rows == sorted_rows(
        (row.doc_id, row.shard, row.slot) for row in rows
    )
    assert assign_shards(make_documents(spark, []), 3).count() == 0


def test_shard_files_contain_contiguous_slots(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(500), 2, key="id"), str(tmp_path / "out"), 40
    )
    slots_per_file = [
        pq.read_table(path)["slot"].to_pylist()
        for path in tmp_path.glob("out/*/*.parquet")
    ]
    assert sum(map(len, slots_per_file)) == 500
    for slots in slots_per_file:
        assert slots[0] % 40 == 0 and slots == list(
            range(slots[0], slots[0] + len(slots))
        )


def test_sample_corpus(spark, sample_dir):
    rows = document_shards(spark, str(sample_dir)).collect()
    texts = {row[0]: row[1].encode() for row in read_rows(sample_dir, DOCUMENTS)}
    expected = (
        (id, len(text) + 1, zlib.crc32(text), "key") for id, text in texts.items()
    )
    assert sorted_rows(row[:4] for row in rows) == sorted_rows(expected)
    assert all(row.grown_shard in (row.shard, 8) for row in rows)
    assert_contiguous_slots(rows)
