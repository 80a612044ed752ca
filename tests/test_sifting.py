"""Tests that rows are prefiltered by key without shuffling or copying unrelated rows."""

from pyspark.sql import functions as F

from followtrail.ingest.snapshots import compare_with_history
from followtrail.operators import keyed
from followtrail.sources import scratch
from followtrail.sources.tables import PROFILES
from tests.support import sorted_rows


def make_snapshots(ids_df, full_name):
    null_columns = {
        column: F.lit(None).cast(dtype) for column, dtype in PROFILES.types.items()
    }
    return ids_df.withColumns(
        null_columns | {"id": F.col("id"), "full_name": full_name}
    )


def test_comparison_does_not_materialize_unrelated_history_in_id_range(
    spark, split_groups, monkeypatch
):
    written_counts = []
    original_write = scratch._store

    def write_spy(df, location, compression):
        original_write(df, location, compression)
        written_counts.append(spark.read.parquet(location).count())

    monkeypatch.setattr(scratch, "_store", write_spy)
    history = make_snapshots(spark.range(5001), F.lit("old"))
    rebuilt = make_snapshots(
        spark.range(0, 10_001, 5000), F.expr("if(id = 0, 'old', 'new')")
    )
    actions = dict(
        compare_with_history(rebuilt, history).select("id", "action").collect()
    )
    assert actions == {0: "unchanged", 5000: "corrected", 10_000: "inserted"}
    assert sum(written_counts) < 100


def test_key_filtering_handles_duplicate_null_and_narrower_type_keys(
    spark, split_groups
):
    ids = [*range(2000), 3, 4, None]
    df = spark.createDataFrame([(id,) for id in ids], "id bigint")
    keys = spark.createDataFrame(
        [(id,) for id in [*range(0, 300, 3), 3, None]], "id int"
    )
    assert keyed.near_keys(df, keys).count() < 150
    expected = [(id,) for id in ids if id not in range(0, 300, 3)]
    assert sorted_rows(keyed.anti_join_keys(df, keys), "id") == sorted_rows(expected)
