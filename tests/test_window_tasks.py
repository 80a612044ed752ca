"""Window operators balance large tables across tasks by row count."""

from pyspark.sql import functions as F

from followtrail.operators.ordered import with_window_columns, previous_row, row_number
from followtrail.operators.skew import HOT_GROUP_SETTING
from followtrail.session import settings


def test_window_partition_size_is_bounded_for_skewed_keys(spark):
    key = F.when(F.col("id") < 4000, -1).otherwise(F.floor(F.col("id") / 4))
    df = spark.range(10_000).withColumn("key", key)
    with settings(
        spark, {HOT_GROUP_SETTING: "100", "spark.followtrail.windowTaskRows": "400"}
    ):
        result_df = with_window_columns(
            df, ["key"], ["id"], nth=row_number(), before=previous_row("id")
        )
        partitions = result_df.select("id", "nth", "before.id").rdd.glom().collect()
    assert max(map(len, partitions)) <= 600
    offsets_in_group = [id if id < 4000 else id % 4 for id in range(10_000)]
    expected = [
        (id, n + 1, id - 1 if n else None) for id, n in enumerate(offsets_in_group)
    ]
    assert (
        sorted(tuple(row) for partition in partitions for row in partition) == expected
    )
