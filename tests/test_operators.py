"""Tests that skew-safe operators match naive implementations and distribute hot keys across tasks."""

import statistics
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from followtrail.operators import ordered
from followtrail.operators.asof import asof_join
from followtrail.operators.ranks import value_distribution, median, percentile
from followtrail.operators.skew import HOT_GROUP_SETTING, find_hot_groups, salted_join
from followtrail.session import settings
from tests.support import assert_same_rows, sorted_rows

few_examples = hypothesis_settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
keyed_values = st.lists(
    st.tuples(st.sampled_from([1, 1, 1, 2, 3, None]), st.none() | st.integers(-5, 5)),
    min_size=12,
    max_size=60,
)


def table(spark, columns, rows):
    names = columns.split()
    schema = pa.schema(dict.fromkeys(names, pa.int64()))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(names, r)) for r in rows], schema)
    )


def with_ids(pairs):
    return [(id, key, value) for id, (key, value) in enumerate(pairs)]


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with a third of its rows on one key, with AQE and auto-broadcast disabled."""
    overrides = {
        HOT_GROUP_SETTING: "2000",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
    }
    with settings(spark, overrides):
        yield spark.range(60_000).withColumn(
            "key", F.expr("if(id % 3 = 0, 0, id % 1000 + 1)")
        )


def largest_task_share(df):
    partition_sizes = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max(F.hash(*df.columns))
    )
    counts = [row[1] for row in partition_sizes.collect()]
    return max(counts) / sum(counts)


@few_examples
@given(keyed_values)
def test_window_columns_match_naive_implementation(spark, either_layout, pairs):
    rows, expected = with_ids(pairs), []
    for id, key, value in rows:
        group = [(v,) for _, k, v in reversed(rows) if k == key]
        index = sum(k == key and other_id > id for other_id, k, _ in rows)
        preceding, running, all_values = (
            [v for (v,) in group[:end] if v is not None]
            for end in (index, index + 1, None)
        )
        expected.append(
            (id, key, value, index + 1)
            + tuple(f(running) if running else None for f in (sum, min, max))
            + (
                sum(all_values) if all_values else None,
                preceding[-1] if preceding else None,
            )
            + ([None, *group][index], [*group, None][index + 1])
        )
    result = ordered.with_window_columns(
        table(spark, "id key value", rows),
        ["key"],
        [F.desc("id")],
        number=ordered.row_number(),
        sum=ordered.running_sum("value"),
        min=ordered.running_min("value"),
        max=ordered.running_max("value"),
        total=ordered.group_sum("value"),
        known=ordered.last_known("value"),
        before=ordered.previous_row("value"),
        after=ordered.next_row("value"),
    )
    assert sorted_rows(result) == expected


@few_examples
@given(keyed_values)
def test_global_row_numbers_follow_sort_order_without_gaps(spark, split_groups, pairs):
    rows = with_ids(pairs)
    order_by = [F.desc_nulls_first("value"), "id"]
    result = ordered.with_global_row_number(
        table(spark, "id key value", rows), order_by, "position"
    )
    ranked = sorted(rows, key=lambda row: (row[2] is not None, -(row[2] or 0), row[0]))
    assert sorted_rows(result) == [
        (position, *row) for position, row in enumerate(ranked, 1)
    ]


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_matches_nearest_row(spark, either_layout, forward):
    right_rows = [(n % 3 // 2, n * 7 % 20, n) for n in range(30)]
    left_rows = [(key, time) for key in (0, 1, 2) for time in range(-1, 22)]
    sign = -1 if forward else 1
    expected = []
    for key, time in left_rows:
        candidates = [
            (t, v) for k, t, v in right_rows if k == key and sign * t <= sign * time
        ]
        expected.append(
            (
                key,
                time,
                max(candidates, key=lambda c: (sign * c[0], c[1]), default=None),
            )
        )
    inputs = table(spark, "key asked", left_rows), table(
        spark, "key known value", right_rows
    )
    assert (
        sorted_rows(asof_join(*inputs, ["key"], "asked", "known", forward=forward))
        == expected
    )


def test_quantiles_are_exact_and_ignore_nulls(spark, either_layout):
    groups = {1: [5], 2: [1, 2, 2, 9], 3: list(accumulate(range(101))), 4: []}
    rows = [(key, value) for key, values in groups.items() for value in [None, *values]]
    distribution = value_distribution(table(spark, "key value", rows), ["key"], "value")
    result = distribution.groupBy("key").agg(median("value"), percentile("value", 95))
    expected_median = statistics.median(groups[3])
    assert sorted_rows(result) == [
        (1, 5, 5),
        (2, 2, 9),
        (3, expected_median, groups[3][95]),
        (4, None, None),
    ]


def test_only_oversized_groups_are_hot(skewed):
    hot_groups = find_hot_groups(skewed, ["key"])
    assert sorted_rows(
        skewed.filter(hot_groups.includes | (hot_groups.salts > 1))
        .select("key")
        .distinct()
    ) == [(0,)]
    assert find_hot_groups(skewed, ["id"]) is None


def test_window_distributes_hot_group_across_tasks(skewed):
    result = ordered.with_window_columns(
        skewed, ["key"], ["id"], number=ordered.row_number()
    )
    assert largest_task_share(result) < 0.12
    assert result.filter("key = 0 AND number != id / 3 + 1").isEmpty()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_distributes_hot_key_across_tasks(spark, skewed, how):
    lookup = spark.range(0, 1000, 2).selectExpr("id AS key", "-id AS value")
    result = salted_join(skewed, lookup, ["key"], how, spread_by="id")
    assert largest_task_share(result) < 0.12
    assert_same_rows(result, skewed.join(lookup, "key", how))
