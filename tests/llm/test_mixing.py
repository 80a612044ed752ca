"""Tests for source mixing with Pareto order sampling."""

from collections import Counter, defaultdict
from itertools import cycle
from random import Random

import pytest
from pyspark.sql import functions as F

from followtrail.llm.mixing import (
    mix_sources,
    weight_by_name,
    plan_mixture,
    weight_round_robin,
    word_count,
)
from followtrail.llm.queries import source_mixture
from followtrail.llm.tables import DOCUMENTS
from tests.llm.support import plan_uses_python, table, with_conflicting_columns
from tests.support import read_rows, sorted_rows

SIZED_DOCS_SCHEMA = "doc_id bigint, source string, size bigint"


def expected_targets(sizes):
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([3, 1, 2]))
    )
    targets, budget = {}, 1.5 * sum(sizes.values())
    while weights:
        shares = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped = {
            name: 2 * sizes[name] for name in shares if shares[name] > 2 * sizes[name]
        }
        targets |= capped or shares
        budget -= sum(capped.values())
        weights = {
            name: weight for name, weight in weights.items() if name not in targets
        }
    return targets


def assert_meets_targets(rows):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = {
        name: sum(row.size or 0 for row in group) for name, group in by_source.items()
    }
    for name, target in expected_targets(sizes).items():
        group = by_source[name]
        assert all(
            row.source_size == sizes[name] and 0 <= row.copies <= 2 for row in group
        )
        assert group[0].target == pytest.approx(target)
        sampled_size = sum(row.copies * (row.size or 0) for row in group)
        assert (
            abs(sampled_size - target) <= max(row.size or 0 for row in group) / 2 + 1e-6
        )
        assert max(row.copies for row in group) - min(row.copies for row in group) <= 1


def test_edge_case_sources_are_within_half_a_document_of_targets(spark, either_layout):
    rng = Random(0)
    sources = ["hot"] * 6 + ["", "B", "a", "é", "￿", "😀", None]
    rows = [
        (id, rng.choice(sources), rng.choice([0, 1, 7, 7, 50, None]))
        for id in range(900)
    ]
    rows += [(900, "wordless", 0), (901, "one long", 3000), (None, "a", 5)]
    docs = with_conflicting_columns(table(spark, SIZED_DOCS_SCHEMA, rows))
    mixture_plan = plan_mixture(
        docs, weight_round_robin([3, 1, 2]), F.col("size"), scale=1.5
    )
    actual = mixture_plan.collect()
    assert len(actual) == len(rows) and {row.lot for row in actual} == {"mine"}
    assert not plan_uses_python(mixture_plan)
    assert_meets_targets(actual)


def test_inclusion_probability_scales_with_preference_and_is_capped_at_one(spark):
    docs = spark.range(12_000).select(
        F.col("id").alias("doc_id"), F.lit("web").alias("source")
    )
    preference = F.lit([1.0, 4.0, 64.0])[(F.col("doc_id") % 3).cast("int")]
    mixture_plan = plan_mixture(
        docs, weight_by_name({"web": 1}), F.lit(10), scale=0.5, preference=preference
    )
    sampled_counts = Counter(
        row.doc_id % 3 for row in mixture_plan.filter("copies = 1").collect()
    )
    assert sampled_counts.total() == 6000 and sampled_counts[2] == 4000
    assert sampled_counts[0] == pytest.approx(400, rel=0.15)


def test_mix_sources_preserves_schema_and_is_deterministic(spark):
    rows = [(id, "ab"[id % 2], "three little\twords") for id in range(40)]
    rows += [
        (40, "unwanted", "x"),
        (41, None, None),
        (42, "a", ""),
        *[(43, None, "twice")] * 2,
    ]
    docs = with_conflicting_columns(
        table(spark, "doc_id bigint, source string, text string", rows)
    )
    docs = docs.withColumn("copies", F.lit("mine"))
    weight_fn = weight_by_name({"a": 3, "b": 1, None: 1})
    mixed = mix_sources(docs, weight_fn, word_count("text"))
    assert mixed.dtypes == docs.dtypes
    actual = sorted_rows(mixed, "doc_id", "source", "text")
    counts = Counter(source for _, source, text in actual if text)
    assert counts == {"a": 30, "b": 10, None: 4}
    repartitioned_mix = mix_sources(docs.repartition(7), weight_fn, word_count("text"))
    assert sorted_rows(repartitioned_mix, "doc_id", "source", "text") == actual


def test_empty_table(spark):
    assert (
        mix_sources(
            table(spark, SIZED_DOCS_SCHEMA, []), weight_round_robin([1]), F.col("size")
        ).count()
        == 0
    )


def test_sample_corpus(spark, sample_dir):
    rows = source_mixture(spark, str(sample_dir)).collect()
    sizes = {
        row[0]: len(row[1].encode().split()) for row in read_rows(sample_dir, DOCUMENTS)
    }
    assert {row.doc_id: row.size for row in rows} == sizes
    assert all(row.taken == row.copies * row.size for row in rows)
    assert_meets_targets(rows)
