"""Tests for the helpers shared by the corpus operators."""

import pytest
from pyspark.sql import functions as F

from followtrail.llm.common.layout import sample_fixed_size
from followtrail.llm.common.rows import join_annotations
from followtrail.session import settings
from followtrail.sources.scratch import materialize
from tests.llm.support import make_documents
from tests.support import sorted_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize("limit", ["-1", "8k"], ids=["nothing fits", "the bitmap fits"])
def test_join_annotations_matches_standard_join(spark, how, limit):
    ids = [None, -(2**63), 2**63 - 1, *range(-500, 500)]
    docs = make_documents(spark, ((id, "text") for id in ids))
    annotation = F.sha2(F.col("doc_id").cast("string"), 512).alias("note")
    annotations = materialize(
        docs.filter("doc_id % 3 != 0").select("doc_id", annotation)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        actual = join_annotations(docs, annotations, how)
        expected = docs.join(annotations, "doc_id", how)
        assert ("getbit" in actual._jdf.queryExecution().toString()) == (limit == "8k")
        assert sorted_rows(actual.collect()) == sorted_rows(expected.collect())


def test_sample_has_fixed_size_and_is_independent_of_partitioning(spark):
    samples = [
        sample_fixed_size(spark.range(0, 50_000, 1, n), "id", 40, 50_000).collect()
        for n in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 40
    assert sample_fixed_size(spark.range(30), "id", 40, 30).count() == 30
