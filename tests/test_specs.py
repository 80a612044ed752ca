"""Tests that queries match their SQL specs on sample, edge-case and empty tables."""

import pytest

from followtrail.plans.catalog import QUERIES, STEPS
from followtrail.specs import has_spec
from tests.support import assert_matches_spec, run_spec

QUERIES_AND_STEPS = QUERIES | STEPS


@pytest.mark.parametrize("name", [name for name in QUERIES if has_spec(name)])
def test_matches_spec_on_sample_tables(spark, sample_dir, name):
    assert_matches_spec(QUERIES[name](spark, str(sample_dir)), name, sample_dir)


@pytest.mark.usefixtures("split_groups")
@pytest.mark.parametrize("name", [name for name in QUERIES_AND_STEPS if has_spec(name)])
def test_matches_spec_on_edge_case_tables_with_split_groups(spark, odd_dir, name):
    assert run_spec(name, odd_dir), "the odd tables give this query nothing to find"
    assert_matches_spec(QUERIES_AND_STEPS[name](spark, str(odd_dir)), name, odd_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(spark, empty_dir, name):
    result = QUERIES[name](spark, str(empty_dir))
    if has_spec(name):
        assert_matches_spec(result, name, empty_dir)
    else:
        assert result.collect() == []
