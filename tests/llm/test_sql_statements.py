"""Tests that each corpus job with a reference SQL statement returns the same result as it."""

import pytest

from riskloom.llm import queries
from riskloom.llm.statements import sql_statement
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    "job",
    [
        queries.benchmark_decontamination,
        queries.suffix_array_dedup,
        queries.threshold_top_k,
        queries.near_dedup,
    ],
)
def test_job_matches_reference_sql(spark, small_data, job):
    assert_matches_sql(job(spark, small_data), sql_statement(job.__name__), small_data)
