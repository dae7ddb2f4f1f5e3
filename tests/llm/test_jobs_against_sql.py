"""Tests that jobs with an equivalent SQL query match the result of running that query in DuckDB."""

import pytest

from rowmend.llm import jobs
from rowmend.plans.registry import load_equivalent_sql
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    "job",
    [
        jobs.archive_pages,
        jobs.group_near_duplicates,
        jobs.find_benchmark_passages,
        jobs.cut_repeated_passages,
    ],
)
def test_job_matches_equivalent_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), load_equivalent_sql(job), data_dir)
