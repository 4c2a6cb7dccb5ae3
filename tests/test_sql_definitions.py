"""Test that every job expressible in SQL returns the same result as its SQL definition."""

from functools import partial

import pytest

from tallyward.catalog import JOBS
from tallyward.parallel import run_concurrently
from tallyward.sql_definitions import resolve_definition, library_statements
from tests.support.compare import assert_matches_sql

# The claims merge definition spans two job runs, so it is tested in test_silver.py instead.
JOBS_WITH_SQL = [
    name
    for name in JOBS
    if name in library_statements() and name != "silver_claims_merge"
]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_sample_and_edge_case_tables(
    name, spark, skewed_spark, sample_tables, odd_folder
):
    def assert_job_matches_sql(session, raw_dir):
        assert_matches_sql(
            JOBS[name](session, raw_dir), resolve_definition(name), raw_dir
        )

    cases = [(spark, str(sample_tables / "sf0.001")), (skewed_spark, odd_folder)]
    run_concurrently(spark, [partial(assert_job_matches_sql, *case) for case in cases])
