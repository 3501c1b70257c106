"""Check that every job with a SQL equivalent matches that query's result in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import LARGE_TABLE_CONF, assert_matches_sql, settings
from weighbridge.cli import discover_jobs
from weighbridge.sql_text import has_sql

JOBS_WITH_SQL = [job for job in discover_jobs().values() if has_sql(job)]
JOBS_WITHOUT_SQL = [job for job in discover_jobs().values() if not has_sql(job)]


def name_of(job):
    return job.__name__


@pytest.fixture(scope="module")
def comparisons(spark, request, data, awkward_data, empty_data):
    """Return a future per selected comparison. They run concurrently, since one small job leaves most cores idle."""
    data_dirs = {"data": data, "awkward_data": awkward_data, "empty_data": empty_data}

    def compare(job, tables):
        assert_matches_sql(job(spark, data_dirs[tables]), job, data_dirs[tables])

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            (case["job"], case["tables"]): pool.submit(compare, **case)
            for case in selected_cases
        }


@pytest.fixture(scope="module")
def comparisons_at_scale(spark, request, awkward_data):
    def compare(job):
        assert_matches_sql(job(spark, awkward_data), job, awkward_data)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons_at_scale" in item.fixturenames
    ]
    with settings(spark, LARGE_TABLE_CONF), ThreadPoolExecutor(6) as pool:
        return {case["job"]: pool.submit(compare, **case) for case in selected_cases}


@pytest.mark.parametrize("job", JOBS_WITHOUT_SQL, ids=name_of)
def test_models_and_sketches_return_no_estimates_for_empty_tables(
    spark, empty_data, job
):
    assert not [
        value
        for row in job(spark, empty_data).collect()
        for value in row
        if isinstance(value, float)
    ]
