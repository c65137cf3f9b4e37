"""Tests that every job with a reference SQL query matches that query's output in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallylake import plain_sql
from tallylake.directory import discover_queries
from tests.support import assert_same_rows, connect_duckdb

JOBS = discover_queries()
JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if name in plain_sql.names()]


@pytest.fixture(scope="module")
def folders(sample, awkward):
    return {"sample": sample, "awkward": awkward}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future per selected test case. Jobs run concurrently because each leaves most cores idle."""

    def run_job(tables: str, name: str):
        result_df = JOBS[name](spark, folders[tables])
        return result_df.columns, result_df.collect()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["tables"], case["name"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_job_matches_reference_sql(results, folders, tables, name):
    columns, rows = results[tables, name].result()
    with connect_duckdb(folders[tables]) as conn:
        expected = conn.sql(plain_sql.build_statement(name))
        assert columns == expected.columns
        assert_same_rows(rows, expected.fetchall())
