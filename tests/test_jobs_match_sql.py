"""Check that every job with an exact result matches the schema and rows of its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from bankloom.jobs import sql
from bankloom.jobs.catalog import JOBS
from tests.comparing import assert_rows_equal, run_sql


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected jobs concurrently, since each uses only one core on small tables."""
    # Disable broadcast joins for the edge-case dataset to exercise the plans used for large tables.
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def run_job(job, dataset, data_dir):
        result_df = JOBS[job](
            no_broadcast_session if dataset == "awkward_dir" else spark, data_dir
        )
        return result_df.dtypes, result_df.collect()

    tests = [item for item in request.session.items if item.module is request.module]
    cases = [
        (test.callspec.params["job"], test.callspec.params["tables"]) for test in tests
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        case: pool.submit(run_job, *case, request.getfixturevalue(case[1]))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", [job for job in JOBS if sql.has_statement(job)])
@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_job_matches_reference_sql(request, results, job, tables):
    data_dir = request.getfixturevalue(tables)
    expected_columns, expected_rows = run_sql(sql.load_statement(job), data_dir)
    columns, rows = results[job, tables].result()
    assert columns == expected_columns
    assert_rows_equal(rows, expected_rows)
