"""Check that each job with a reference SQL query matches DuckDB's result for that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pricebook.jobs import all_jobs
from pricebook.operators.scans import BLOCK_ROWS_SETTING
from pricebook.schemas import INPUT_TABLES
from tests.support.tables import (
    assert_matches_sql,
    sql_file,
    collect_row_counts,
    write_tables,
)

ALL_JOBS = list(all_jobs().values())
JOBS_WITH_SQL = [job for job in ALL_JOBS if sql_file(job).exists()]

LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/Regina",
    BLOCK_ROWS_SETTING: "8",
}


def run_selected_jobs(request, spark, data_dir):
    """Run the jobs for the selected tests that use the calling fixture and return completed futures keyed by job.

    Jobs run concurrently because each one uses only a single core on small tables.
    """
    jobs = [
        test.callspec.params["job"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            job: pool.submit(lambda job=job: job(spark, data_dir).toArrow())
            for job in jobs
        }


@pytest.fixture(scope="module")
def realistic_runs(request, spark, sample_dir):
    return run_selected_jobs(request, spark, sample_dir)


@pytest.fixture(scope="module")
def empty_runs(request, spark, tmp_path_factory):
    empty_dir = write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(INPUT_TABLES, [])
    )
    return run_selected_jobs(request, spark, empty_dir)


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql_on_sample_data(realistic_runs, sample_dir, job):
    assert_matches_sql(job, realistic_runs[job].result(), sample_dir)


@pytest.mark.parametrize("job", ALL_JOBS)
def test_empty_input_returns_no_rows_except_rollup_grand_total(empty_runs, job):
    expected = (
        {("all", "", "", 0, 0, 0, None, None, None, None): 1}
        if job.__name__ == "hierarchy_rollup"
        else {}
    )
    assert collect_row_counts(empty_runs[job].result().to_pylist()) == expected
