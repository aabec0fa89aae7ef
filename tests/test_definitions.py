"""Compare every job that has an exact result against its reference SQL definition."""

import pytest

from staywatch.cli import find_jobs
from staywatch.definitions import list_definitions, load_definition
from tests.compare import assert_matches_sql, assert_same_table, run_sql

JOBS = find_jobs()
EXACT_JOBS = [name for name in list_definitions() if name in JOBS]


@pytest.fixture(scope="module")
def outcomes(run_selected_jobs, odd_source):
    return run_selected_jobs(odd_source)


@pytest.mark.parametrize("job", EXACT_JOBS)
def test_job_matches_reference_sql_on_edge_cases(outcomes, odd_source, job):
    assert_same_table(outcomes[job].result(), run_sql(load_definition(job), odd_source))


@pytest.mark.parametrize(
    "name", ["matched_cases", "labelled_bookings", "encoded_features"]
)
def test_table_matches_reference_sql_on_sample_data(spark, data_dir, name):
    source = str(data_dir / "sf0.01")
    assert_matches_sql(JOBS[name](spark, source), load_definition(name), source)
