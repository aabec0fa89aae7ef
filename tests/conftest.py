from __future__ import annotations

import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from staywatch.cli import find_jobs
from staywatch.operators import running
from staywatch.session import create_session
from staywatch.sources.store import TableStore
from tests.samples import edge_case_tables, write_sources

TINY_SLICE_ROWS = 3


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with daylight saving time, which must not affect any result.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = create_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("odd"), **edge_case_tables())


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def run_selected_jobs(request, spark):
    """Provide a function that runs the jobs for the module's selected tests and returns their futures.

    Jobs on tiny tables spend most of their time waiting, so running them concurrently is faster.
    """
    jobs = find_jobs()
    tests = [item for item in request.session.items if item.module is request.module]
    job_names = [
        test.callspec.params["job"] for test in tests if "job" in test.fixturenames
    ]

    def run_jobs(source: str) -> dict[str, Future]:
        def run_job(name: str):
            return jobs[name](spark, source).toArrow()

        with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(5) as pool:
            patch.setattr(running, "MIN_SLICE_ROWS", TINY_SLICE_ROWS)
            return {name: pool.submit(run_job, name) for name in job_names}

    return run_jobs


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def tiny_slices(monkeypatch):
    """Lower the minimum slice size so running totals split small inputs as they would large tables."""
    monkeypatch.setattr(running, "MIN_SLICE_ROWS", TINY_SLICE_ROWS)
