"""Test that job results are unchanged when tasks fail after producing output and are retried."""

import multiprocessing
from concurrent.futures import ProcessPoolExecutor

from pyspark import TaskContext

from staywatch.llm import jobs
from staywatch.session import create_session
from tests.llm.corpora import to_multiset

JOBS = (jobs.repeated_passages, jobs.archived_pages, jobs.tokenized_documents)


def run_with_lost_attempts(source: str, shared: str):
    """Run the jobs with retries enabled, failing each Python task's first attempt after its last batch."""
    options = {"spark.checkpoint.dir": shared, "spark.sql.shuffle.partitions": "2"}
    spark = create_session("local[2, 2]", options)
    spark.sparkContext.setLogLevel("OFF")
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    dataframe_cls.mapInArrow = flaky_map_in_arrow
    results = [to_multiset(job(spark, source)) for job in JOBS]
    jobs.tokenized_documents(spark, source, f"{shared}/tokens")
    return results, len(
        to_multiset(spark.read.parquet(f"{shared}/tokens/manifest"), "file")
    )


def test_task_retries_leave_orphan_files_without_changing_results(
    spark, data_dir, tmp_path
):
    source = str(data_dir / "sf0.001")
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        results, n_manifest_files = pool.submit(
            run_with_lost_attempts, source, str(tmp_path)
        ).result()
    assert results == [to_multiset(job(spark, source)) for job in JOBS]
    assert len(list(tmp_path.glob("tokens/*.tokens"))) == 2 * n_manifest_files > 0
