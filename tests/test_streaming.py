from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from staywatch import TableStore
from staywatch.cli import find_jobs
from staywatch.definitions import list_definitions, load_definition
from staywatch.models.families import Forest
from staywatch.models.registry import StoredModel
from staywatch.plans.examples import is_recent_sql, load_encoded_features
from staywatch.settings import DEFAULT_SETTINGS
from staywatch.streaming import scoring
from tests.compare import assert_matches_sql, assert_same_rows
from tests.samples import edge_case_tables, version, write_sources


def crash_before_batch_commit(monkeypatch, run_stream):
    """Fail a stream after its output is published but before Spark commits the micro-batch."""
    original_publish = TableStore.publish

    def publish_and_crash(*args, **kwargs):
        original_publish(*args, **kwargs)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(TableStore, "publish", publish_and_crash)
        run_stream()


@pytest.mark.parametrize(
    "name", [name for name in list_definitions() if name.startswith("stream_")]
)
def test_stream_matches_sql_after_unordered_batches_and_crash(
    spark, tmp_path, monkeypatch, name
):
    tables = edge_case_tables()
    source = write_sources(tmp_path / "in", client_master=tables.pop("client_master"))

    def ingest_batch(batch_index):
        write_sources(
            source, **{table: rows[batch_index::3] for table, rows in tables.items()}
        )
        return find_jobs()[name](spark, source, str(tmp_path / "out"))

    ingest_batch(0)
    crash_before_batch_commit(monkeypatch, lambda: ingest_batch(1))
    assert_matches_sql(ingest_batch(2), load_definition(name), source)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_stream_supports_single_file_source(spark, data_dir):
    source = str(data_dir / "sf0.001")
    job_name = "stream_login_history"
    assert_matches_sql(
        find_jobs()[job_name](spark, source), load_definition(job_name), source
    )


def test_stream_scores_rows_exactly_once_and_matches_batch(
    spark, tmp_path, store, monkeypatch
):
    def run_stream():
        return scoring.stream_forest_scores(
            spark, source, store.root, forest=Forest(trees=5)
        )

    source = write_sources(tmp_path / "in", **edge_case_tables())
    initial_count = run_stream().count()
    model_manifest = store.require(scoring.STREAM_MODEL)
    new_rows = [
        version(f"new{n}", booking_ts=datetime(2024, 8, 2), client_ip=str(n))
        for n in range(9)
    ]
    write_sources(source, booking_log=new_rows)
    crash_before_batch_commit(monkeypatch, run_stream)

    recent_df = load_encoded_features(spark, source, DEFAULT_SETTINGS).filter(
        is_recent_sql(DEFAULT_SETTINGS)
    )
    batch_scores_df = StoredModel.load(store, scoring.STREAM_MODEL).score(recent_df)
    columns = [
        "booking_ref",
        "booking_ts",
        "is_fraud",
        "score",
        "score > 0.45 AS alert",
    ]
    scores_df = run_stream()
    assert_same_rows(scores_df, batch_scores_df.selectExpr(*columns))
    assert (
        scores_df.count() == initial_count + 9
        and store.require(scoring.STREAM_MODEL) == model_manifest
    )
