from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from staywatch import Sources
from staywatch.plans.build import feature_tables_rebuild
from staywatch.sources import store as store_module
from staywatch.sources.footers import select_file_per_schema
from staywatch.sources.schemas import SchemaError, conform_to_schema
from staywatch.sources.workspace import (
    get_checkpoint_folder,
    short_lived_tables,
    staged,
)
from tests.samples import version, write_sources


def make_key_value_df(spark, *rows):
    return spark.createDataFrame(rows, "key string, value int")


def test_conform_to_schema_ignores_case_and_drops_extra_columns(spark):
    df = spark.sql(
        "SELECT 1 AS extra, current_date() AS Created_Date, 'a' AS BOOKING_REF"
    )
    assert conform_to_schema(df, "fraud_cases").columns == [
        "booking_ref",
        "created_date",
    ]


def test_schema_error_lists_every_invalid_column(spark):
    expected_message = "booking_ref is int, not string; created_date is missing"
    with pytest.raises(SchemaError, match=expected_message):
        conform_to_schema(spark.sql("SELECT 1 AS booking_ref"), "fraud_cases")


def test_missing_column_raises_instead_of_reading_nulls(spark, tmp_path):
    spark.sql("SELECT 'a' AS booking_ref").write.parquet(
        str(tmp_path / "fraud_cases.parquet")
    )
    with pytest.raises(SchemaError, match="created_date is missing"):
        Sources.at(spark, str(tmp_path))["fraud_cases"]


@pytest.mark.parametrize("name", ["!first.parquet", "~last.parquet"])
@pytest.mark.parametrize("problem", ["missing", "string, not bigint"])
def test_one_invalid_file_fails_build_before_any_write(
    spark, tmp_path, store, name, problem
):
    source = write_sources(tmp_path / "raw data", booking_log=[version("a")])
    Sources.at(spark, source).verify(["booking_log"])
    log_path = Path(source, "booking_log.parquet")
    invalid_table = pq.read_table(log_path).drop_columns("lead_time_days")
    if problem != "missing":
        invalid_table = invalid_table.append_column("lead_time_days", pa.array(["5"]))
    pq.write_table(invalid_table, log_path / name)
    with pytest.raises(SchemaError, match=f"lead_time_days is {problem} in .*{name}"):
        feature_tables_rebuild(spark, source, store.root)
    assert not Path(store.root).exists()


def test_selects_one_file_per_distinct_schema(spark, tmp_path):
    for _ in range(3):
        source = write_sources(tmp_path / "raw data")
    assert len(select_file_per_schema(spark, f"{source}/booking_log.parquet")) == 1


def test_declared_column_can_be_partition_column(spark, tmp_path):
    cases_df = spark.sql("SELECT 'a' AS booking_ref, DATE '2024-01-02' AS created_date")
    cases_df.write.partitionBy("created_date").parquet(
        str(tmp_path / "fraud_cases.parquet")
    )
    assert (
        Sources.at(spark, str(tmp_path))["fraud_cases"].collect() == cases_df.collect()
    )


def test_missing_source_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="login_events.parquet"):
        Sources.at(spark, str(tmp_path))["login_events"]


def test_sources_can_be_catalog_tables(spark, odd_source):
    cases_df = Sources.at(spark, odd_source)["fraud_cases"]
    cases_df.createOrReplaceGlobalTempView("fraud_cases")
    assert (
        Sources.in_catalog(spark, "global_temp")["fraud_cases"].count()
        == cases_df.count()
    )


def test_staged_data_is_written_to_checkpoint_dir(spark):
    files = staged(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_temporary_tables_are_deleted_and_staged_tables_persist(spark):
    with short_lived_tables(spark) as stage:
        temp_df = stage(spark.range(3).repartition(2))
        [file, *_], staged_df = temp_df.inputFiles(), staged(temp_df)
        assert Path(file.removeprefix("file:")).exists()
    assert not Path(file.removeprefix("file:")).exists() and staged_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_replace_keeps_previous_snapshot_readable(spark, store):
    previous_df = store.replace("t", make_key_value_df(spark, ("a", 1)))
    store.replace("t", make_key_value_df(spark, ("b", 2)))
    assert store.read("t").collect() == [("b", 2)]
    assert previous_df.collect() == [("a", 1)]
    (superseded_path,) = store.superseded("t")
    assert Path(superseded_path).name in previous_df.inputFiles()[0]


def test_failed_write_leaves_table_unchanged(spark, store):
    failing_df = spark.range(9).selectExpr(
        "'x' AS key", "INT(raise_error('disk full')) AS value"
    )
    with pytest.raises(Exception, match="disk full"):
        store.replace("t", failing_df)
    with pytest.raises(FileNotFoundError):
        store.read("t")
    store.replace("t", make_key_value_df(spark, ("a", 1)))
    with pytest.raises(Exception, match="disk full"):
        store.replace("t", failing_df)
    assert store.read("t").collect() == [("a", 1)]


def test_upserts_and_appends_survive_compaction(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PARTS", 3)
    latest_by_key, appended_rows = {}, []
    for batch in range(5):
        rows = [(None, batch), (f"k{batch % 3}", batch)]
        latest_by_key.update(rows)
        appended_rows += rows
        store.upsert("latest", make_key_value_df(spark, *rows), ["key"])
        store.append("everything", make_key_value_df(spark, *rows))
        assert sorted(
            store.read("latest").collect(), key=lambda row: row.key or ""
        ) == sorted(latest_by_key.items(), key=lambda item: item[0] or "")
    assert store.read("everything").count() == len(appended_rows)
    assert (
        len(store.require("latest").parts)
        == len(store.require("everything").parts)
        == 2
    )


def test_small_upserts_do_not_rewrite_large_table(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PARTS", 3)
    store.replace(
        "t", spark.range(50_000).selectExpr("STRING(id) AS key", "0 AS value")
    )
    (base_part,) = store.require("t").parts
    for batch in range(1, 6):
        store.upsert(
            "t", make_key_value_df(spark, ("0", batch), (str(batch), -batch)), ["key"]
        )
    parts = store.require("t").parts
    df = store.read("t")
    assert parts[0] == base_part and len(parts) <= 3 and df.count() == 50_000
    assert dict(df.filter("value != 0").collect()) == {"0": 5} | {
        str(n): -n for n in range(1, 6)
    }


def test_write_conflict_retries_against_latest_version(spark, store, monkeypatch):
    store.append("t", spark.range(1))
    stale, read_manifest = [None], store.manifest
    monkeypatch.setattr(
        store, "manifest", lambda t: stale.pop() if stale else read_manifest(t)
    )
    store.append("t", spark.range(1))
    assert store.read("t").count() == 2


def test_append_rejects_schema_mismatch(spark, store):
    store.append("t", make_key_value_df(spark))
    with pytest.raises(ValueError, match="is stored as"):
        store.append("t", spark.range(1))


def test_append_after_upsert_is_rejected(spark, store):
    store.replace("t", make_key_value_df(spark, ("a", 1)))
    store.upsert("t", make_key_value_df(spark, ("a", 2)), ["key"])
    with pytest.raises(ValueError, match="combined by key"):
        store.append("t", make_key_value_df(spark, ("b", 3)))


def test_sql_resolves_table_names_case_insensitively(spark, store):
    store.replace("totals", make_key_value_df(spark, ("a", 1), ("b", 2)))
    assert store.sql("SELECT sum(VALUE) FROM Totals", ["totals"]).first()[0] == 3
