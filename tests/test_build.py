from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from staywatch import Sources
from staywatch.definitions import load_definition
from staywatch.models.families import Forest
from staywatch.models.registry import StoredModel
from staywatch.plans.build import (
    STAGES,
    BuildError,
    Stage,
    build_tables,
    feature_tables_resume,
    stored_features_query,
)
from staywatch.plans.exploration import category_shares_by_class
from staywatch.plans.forest import FOREST_MODEL, forest_scores, score_new_bookings
from staywatch.settings import DEFAULT_SETTINGS
from staywatch.sources.readers import compute_source_fingerprint
from staywatch.sources.schemas import SchemaError
from tests.compare import assert_matches_sql, assert_same_rows
from tests.samples import version, write_sources


def cases(sources, settings, *needed):
    return sources["fraud_cases"]


def crash(sources, settings, *needed):
    return sources["fraud_cases"].selectExpr(
        "STRING(raise_error('executor lost')) AS booking_ref"
    )


SMALL_BUILD = [Stage("a", (), cases), Stage("b", ("a",), cases), Stage("c", (), cases)]


def test_failed_build_resumes_and_produces_same_tables(spark, odd_source, store):
    stages = [
        s._replace(derive=crash) if s.name == "booking_features" else s for s in STAGES
    ]
    with pytest.raises(BuildError, match="booking_features failed"):
        fingerprint = compute_source_fingerprint(spark, odd_source)
        build_tables(
            Sources.at(spark, odd_source), store, edition=fingerprint, stages=stages
        )
    manifest_before_resume = store.require("labelled_bookings")
    assert store.manifest("booking_features") is None

    report = feature_tables_resume(spark, odd_source, store.root).collect()
    assert [row.action for row in report] == [
        "reused",
        "reused",
        "built",
        "built",
        "built",
    ]
    assert store.require("labelled_bookings") == manifest_before_resume
    for name in ("matched_cases", "labelled_bookings", "booking_features"):
        assert_matches_sql(store.read(name), load_definition(name), odd_source)


def test_stage_failure_skips_only_downstream_stages(spark, odd_source, store):
    sources = Sources.at(spark, odd_source)
    build_tables(sources, store, stages=SMALL_BUILD)
    with pytest.raises(BuildError) as exc_info:
        build_tables(sources, store, stages=[Stage("a", (), crash), *SMALL_BUILD[1:]])
    assert (list(exc_info.value.failures), exc_info.value.skipped) == (["a"], ["b"])
    assert [store.require(name).version for name in "abc"] == [1, 1, 2]
    assert (
        store.read("a").count()
        == store.read("c").count()
        == sources["fraud_cases"].count()
    )


def test_resume_rebuilds_stale_tables(spark, odd_source, store):
    def resume_build(**kwargs):
        sources = Sources.at(spark, odd_source)
        actions = build_tables(
            sources, store, resume=True, stages=SMALL_BUILD, **kwargs
        )
        return "".join(name for name, action in actions.items() if action == "built")

    assert resume_build() == "abc"
    assert resume_build() == ""
    store.replace("a", spark.range(1))
    assert resume_build() == "ab"
    assert resume_build(edition="next") == "abc"
    assert (
        resume_build(edition="next", settings=replace(DEFAULT_SETTINGS, seed=1))
        == "abc"
    )


def test_source_fingerprint_changes_when_rows_are_appended(spark, tmp_path):
    before = compute_source_fingerprint(spark, write_sources(tmp_path))
    assert compute_source_fingerprint(spark, str(tmp_path)) == before
    assert (
        compute_source_fingerprint(
            spark, write_sources(tmp_path, booking_log=[version("a")])
        )
        != before
    )


def test_missing_source_column_fails_before_any_write(spark, odd_source, store):
    sources = Sources.at(spark, odd_source)
    invalid_sources = sources.replacing(
        destinations=sources["destinations"].drop("company")
    )
    with pytest.raises(SchemaError, match="destinations: company is missing"):
        build_tables(invalid_sources, store)
    assert not Path(store.root).exists()


def test_analysis_jobs_read_materialized_tables(spark, odd_source, store, tmp_path):
    build_tables(Sources.at(spark, odd_source), store, stages=STAGES[:3])
    for job in (category_shares_by_class, stored_features_query):
        assert_matches_sql(
            job(spark, store.root), load_definition(job.__name__), odd_source
        )
    assert store.require("booking_features").version == 1
    from_tables_df, from_sources_df = (
        forest_scores(spark, source, forest=Forest(trees=5))
        for source in (store.root, odd_source)
    )
    assert_same_rows(from_tables_df, from_sources_df)

    with pytest.raises(ValueError, match="other settings.*max_lead_time_days"):
        forest_scores(
            spark, store.root, replace(DEFAULT_SETTINGS, max_lead_time_days=9, seed=0)
        )
    with pytest.raises(ValueError, match="belongs in 'built'"):
        score_new_bookings(spark, store.root)
    raw_source = write_sources(
        tmp_path, booking_log=[version("new", booking_ts=datetime(2024, 11, 5))]
    )
    scored_df = score_new_bookings(
        spark, raw_source, store.root, forest=Forest(trees=5), built=store.root
    )
    assert [row.booking_ref for row in scored_df.collect()] == ["new"]
    assert StoredModel.load(store, FOREST_MODEL).classifier.model.getNumTrees == 5
