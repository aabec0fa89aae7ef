import json

from staywatch import Sources
from staywatch.definitions import load_definition
from staywatch.operators import joins
from staywatch.plans import labelling
from staywatch.plans.labelling import label_log
from staywatch.plans.merge import (
    LABELLED_TABLE,
    labelled_bookings_merge,
    upsert_labelled_bookings,
)
from staywatch.settings import DEFAULT_SETTINGS
from tests.compare import assert_matches_sql
from tests.samples import (
    DAY,
    HOUR,
    NOON,
    make_fraud_case,
    make_login,
    version,
    write_sources,
)
from tests.sessions import configured, get_physical_plan


def test_merge_matches_full_rebuild_and_is_idempotent(spark, odd_source, store):
    first_run_df = labelled_bookings_merge(spark, odd_source, store.root)
    assert {row.change for row in first_run_df.collect()} == {
        "inserted",
        "updated",
        "unchanged",
    }
    assert_matches_sql(
        store.read(LABELLED_TABLE), load_definition(LABELLED_TABLE), odd_source
    )
    manifest_before_rerun = store.require(LABELLED_TABLE)
    rerun_df = labelled_bookings_merge(spark, odd_source, store.root)
    assert {row.change for row in rerun_df.collect()} == {"unchanged"}
    assert store.require(LABELLED_TABLE) == manifest_before_rerun


def test_late_arriving_rows_update_indirectly_affected_bookings(spark, tmp_path, store):
    same_user_fields = {"request": json.dumps({"body": {"creationUser": "u"}})}
    initial_tables = {
        "booking_log": [
            version("guessed", credential="agency"),
            version("same user", **same_user_fields),
            version("by phone", channel="phone"),
            version("quiet"),
        ],
        "client_master": [{"credential": "agency", "client_id": 7}],
    }
    late_tables = {
        "booking_log": [
            version("ancient", booking_ts=NOON - 999 * DAY, **same_user_fields)
        ],
        "login_events": [make_login("7", NOON - HOUR, "1")],
        "fraud_cases": [make_fraud_case("by phone")],
    }
    source = write_sources(tmp_path / "all", **initial_tables)
    store.replace(
        LABELLED_TABLE, label_log(Sources.at(spark, source), DEFAULT_SETTINGS)
    )
    write_sources(tmp_path / "all", **late_tables)
    incremental_sources = Sources.at(
        spark, write_sources(tmp_path / "late", **late_tables)
    )

    changes_df = upsert_labelled_bookings(
        store, Sources.at(spark, source), incremental_sources
    )
    assert dict(changes_df.collect()) == {
        "guessed": "updated",
        "same user": "updated",
        "by phone": "inserted",
    }
    assert_matches_sql(
        store.read(LABELLED_TABLE), load_definition(LABELLED_TABLE), source
    )


def test_rerun_merges_new_files_regardless_of_event_date(spark, tmp_path, store):
    log_rows = [version(booking_ref) for booking_ref in ("confirmed", "paid", "quiet")]
    source = write_sources(
        tmp_path, booking_log=[*log_rows, version("listed", credential="Agency")]
    )
    labelled_bookings_merge(spark, source, store.root)
    write_sources(
        tmp_path,
        booking_log=[version("late")],
        fraud_cases=[make_fraud_case("confirmed")],
        payment_audit=[
            {"booking_ref": "paid", "operation": "Booking", "currency": "EUR"}
        ],
        client_master=[{"credential": "agency", "client_id": 7}],
    )
    changes_df = labelled_bookings_merge(spark, source, store.root).select(
        "booking_ref", "change"
    )
    expected_updates = dict.fromkeys(["confirmed", "paid", "listed"], "updated")
    assert dict(changes_df.collect()) == {
        "late": "inserted",
        "quiet": "unchanged",
        **expected_updates,
    }
    assert_matches_sql(
        store.read(LABELLED_TABLE), load_definition(LABELLED_TABLE), source
    )


def test_labelling_booking_subset_does_not_shuffle_json_documents(
    spark, tmp_path, monkeypatch
):
    plans, original_staged = [], labelling.staged

    def staged_spy(df):
        plans.append(get_physical_plan(df))
        return original_staged(df)

    monkeypatch.setattr(labelling, "staged", staged_spy)
    # A one-word bitmap filter produces many false positives.
    monkeypatch.setattr(joins, "BITMAP_WORDS", 1)
    log_rows = [version(str(i)) for i in range(200)]
    sources = Sources.at(spark, write_sources(tmp_path, booking_log=log_rows))
    booking_refs_df = spark.range(30).selectExpr("STRING(id) AS booking_ref")
    options = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.debug.maxToStringFields": "1000",
    }
    with configured(spark, options):
        labelled_rows = label_log(
            sources, DEFAULT_SETTINGS, only=booking_refs_df
        ).collect()
    assert sorted(int(row.booking_ref) for row in labelled_rows) == list(range(30))
    assert "parseJson" in plans[0] and "SortMergeJoin" not in plans[0]
