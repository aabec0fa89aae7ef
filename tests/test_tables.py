"""Test edge cases in the derived tables against hand-computed expected results."""

import json
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

from staywatch import Sources, TableStore
from staywatch.definitions import load_definition
from staywatch.plans import build, prices, tables, trust
from staywatch.plans.labelling import build_labelled_columns
from staywatch.settings import DEFAULT_SETTINGS
from tests.compare import assert_matches_sql
from tests.samples import (
    DAY,
    HOUR,
    MICROSECOND,
    NOON,
    make_fraud_case,
    make_login,
    make_sale,
    version,
    write_sources,
)
from tests.sessions import get_physical_plan

CLIENT_ROWS = [{"credential": "Agency", "client_id": 7}]


def make_payment(booking_ref, payment_type, amount=10):
    return {
        "booking_ref": booking_ref,
        "operation": "Booking",
        "payment_type": payment_type,
        "amount": None if amount is None else Decimal(amount),
    }


def test_cases_missing_from_booking_log_are_included_only_when_requested(
    spark, tmp_path
):
    source = write_sources(
        tmp_path,
        fraud_cases=[
            make_fraud_case("1-logged"),
            make_fraud_case("1-sold"),
            make_fraud_case("1-nowhere"),
        ],
        booking_log=[version("1-logged")],
        sales_lines=[make_sale("1|sold", 90, 1)],
    )
    for include_offline, expected_offline in (
        (False, {}),
        (True, {"1-sold": "1-sold"}),
    ):
        matched_df = tables.match_cases(
            Sources.at(spark, source), DEFAULT_SETTINGS, include_offline
        )
        actual = dict(matched_df.select("booking_ref", "sales_booking_id").collect())
        assert actual == {"1-logged": None} | expected_offline


def test_labelling_selects_expected_version_per_booking(spark, tmp_path):
    last_valid_ts = datetime(2024, 10, 31) - MICROSECOND
    booking_log = [
        version("capped", lead_time_days=303),
        version("capped", booking_ts=NOON + HOUR, lead_time_days=302),
        version("no lead", lead_time_days=None),
        version("last day", booking_ts=last_valid_ts),
        version("too late", booking_ts=last_valid_ts + MICROSECOND),
        version("by phone", channel="phone"),
        *(version(ref, channel="phone") for ref in ("fraud", "honest")),
        *(version(ref, booking_ts=NOON + HOUR) for ref in ("fraud", "honest")),
    ]
    payments = [
        make_payment("fraud", "A", None),
        make_payment("fraud", "B", 20),
        make_payment("fraud", "C", 10),
    ]
    source = write_sources(
        tmp_path,
        booking_log=booking_log,
        fraud_cases=[make_fraud_case("fraud")],
        payment_audit=payments,
    )
    columns = ["booking_ref", "booking_ts", "is_fraud", "payment_type"]
    assert set(
        build_labelled_columns(
            Sources.at(spark, source), DEFAULT_SETTINGS, columns
        ).collect()
    ) == {
        ("capped", NOON + HOUR, False, None),
        ("last day", last_valid_ts, False, None),
        ("fraud", NOON, True, "C"),
        ("honest", NOON + HOUR, False, None),
    }


def test_features_match_sql_when_unused_responses_are_pruned(spark, odd_source):
    features_df = tables.build_features_from_sources(
        Sources.at(spark, odd_source), DEFAULT_SETTINGS
    )
    assert_matches_sql(features_df, load_definition("booking_features"), odd_source)


def test_response_breaks_ties_even_when_its_fields_are_not_selected(spark, tmp_path):
    def make_version_with_holder(booking_ref, holder_name, client_reference):
        response = json.dumps({"body": {"holder": {"name": holder_name}}})
        return version(
            booking_ref, response=response, client_reference=client_reference
        )

    booking_log = [
        make_version_with_holder("a", "Z", "1"),
        make_version_with_holder("a", "A", "2"),
    ]
    booking_log += [
        make_version_with_holder("b", "Z", "1"),
        make_version_with_holder("b", "A", None),
    ]
    sources = Sources.at(spark, write_sources(tmp_path, booking_log=booking_log))
    result_df = build_labelled_columns(
        sources, DEFAULT_SETTINGS, ["booking_ref", "client_reference"]
    )
    assert dict(result_df.collect()) == {"a": "2", "b": None}


def test_tiebreaker_columns_are_populated_only_for_tied_versions(spark, tmp_path):
    booking_log = [
        version("month", rate_class="B", checkin=date(2024, 4, 1)),
        version("month", rate_class="A", checkin=date(2024, 5, 1)),
        version("null", rate_class=None, hotel_code=1),
        version("null", rate_class="Z", hotel_code=None),
        version("fraud", rate_class="B", hotel_code=1),
        version("fraud", rate_class="A", hotel_code=2, channel="phone"),
        version("alike", rate_class="B", hotel_code=3),
        version("alike", rate_class="A", hotel_code=3),
        *(version("alike", booking_ts=NOON + HOUR, hotel_code=code) for code in (1, 2)),
    ]
    source = write_sources(
        tmp_path, booking_log=booking_log, fraud_cases=[make_fraud_case("fraud")]
    )
    columns = ["booking_ref", "checkin_month", "hotel_code", "client_reference"]
    result_df = build_labelled_columns(
        Sources.at(spark, source), DEFAULT_SETTINGS, columns
    )
    expected = {("month", 5, None), ("null", 3, None), ("fraud", 3, 2), ("alike", 3, 3)}
    assert set(result_df.collect()) == {(*row, None) for row in expected}
    assert "_order, if (" in get_physical_plan(result_df)


def test_trust_requires_enough_bookings_and_long_or_absent_login_history(
    spark, tmp_path
):
    settings = replace(DEFAULT_SETTINGS, trusted_after_bookings=1, trusted_after_days=1)
    login_days_by_ip = {"never": 0, "new": 2, "old": 3}
    source = write_sources(
        tmp_path,
        booking_log=[
            version(f"{ip}-{n}", credential="AGENCY", client_ip=ip)
            for ip in login_days_by_ip
            for n in range(3)
        ],
        login_events=[
            make_login("7", NOON - n * DAY, "0", ip)
            for ip, days in login_days_by_ip.items()
            for n in range(days)
        ],
        client_master=CLIENT_ROWS,
        fraud_cases=[make_fraud_case("old-2")],
    )
    trusted_df = trust.trusted_bookings(spark, source, settings).select(
        "booking_ref", "reason"
    )
    assert dict(trusted_df.collect()) == {
        "never-2": "no_login_history",
        "old-2": "trusted",
    }
    feature_rows = tables.build_features_from_sources(
        Sources.at(spark, source), settings
    ).collect()
    assert len(feature_rows) == 7 and not {row.booking_ref for row in feature_rows} & {
        "never-2",
        "old-2",
    }


def test_computes_average_daily_rates_and_price_gaps(spark, tmp_path):
    sales_lines = [
        make_sale("a|1", 100, 1),
        make_sale("a-1", 350, 2, 9),
        make_sale("b|1", 300, 0, 2),
    ]
    sales_lines += [
        make_sale("c|1", 300, 0),
        make_sale("d|1", 300, None, 2),
        make_sale("e|1", None, 2),
    ]
    source = write_sources(
        tmp_path,
        booking_log=[version(f"{letter}-1", hotel_code=1) for letter in "abcdef"],
        sales_lines=sales_lines,
        price_stats=[{"hotel_code": 1, "arrival_month": 3, "hotel_cost_avg": 100.0}]
        * 2,
    )
    gaps_df = prices.price_gaps(spark, source).select(
        "booking_ref", "adr", "price_gap_month"
    )
    assert sorted(gaps_df.collect()) == [
        ("a-1", 150, 0.5),
        ("b-1", 150, 0.5),
        ("c-1", 0, -1),
        ("d-1", 0, -1),
        ("e-1", None, 0),
        ("f-1", None, 0),
    ]


def test_stores_one_hot_column_for_each_payment_type(spark, tmp_path):
    payment_types = ["Credit", "credit", "Gift card", "gift.card"]
    source = write_sources(
        tmp_path,
        booking_log=[version(name) for name in [*payment_types, "unpaid"]],
        payment_audit=[make_payment(name, name) for name in payment_types],
    )
    result_df = build.encoded_features(spark, source, str(tmp_path / "out"))
    stored_pdf = (
        TableStore(spark, str(tmp_path / "out")).read("encoded_features").toPandas()
    )
    indicators_pdf = stored_pdf.filter(regex="^pay_")
    assert len(result_df.columns) == 16 and indicators_pdf.shape == (5, 7)
    assert (indicators_pdf.sum(axis=1) == 1).all() and indicators_pdf.sum().max() == 1


def test_balanced_sample_is_deterministic_and_shuffled(spark, odd_source):
    features_df = tables.build_features_from_sources(
        Sources.at(spark, odd_source), DEFAULT_SETTINGS, ["channel"]
    )
    features_pdf = features_df.toPandas()
    rows = sorted(build.balanced_sample(spark, odd_source).collect())
    assert rows == sorted(
        tables.balance_classes(features_df.repartition(3), DEFAULT_SETTINGS).collect()
    )
    fraud_positions = [row.position for row in rows if row.is_fraud]
    assert [row.position for row in rows] == list(
        range(1, 5 * features_pdf.is_fraud.sum() + 1)
    )
    assert len(fraud_positions) == features_pdf.is_fraud.sum() and min(
        fraud_positions
    ) < len(rows) / 2 < max(fraud_positions)
    channels = [*sorted(features_pdf.channel.dropna().unique()), None]
    channel_by_booking = dict(zip(features_pdf.booking_ref, features_pdf.channel))
    assert all(
        channels[row.channel_code] == channel_by_booking[row.booking_ref]
        for row in rows
    )
