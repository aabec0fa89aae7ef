"""Test audits and reports on small datasets against hand-calculated results."""

from datetime import date, datetime

import pytest

from staywatch.plans import audits, exploration, labels, logins, prices, trust
from tests.samples import (
    DAY,
    HOUR,
    NOON,
    make_fraud_case,
    make_login,
    make_sale,
    version,
    write_sources,
)

LATER = datetime(2024, 9, 1)
TOO_LATE = datetime(2024, 10, 31)


def test_login_failures_count_towards_next_success_only(spark, tmp_path):
    attempts = [(0, "1"), (1, "1"), (1, "1"), (2, "1"), (2, "0"), (2, "0")]
    attempts += [(3, "2"), (4, "0"), (5, "1")]
    events = [make_login("7", NOON + hours * HOUR, error) for hours, error in attempts]
    source = write_sources(
        tmp_path, login_events=[*events, make_login("07", NOON, "1")]
    )
    assert sorted(logins.failures_before_success(spark, source).collect()) == [
        ("7", NOON + 2 * HOUR, 4, NOON),
        ("7", NOON + 4 * HOUR, 0, None),
    ]


def test_case_reconciliation_assigns_first_matching_status(spark, tmp_path):
    in_period_cases = [make_fraud_case(f"a-{n}") for n in range(1, 6)]
    net_sale = make_sale("a|4", 9, 1) | {"gross_flag": "Net"}
    source = write_sources(
        tmp_path,
        fraud_cases=[
            make_fraud_case(None, None),
            make_fraud_case("a-0", date(2023, 7, 31)),
            *in_period_cases,
        ],
        booking_log=[
            version("a-0"),
            version("a-1"),
            version("a-2", booking_ts=TOO_LATE),
        ],
        sales_lines=[make_sale("a|2", 9, 1), make_sale("a|3", 9, 1), net_sale],
    )
    assert dict(
        labels.case_reconciliation(spark, source).drop("created_date").collect()
    ) == {
        None: "no_reference",
        "a-0": "case_outside_period",
        "a-1": "matched",
        "a-2": "booking_outside_period",
        "a-3": "sales_only",
        "a-4": "other_sales",
        "a-5": "unknown",
    }


def test_filter_funnel_accounts_for_every_log_row(spark, tmp_path):
    log = [
        version(None, booking_ts=None),
        version("late", booking_ts=TOO_LATE, lead_time_days=999),
    ]
    log += [version("fraud", lead_time_days=303), version("fraud", channel="phone")]
    log += [version("honest", channel="phone"), *[version("honest")] * 3]
    source = write_sources(
        tmp_path, booking_log=log, fraud_cases=[make_fraud_case("fraud")] * 2
    )
    assert set(
        audits.booking_filter_funnel(spark, source).filter("row_count > 0").collect()
    ) == {
        ("no_reference", False, 1),
        ("outside_period", False, 1),
        ("lead_time", True, 1),
        ("kept", True, 1),
        ("not_web", False, 1),
        ("kept", False, 1),
        ("later_version", False, 2),
    }


def test_lookup_conflicts_ignore_exact_duplicates(spark, tmp_path):
    payments = [
        ("a", "EUR", "Booking"),
        ("a", "EUR", "Booking"),
        ("a", None, "Booking"),
    ]
    payments += [
        ("b", "EUR", "Booking"),
        ("b", "EUR", "Booking"),
        ("b", "USD", "Refund"),
    ]
    accounts = [("Ab", None, 1), ("aB", None, 2), ("c", 3, 1), ("C", None, 3)]
    costs = [
        (7, 3, 1.0),
        (7, 3, 2.0),
        (7, None, 1.0),
        (7, None, 2.0),
        *[(8, 3, float("nan"))] * 2,
    ]

    def to_records(rows, *columns):
        return [dict(zip(columns, row)) for row in rows]

    source = write_sources(
        tmp_path,
        payment_audit=to_records(payments, "booking_ref", "currency", "operation"),
        client_master=to_records(accounts, "credential", "main_client_id", "client_id"),
        price_stats=to_records(costs, "hotel_code", "arrival_month", "hotel_cost_avg"),
    )
    assert sorted(audits.lookup_conflicts(spark, source).collect()) == [
        ("client_master", "ab", 2, 2),
        ("payment_audit", "a", 2, 3),
        ("price_stats", "7/3", 2, 2),
    ]


def test_price_baselines_count_each_priced_booking_once(spark, tmp_path):
    log = [version(ref, hotel_code=1) for ref in ("a", "a", "b", "free", "unsold")]
    log.append(version("c", hotel_code=1, checkin=date(2025, 4, 1)))
    sales = [
        make_sale("a", 100, 1),
        make_sale("b", 400, 2),
        make_sale("c", 300, 1),
        make_sale("free", 0, 1),
    ]
    source = write_sources(tmp_path, booking_log=log, sales_lines=sales)
    assert sorted(prices.hotel_price_baselines(spark, source).collect()) == [
        (1, 3, 2, 200, 150, pytest.approx(5000**0.5), 300, 200, pytest.approx(100)),
        (1, 4, 1, 300, 300, None, 300, 200, pytest.approx(100)),
    ]


def test_lower_trust_thresholds_exclude_more_bookings(spark, tmp_path):
    source = write_sources(
        tmp_path,
        booking_log=[
            version(f"b{n}", credential="agency", client_ip="ip1") for n in range(5)
        ],
        login_events=[make_login("7", NOON - days * DAY, "0") for days in range(3)],
        client_master=[{"credential": "agency", "client_id": 7}],
        fraud_cases=[make_fraud_case("b0"), make_fraud_case("b2")],
    )
    assert sorted(trust.trust_rule_sweep(spark, source, limits=(1, 2)).collect()) == [
        (1, 1, 3, 1, 0.6, 0.5),
        (1, 2, 0, 0, 0, 0),
        (2, 1, 2, 0, 0.4, 0),
        (2, 2, 0, 0, 0, 0),
    ]


def test_feature_drift_is_max_cdf_difference_between_periods(spark, tmp_path):
    log = [version(f"old{days}", lead_time_days=days) for days in (1, 2, 3, 4)]
    log += [
        version(f"new{days}", lead_time_days=days, booking_ts=LATER) for days in (4, 5)
    ]
    drift_df = exploration.feature_drift(
        spark, write_sources(tmp_path, booking_log=log)
    )
    assert drift_df.filter("drift != 0").collect() == [("lead_time_days", 4, 2, 0.75)]
