"""Test that the approximate jobs stay within their error bounds."""

from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from staywatch.definitions import load_definition
from staywatch.operators import sketches
from staywatch.plans import baselines, profiles
from staywatch.sources.readers import source_path
from tests.compare import run_sql


@pytest.fixture(params=["odd", "sf0.01"])
def source(request, odd_source, data_dir):
    return odd_source if request.param == "odd" else str(data_dir / request.param)


@pytest.fixture(autouse=True)
def several_bundles(monkeypatch):
    monkeypatch.setattr(sketches, "PARTITIONS_PER_BUNDLE", 3)


def read(source, table_name):
    return pd.read_parquet(source_path(source, table_name))


def test_approx_distinct_counts_are_within_error_bounds(spark, source):
    actual = profiles.approx_distinct_counts(spark, source).collect()
    tables = {name: read(source, name) for name in ("booking_log", "login_events")}
    assert len(actual) == 28
    for table, column, non_null_count, estimate in actual:
        assert estimate <= non_null_count == tables[table][column].count()
        assert estimate == pytest.approx(tables[table][column].nunique(), rel=0.05)


def test_approx_frequent_values_are_within_error_bounds(spark, source):
    failures = read(source, "login_events").query("error == '1'")
    actual = profiles.approx_frequent_values(spark, source).toPandas()
    for column in ("client_key", "ip"):
        counts = failures[column].value_counts()
        reported = actual[actual.column_name == column].set_index("value")
        assert set(reported.total) == {counts.sum()}
        assert set(counts[counts >= 0.002 * counts.sum()].index) <= set(reported.index)
        assert (counts[reported.index] >= 0.001 * counts.sum()).all()


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(500_000).selectExpr(
        "CASE WHEN id % 500 = 0 THEN -1 WHEN id % 1002 = 1 THEN -2 ELSE id END AS v"
    )
    (actual,) = sketches.estimate_frequent_values(df, 0.002).collect()
    assert actual == ("v", "-1", pytest.approx(1000, abs=250), 500_000)


def test_approx_quantiles_are_within_error_bounds(spark, source):
    payments = (
        read(source, "payment_audit")
        .query("operation == 'Booking'")
        .dropna(subset="amount")
    )
    payments["is_fraud"] = payments.booking_ref.isin(
        read(source, "fraud_cases").booking_ref.dropna()
    )
    amounts = {
        key: np.sort(group.amount)
        for key, group in payments.groupby(["currency", "is_fraud"])
    }
    actual = profiles.approx_quantiles_by_class(spark, source).collect()
    assert len(actual) == 6 * len(amounts)
    for currency, is_fraud, percent, count, amount in actual:
        ranks = np.flatnonzero(amounts[currency, is_fraud] == amount) + 1
        assert count == len(amounts[currency, is_fraud])
        assert np.abs(ranks - count * percent / 100).min() <= 0.001 * count + 1


def test_quantiles_of_high_precision_decimals_beyond_sketch_capacity(spark):
    max_amount = Decimal("9999999999999999.99")
    df = spark.range(1_000_000).selectExpr(
        f"CAST({max_amount} - id * 0.07 AS DECIMAL(18, 2)) AS amount"
    )
    for percent, count, amount in sketches.estimate_quantiles(
        df, "amount", [0, 50, 99]
    ).collect():
        steps_from_max, remainder = divmod(max_amount - amount, Decimal("0.07"))
        assert remainder == 0
        assert count - int(steps_from_max) == pytest.approx(
            count * percent / 100, abs=count / 1000
        )


def test_approx_precision_recall_points_lie_on_exact_curve(spark, source):
    curve = run_sql(load_definition("precision_recall_curve"), source).to_pylist()
    exact = {row["threshold"]: row for row in curve}
    fraud_count = max(row["tp"] for row in exact.values())
    actual = sorted(baselines.approx_precision_recall(spark, source).collect())
    assert [row.target_percent for row in actual] == list(range(5, 101, 5))
    for row in actual:
        tp_above = max(
            (
                point["tp"]
                for threshold, point in exact.items()
                if threshold > row.threshold
            ),
            default=0,
        )
        assert row[1:] == tuple(exact[row.threshold].values())
        assert tp_above < row.tp
        assert row.tp >= (row.target_percent / 100 - 0.005) * fraud_count - 1
        assert tp_above <= (row.target_percent / 100 + 0.005) * fraud_count + 1
