import itertools
import math
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from staywatch.definitions import load_definition
from staywatch.operators import correlation, distributions, profiling
from staywatch.plans.examples import load_encoded_features
from staywatch.plans.profiles import feature_profile_report
from staywatch.settings import DEFAULT_SETTINGS
from staywatch.sources.workspace import staged
from tests.compare import assert_same_rows, run_sql


def test_numeric_summary_of_sparse_and_constant_columns(spark):
    df = spark.createDataFrame(
        [
            (1, 0.1, 5, None),
            (2, 0.1, None, None),
            (3, 0.1, None, None),
            (10, 0.1, None, None),
        ],
        "spread int, constant double, single int, empty int",
    )
    summary = {
        row.column_name: row
        for row in profiling.summarize_numeric_columns(df).collect()
    }
    assert summary["spread"][-7:-2] == pytest.approx((1.15, 1.75, 2.5, 4.75, 8.95))
    assert summary["spread"][-2:] == pytest.approx((1.764, 3.228), abs=1e-3)
    assert summary["constant"][4:] == (0.1, 0.1, 0.1, 0.0, *[0.1] * 5, None, None)
    assert summary["single"][4:] == (5, 5, 5, None, *[5] * 5, None, None)
    assert summary["empty"][1:] == (0, 0, 0, *[None] * 11)


def test_correlations_use_pairwise_complete_rows(spark, tiny_slices):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(
        rng.integers(0, 9, (120, 3)).cumsum(axis=1) ** 2.0, columns=list("abc")
    )
    pdf["constant"] = 0.1
    pdf.loc[:30, "b"] = pdf.loc[100:, "c"] = None
    df = spark.createDataFrame(pdf).replace(math.nan, None)
    columns = list(pdf)
    pearson = {
        row[:2]: row.correlation for row in correlation.pearson(df, columns).collect()
    }
    spearman = {
        row[:2]: row.spearman for row in correlation.spearman(df, columns).collect()
    }
    assert set(pearson) == set(itertools.product(columns, repeat=2))
    assert set(spearman) == set(itertools.combinations(columns, 2))
    for actual, expected in ((pearson, pdf.corr()), (spearman, pdf.corr("spearman"))):
        for pair, value in actual.items():
            assert value == (
                None if "constant" in pair else pytest.approx(expected.loc[pair])
            )


def test_cramers_v_of_dependent_independent_and_constant_columns(spark):
    df = spark.range(36).selectExpr(
        "id % 3 AS a", "id % 3 + 1 AS same", "id % 4 AS free", "1 AS one"
    )
    associations_df = correlation.cramers_v(df, df.columns).where("column_a = 'a'")
    actual = {row.column_b: row for row in associations_df.collect()}
    assert actual["same"][2:] == (36, 3, 3, 72.0, 1.0)
    assert actual["free"][2:] == (36, 3, 4, 0.0, 0.0)
    assert actual["one"][2:] == (36, 3, 1, None, None)


def test_histogram_bin_edges(spark):
    below_half = math.nextafter(0.5, 0)
    rows = [(False, x) for x in (-1.0, -0.5, below_half, 0.5, 1.49, 2.2)]
    df = spark.createDataFrame(
        [*rows, (True, 3.5), (True, 3.6)], "label boolean, x double"
    )
    histogram = distributions.histogram_by_class(df, "x", "label").collect()
    assert [row.row_count for row in sorted(histogram)] == [2, 2, 1, 0, 0, 0, 0, 1]
    density = distributions.density(df, "x", "label").collect()
    assert {(row.label, row.bin): row.density for row in density} == {
        (False, 0): 0.4,
        (False, 1): 0.4,
        (False, 2): 0.2,
        (True, 4): 1.0,
    }


@pytest.mark.parametrize(("largest", "rows_expected"), [(-0.7, 2), (-1.0, 0)])
def test_values_below_first_bin_still_determine_last_bin(spark, largest, rows_expected):
    rows = [(False, largest), (True, 0.2), (True, -0.5)]
    df = spark.createDataFrame(rows, "label boolean, x double")
    assert distributions.histogram_by_class(df, "x", "label").count() == rows_expected


def test_joint_distribution_bins_are_exact_across_numeric_types(spark):
    longs = [-(2**62), -1, 0, 2**62]
    decimals = map(Decimal, ["0.00", "0.15", "0.14", "0.30"])
    df = spark.createDataFrame(
        zip(longs, decimals, [7.0] * 4), "whole long, money decimal(18,2), flat double"
    )
    grid = profiling.compute_joint_distributions(df).collect()
    cells = {(row.bin_a, row.bin_b) for row in grid if row.column_b == "money"}
    assert cells == {(0, 0), (9, 10), (10, 9), (19, 19)}
    assert {(row.bin_b, row.start_b) for row in grid if row.column_b == "flat"} == {
        (0, 7.0)
    }


def test_reports_every_alert_type(spark):
    df = spark.range(1, 1001).selectExpr(
        "id",
        "DOUBLE(id DIV 2 + 1) AS twin",
        "'x' AS fixed",
        "IF(id = 1, 'rare', 'usual') AS lopsided",
        "IF(id = 500, 1e9, 1 + id % 2) AS outlier",
        "IF(id % 4 = 0, DOUBLE('NaN'), id % 3) AS gappy",
    )
    assert {row[:2] for row in profiling.alerts(df).collect()} == {
        ("id", "unique"),
        ("id", "correlated"),
        ("twin", "correlated"),
        ("fixed", "constant"),
        ("lopsided", "imbalanced"),
        ("outlier", "skewed"),
        ("gappy", "missing"),
        ("gappy", "zeros"),
    }


def test_signed_zeros_and_nans_each_count_as_one_distinct_value(spark):
    df = spark.createDataFrame(
        zip([0.0, -0.0, math.nan, math.nan, None]), "`a.b` double"
    )
    assert profiling.overview(df).first() == (5, 1, 3, 0.6, 2, 2)
    assert profiling.summarize_columns(df).first()[:5] == ("a.b", 5, 1, 2, 0)


def test_profile_report_overwrites_all_nine_sections(spark, odd_source, store):
    sections = (
        "overview columns numeric values correlations rank_correlations associations"
    )
    sections = [*sections.split(), "interactions", "alerts"]
    for section in sections:
        store.replace(f"profile_{section}", spark.range(1))
    feature_profile_report(spark, odd_source, store.root)
    report = {
        section: store.read(f"profile_{section}").toPandas() for section in sections
    }
    features = run_sql(load_definition("encoded_features"), odd_source).to_pandas()
    numeric_features = features.drop(columns=["booking_ref", "booking_ts"]).astype(
        float
    )

    overview = report["overview"].iloc[0]
    assert (overview.row_count, overview.duplicate_rows) == (
        len(features),
        features.duplicated().sum(),
    )
    distinct = report["columns"].set_index("column_name").distinct_count
    assert (
        len(distinct) == 16
        and distinct["booking_ref"] == features.booking_ref.nunique()
    )
    medians = report["numeric"].set_index("column_name").p50
    assert medians.to_dict() == pytest.approx(numeric_features.median().to_dict())
    modes = (
        report["values"]
        .query("kind == 'frequent' and rank == 1")
        .set_index("column_name")
    )
    assert (
        modes.row_count["lead_time_days"]
        == features.lead_time_days.value_counts().max()
    )
    for section, metric, expected_matrix, size in (
        ("correlations", "correlation", numeric_features.corr(), 196),
        (
            "rank_correlations",
            "spearman",
            numeric_features.round(9).corr("spearman"),
            91,
        ),
        ("associations", "cramers_v", numeric_features.corr().abs(), 21),
    ):
        actual = report[section].set_index(correlation.PAIR_COLUMNS)[metric]
        expected = [expected_matrix.loc[pair] for pair in actual.index]
        assert len(actual) == size and list(actual) == pytest.approx(
            expected, abs=1e-3, nan_ok=True
        )
    pair_counts = (
        report["interactions"].groupby(correlation.PAIR_COLUMNS).row_count.sum()
    )
    assert pair_counts.tolist() == [len(features)] * 91
    features_df = staged(load_encoded_features(spark, odd_source, DEFAULT_SETTINGS))
    assert_same_rows(store.read("profile_alerts"), profiling.alerts(features_df))


def test_duplicate_rows_are_aggregated_before_pairing(spark, monkeypatch):
    input_counts = []
    original_pair_values = correlation.pair_values

    def spy_pair_values(df, *args, **kwargs):
        input_counts.append(df.count())
        return original_pair_values(df, *args, **kwargs)

    monkeypatch.setattr(correlation, "pair_values", spy_pair_values)
    df = spark.range(600).selectExpr("id % 2 AS w", "id % 3 AS x", "id % 6 AS y")
    df = df.selectExpr("*", "nullif(x, 0) AS z")
    joint_df = (
        profiling.compute_joint_distributions(df)
        .groupBy("column_a", "column_b")
        .sum("row_count")
    )
    cramers_v_df = correlation.cramers_v(df, df.columns).select(
        "column_a", "column_b", "row_count"
    )
    expected = {
        (a, b, 400 if b == "z" else 600) for a, b in itertools.combinations("wxyz", 2)
    }
    assert set(joint_df.collect()) == set(cramers_v_df.collect()) == expected
    assert input_counts == [6, 6]
