import random

import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql.functions import array, sin

from staywatch.operators import curves
from staywatch.operators.curves import evaluate, operating_points, precision_recall
from staywatch.operators.metrics import (
    class_report_sql,
    compute_confusion_counts,
    metric_exprs,
)
from tests.sessions import get_physical_plan

ROWS = [
    (True, 0.9),
    (True, 0.45),
    (False, 0.45),
    (False, 0.6),
    (False, 0.1),
    (True, None),
]


def make_scored_df(spark, rows=ROWS):
    return spark.createDataFrame(rows, "label boolean, score double")


def collect_class_report(counts_df):
    report_rows = counts_df.selectExpr(
        f"inline({class_report_sql(('no', 'yes'))})"
    ).collect()
    return {row.label: row[1:] for row in report_rows}


def test_score_equal_to_threshold_is_not_flagged(spark):
    report = collect_class_report(
        compute_confusion_counts(make_scored_df(spark), "label", "score", [0.45])
    )
    assert report["yes"] == (0.5, 0.5, 0.5, 2, 0.6)
    assert report["macro avg"] == pytest.approx((7 / 12, 7 / 12, 7 / 12, 5, 0.6))
    assert report["weighted avg"] == pytest.approx((0.6, 0.6, 0.6, 5, 0.6))


def test_class_report_is_all_zeros_for_empty_input(spark):
    report = collect_class_report(
        compute_confusion_counts(make_scored_df(spark, []), "label", "score", [0.5])
    )
    assert list(report.values()) == [(0,) * 5] * 4


def test_precision_recall_threshold_is_inclusive(spark):
    curve_df = precision_recall(make_scored_df(spark), "label", "score")
    assert sorted(curve_df.collect()) == [
        (0.1, 2, 3, 0.4, 1.0),
        (0.45, 2, 2, 0.5, 1.0),
        (0.6, 1, 1, 0.5, 0.5),
        (0.9, 1, 0, 1.0, 0.5),
    ]
    assert [
        row.threshold for row in operating_points(curve_df, 0.5, 0.5).collect()
    ] == [0.45]


def test_auc_equals_fraction_of_correctly_ranked_pairs(spark, tiny_slices):
    rng = random.Random(4)
    rows = [
        (label, round(rng.random() + label / 4, 1))
        for label in [True] * 40 + [False] * 200
    ]
    concordance = [
        (pos > neg) + (pos == neg) / 2 for _, pos in rows[:40] for _, neg in rows[40:]
    ]
    result = evaluate(make_scored_df(spark, rows), "label", "score").first()
    assert result.auc == pytest.approx(sum(concordance) / len(concordance))
    assert result.tp == sum(score > 0.5 for _, score in rows[:40])


def test_auc_is_null_for_single_class(spark):
    assert (
        evaluate(make_scored_df(spark, ROWS[:2]), "label", "score").first().auc is None
    )


def test_kappa_and_mcc_do_not_overflow_on_large_counts(spark):
    n = 3 * 10**12
    counts_df = spark.createDataFrame(
        [(n, 0, 0, n + 1), (0, n, n, 0), (n, n, n, n), (0, 0, n, n)],
        "tp long, fp long, fn long, tn long",
    )
    actual = counts_df.selectExpr(*metric_exprs("kappa", "mcc")).collect()
    assert actual == [
        pytest.approx(pair) for pair in [(1, 1), (-1, -1), (0, 0), (0, 0)]
    ]


def test_counts_by_threshold_evaluates_score_expression_once(spark, monkeypatch):
    monkeypatch.setattr(curves, "running", lambda df, *_: df)
    score_col = vector_to_array(array_to_vector(array(sin("id"))))[0]
    scored_df = spark.range(9).select(score_col.alias("score"))
    counts_df = curves.counts_by_threshold(scored_df, "score", {"rows": "true"})
    assert get_physical_plan(counts_df).count("SIN(") == 1
