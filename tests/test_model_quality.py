"""Check fraud detection quality on the largest sample dataset, using production model settings.

Tests marked as slow each fit dozens of full models. Run them with ``-m slow``.
"""

import pytest

from staywatch.cli import find_jobs
from staywatch.operators.curves import evaluate
from staywatch.plans.build import booking_features


@pytest.fixture(scope="module")
def run(spark, data_dir, tmp_path_factory):
    """Build the feature tables once and return a function that runs a job against them."""
    build_dir = str(tmp_path_factory.mktemp("built"))
    booking_features(spark, str(data_dir / "sf0.1"), build_dir)
    return lambda job_name, *args: find_jobs()[job_name](spark, build_dir, *args)


def compute_test_auc(scored_df):
    return evaluate(scored_df.where("split = 'test'"), "is_fraud", "score").first().auc


def test_final_forest_meets_precision_and_recall_targets(run, store):
    report = {
        row[:3]: row for row in run("forest_train_evaluate", store.root).collect()
    }
    fraud, macro_avg = (
        report["test", "tuned", label] for label in ("Fraud", "macro avg")
    )
    fraud_rate = fraud.support / macro_avg.support
    assert (
        fraud.support >= 100
        and fraud.recall >= 0.7
        and fraud.precision >= 1.5 * fraud_rate
    )
    assert store.read("forest_thresholds").toPandas().precision.max() >= 3 * fraud_rate


def test_out_of_time_validation_meets_min_auc(run):
    assert (
        run("forest_out_of_time").toPandas().query("fraud_rows >= 50").auc.min() >= 0.8
    )


def test_forest_outperforms_each_rule_at_same_alert_budget(run):
    fraud_rows = (
        run("fraud_beyond_rules").where("is_fraud AND rule NOT LIKE '%rule%'").collect()
    )
    assert len(fraud_rows) == 3 and all(
        row.same_budget > row.rule_flagged for row in fraud_rows
    )


def test_sample_size_sweep_meets_min_auc(run):
    assert (
        run("forest_sample_size_sweep").toPandas().query("test_fraud >= 50").auc.min()
        >= 0.8
    )


@pytest.mark.slow
def test_forest_scores_meet_min_auc(run):
    assert compute_test_auc(run("forest_scores")) >= 0.85


@pytest.mark.slow
def test_estimator_grid_search_meets_min_auc(run):
    trials_pdf = run("estimator_grid_search").toPandas()
    best_auc = (
        trials_pdf.query("test_fraud >= 50")
        .groupby(["keep_percent", "model"])
        .auc.max()
    )
    assert len(trials_pdf) == 21 and best_auc.min() >= 0.85
