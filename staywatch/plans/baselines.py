"""Evaluate simple fraud scores and rules as baselines for the models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from staywatch.functions.expressions import text
from staywatch.models.fitting import CLASS_NAMES, LABEL
from staywatch.operators.curves import evaluate, operating_points, precision_recall
from staywatch.operators.frames import cells, fill_missing_groups
from staywatch.operators.joins import disable_broadcast
from staywatch.operators.metrics import (
    CONFUSION_COLUMNS,
    class_report_sql,
    compute_confusion_counts,
    metric_exprs,
)
from staywatch.operators.ranking import rank_by
from staywatch.operators.sketches import estimate_quantiles
from staywatch.plans.bookings import get_booking_payments
from staywatch.plans.labels import (
    BOOKING,
    get_booking_versions,
    aggregate_labelled_bookings,
    label_bookings,
)
from staywatch.plans.risk import with_risk_flags
from staywatch.settings import CARD_PAYMENT, DEFAULT_SETTINGS, Settings
from staywatch.sources.readers import Sources
from staywatch.sources.workspace import staged


def _get_max_payments(sources: Sources) -> DataFrame:
    payments_df = get_booking_payments(sources).filter(
        "booking_ref IS NOT NULL AND amount IS NOT NULL"
    )
    return payments_df.groupBy(*BOOKING).agg(expr("max(amount) AS amount"))


def _score_by_amount(spark: SparkSession, source: str) -> DataFrame:
    sources = Sources.at(spark, source)
    return label_bookings(_get_max_payments(sources), sources["fraud_cases"])


def _compute_lead_time_confusion(
    spark: SparkSession, source: str, percents: Sequence[int]
) -> DataFrame:
    """Compute confusion counts for the lead-time score (1 for a same-day stay, 0.5 at nine days)."""
    scored_df = (
        aggregate_labelled_bookings(
            Sources.at(spark, source), "min(lead_time_days) AS lead"
        )
        .filter("lead IS NOT NULL")
        .selectExpr(LABEL, "9 / (9D + greatest(lead, 0)) AS score")
    )
    counts_df = compute_confusion_counts(
        scored_df, LABEL, "score", [percent / 100 for percent in percents]
    )
    return counts_df.selectExpr(
        "INT(round(threshold * 100)) AS threshold_percent", *CONFUSION_COLUMNS
    )


def classification_report(
    spark: SparkSession, source: str, percents: Sequence[int] = (40, 45, 50)
) -> DataFrame:
    """Report per-class precision, recall, F1 and support of the lead-time score per threshold."""
    counts_df = _compute_lead_time_confusion(spark, source, percents)
    return counts_df.selectExpr(
        "threshold_percent", f"inline({class_report_sql(CLASS_NAMES)})"
    )


def agreement_metrics(
    spark: SparkSession, source: str, percents: Sequence[int] = range(5, 100, 5)
) -> DataFrame:
    """Compute the lead-time score's confusion matrix, kappa and Matthews correlation per threshold."""
    return _compute_lead_time_confusion(spark, source, percents).selectExpr(
        "*", *metric_exprs("kappa", "mcc")
    )


def precision_recall_curve(spark: SparkSession, source: str) -> DataFrame:
    """Compute precision and recall at every distinct payment amount, used as a fraud score."""
    return precision_recall(_score_by_amount(spark, source), LABEL, "amount")


def threshold_candidates(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List amount thresholds that meet the recall and precision targets; flag the best by precision."""
    curve_df = precision_recall_curve(spark, source)
    candidates_df = staged(
        operating_points(curve_df, settings.min_recall, settings.min_precision)
    )
    best_threshold = candidates_df.selectExpr(
        "max_by(threshold, struct(precision, threshold))"
    ).scalar()
    return candidates_df.selectExpr(
        "threshold", "tp + fp AS flagged", "precision", "recall"
    ).withColumn("best", col("threshold") == best_threshold)


def approx_precision_recall(
    spark: SparkSession, source: str, targets: Sequence[int] = range(5, 101, 5)
) -> DataFrame:
    """Estimate an amount threshold for each recall target, and compute exact metrics at each."""
    scored_df = staged(_score_by_amount(spark, source))
    quantiles_df = estimate_quantiles(
        scored_df.filter(LABEL), "amount", [100 - target for target in targets]
    )
    amount_by_percentile = {row.percent: row.amount for row in quantiles_df.collect()}
    thresholds = [amount_by_percentile.get(100 - target, 0.0) for target in targets]
    return (
        compute_confusion_counts(scored_df, LABEL, "amount", thresholds, inclusive=True)
        .filter("tp + fn > 0")
        .selectExpr(
            f"array({', '.join(map(str, targets))})[place] AS target_percent",
            f"CAST(threshold AS {dict(scored_df.dtypes)['amount']}) AS threshold",
            "tp",
            "fp",
            *metric_exprs("precision", "recall"),
        )
    )


def roc_auc(spark: SparkSession, source: str) -> DataFrame:
    """Compute the exact ROC AUC of payment amount, negated lead time and length of stay."""
    sources = Sources.at(spark, source)
    score_names = ["amount", "short_lead", "long_stay"]
    bookings_df = aggregate_labelled_bookings(
        sources,
        "-CAST(min(lead_time_days) AS DECIMAL(20, 0)) AS short_lead",
        "max(length_of_stay) AS long_stay",
    ).join(disable_broadcast(_get_max_payments(sources)), BOOKING, "left")
    auc_df = evaluate(
        cells(bookings_df, score_names, [LABEL]), LABEL, "value", ["column_name"]
    ).selectExpr(
        "column_name AS score_name",
        "tp + fn AS positives",
        "fp + tn AS negatives",
        "auc",
    )
    return fill_missing_groups(
        auc_df, {"score_name": score_names}, ["positives", "negatives"]
    )


def rule_leaderboard(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank the manually maintained fraud rules, individually and combined, by recall."""
    sources = Sources.at(spark, source)
    risk_flags_df = (
        with_risk_flags(get_booking_versions(sources["booking_log"]), sources, settings)
        .groupBy(*BOOKING)
        .agg(
            expr("any(risky_agency) AS risky_agency"),
            expr("any(risky_destination) AS risky_destination"),
        )
    )
    card_payments_df = (
        get_booking_payments(sources)
        .filter(f"payment_type = {text(CARD_PAYMENT)}")
        .groupBy(*BOOKING)
        .agg(expr("true AS card_payment"))
    )
    match_count_sql = "INT(risky_agency) + INT(risky_destination) + INT(card_payment)"
    bookings_df = (
        label_bookings(risk_flags_df, sources["fraud_cases"])
        .join(disable_broadcast(card_payments_df), BOOKING, "left")
        .fillna({"card_payment": False})
        .selectExpr(
            "*",
            f"{match_count_sql} >= 1 AS any_rule",
            f"{match_count_sql} >= 2 AS two_rules",
        )
    )
    rules = [
        "risky_agency",
        "risky_destination",
        "card_payment",
        "any_rule",
        "two_rules",
    ]
    predictions_df = cells(bookings_df, rules, [LABEL]).selectExpr(
        "column_name AS rule", LABEL, "INT(value) AS score"
    )
    counts_df = compute_confusion_counts(
        predictions_df, LABEL, "score", [0.5], by=["rule"]
    )
    metrics_df = fill_missing_groups(
        counts_df, {"rule": rules}, CONFUSION_COLUMNS
    ).selectExpr("rule", "tp", "fp", "fn", *metric_exprs("precision", "recall", "f1"))
    return rank_by(metrics_df, "recall", "rule")
