"""Exact classification curves and AUC, using every distinct score as a threshold.

Rows are first counted per distinct score, and ``operators.running`` then computes cumulative
sums, so no single task processes a whole curve.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from staywatch.functions.expressions import quoted, safe_divide
from staywatch.operators.joins import lookup_join
from staywatch.operators.metrics import METRICS, metric_exprs
from staywatch.operators.running import running


def counts_by_threshold(
    scored_df: DataFrame,
    score: str,
    conditions: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Count the rows matching each SQL condition, per group and distinct score (``threshold``).

    ``<name>`` counts rows at or above the threshold, and ``<name>_at`` rows exactly at it.
    """
    count_exprs = (
        expr(f"count_if({condition}) AS {name}_at")
        for name, condition in conditions.items()
    )
    # Drop null scores by their count. A filter on the score would be pushed down and evaluate the
    # model a second time.
    counts_df = (
        scored_df.groupBy(*by, expr(f"{quoted(score)} AS threshold"))
        .agg(expr(f"count({quoted(score)}) AS _scored"), *count_exprs)
        .filter("_scored > 0")
        .drop("_scored")
    )
    return running(
        counts_df, by, ["-threshold"], {name: f"{name}_at" for name in conditions}
    )


def with_precision_recall(
    counts_df: DataFrame, tp: str = "tp", fp: str = "fp"
) -> DataFrame:
    """Add ``precision`` and ``recall`` to an ungrouped result of ``counts_by_threshold``."""
    num_positives = counts_df.selectExpr(f"coalesce(sum({tp}_at), 0)").first()[0]
    return counts_df.selectExpr(
        "*",
        f"{safe_divide(tp, f'{tp} + {fp}')} AS precision",
        f"{safe_divide(tp, f'{num_positives}L')} AS recall",
    )


def precision_recall(scored_df: DataFrame, label: str, score: str) -> DataFrame:
    """Compute ``tp``, ``fp``, ``precision`` and ``recall`` at each inclusive score threshold."""
    counts_df = counts_by_threshold(scored_df, score, _class_conditions(label))
    return with_precision_recall(counts_df).drop("tp_at", "fp_at")


def operating_points(
    curve_df: DataFrame, min_recall: float, min_precision: float
) -> DataFrame:
    """Return the thresholds where ``recall > min_recall`` and ``precision >= min_precision``."""
    return curve_df.filter(
        f"recall > {min_recall!r}D AND precision >= {min_precision!r}D"
    )


def evaluate(
    scored_df: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Compute ROC AUC, the confusion matrix and classification metrics per group.

    Scores above ``threshold`` are predicted positive. ``auc`` is the fraction of positive-negative
    pairs ranked correctly, with ties counting half, and is null if a class is empty. It is derived
    from cumulative counts without enumerating the pairs.
    """
    predicted_positive = f"threshold > {threshold!r}D"
    auc_numerator = "sum(CAST(fp_at AS DECIMAL(17, 0)) * (2 * tp - tp_at))"
    return (
        counts_by_threshold(scored_df, score, _class_conditions(label), by)
        .groupBy(*by)
        .agg(
            expr(f"coalesce(sum(tp_at) FILTER (WHERE {predicted_positive}), 0) AS tp"),
            expr(f"coalesce(sum(fp_at) FILTER (WHERE {predicted_positive}), 0) AS fp"),
            expr(
                f"coalesce(sum(tp_at) FILTER (WHERE NOT {predicted_positive}), 0) AS fn"
            ),
            expr(
                f"coalesce(sum(fp_at) FILTER (WHERE NOT {predicted_positive}), 0) AS tn"
            ),
            expr(f"try_divide({auc_numerator}, 2D * sum(tp_at) * sum(fp_at)) AS auc"),
        )
        .selectExpr("*", *metric_exprs(*METRICS))
    )


def ks_statistic(
    rows: DataFrame, label: str, value: str, by: Sequence[str]
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov statistic per group, as ``gap``.

    This is the maximum distance between the two classes' cumulative distributions of ``value``.
    It ranges from 0 to 1 and is null if a class is empty.
    """
    counts_df = counts_by_threshold(rows, value, _class_conditions(label), by)
    totals_df = counts_df.groupBy(*by).agg(
        expr("sum(tp_at) AS positives"), expr("sum(fp_at) AS negatives")
    )
    return (
        lookup_join(counts_df, totals_df, by, nulls_match=True)
        .groupBy(*by, "positives", "negatives")
        .agg(
            expr(
                "max(abs(try_divide(tp, positives) - try_divide(fp, negatives))) AS gap"
            )
        )
    )


def _class_conditions(label: str) -> dict[str, str]:
    return {"tp": quoted(label), "fp": f"NOT {quoted(label)}"}
