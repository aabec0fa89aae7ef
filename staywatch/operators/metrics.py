"""Confusion matrix counts at given score thresholds, and the derived classification metrics."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from staywatch.functions.expressions import quoted, safe_divide, text

CONFUSION_COLUMNS = ["tp", "fp", "fn", "tn"]

# Multiply counts as decimals or doubles to avoid bigint overflow on large tables.
_DETERMINANT = "(CAST(tp AS DECIMAL(17, 0)) * tn - CAST(fp AS DECIMAL(17, 0)) * fn)"
_CHANCE_DISAGREEMENT = "DOUBLE(tp + fp) * (fp + tn) + DOUBLE(tp + fn) * (fn + tn)"
_MCC_DENOMINATOR = "sqrt(DOUBLE(tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))"

# Metrics for the positive class. 0/0 evaluates to 0.
METRICS = {
    "accuracy": safe_divide("tp + tn", "tp + fp + fn + tn"),
    "recall": safe_divide("tp", "tp + fn"),
    "precision": safe_divide("tp", "tp + fp"),
    "f1": safe_divide("2 * tp", "2 * tp + fp + fn"),
    "kappa": f"greatest(-1D, least(1D, {safe_divide(f'2 * {_DETERMINANT}', _CHANCE_DISAGREEMENT)}))",
    "mcc": f"greatest(-1D, least(1D, {safe_divide(_DETERMINANT, _MCC_DENOMINATOR)}))",
}
_NEGATIVE_CLASS_METRICS = {
    "precision": safe_divide("tn", "tn + fn"),
    "recall": safe_divide("tn", "tn + fp"),
    "f1": safe_divide("2 * tn", "2 * tn + fp + fn"),
}


def compute_confusion_counts(
    scored_df: DataFrame,
    label_col: str,
    score_col: str,
    thresholds: Sequence[float | Decimal],
    by: Sequence[str] = (),
    inclusive: bool = False,
) -> DataFrame:
    """Compute ``tp``, ``fp``, ``fn`` and ``tn`` per group and ``threshold`` in a single pass.

    A row is predicted positive if its score exceeds the threshold, or equals it if ``inclusive``.
    ``place`` is the zero-based index into ``thresholds``. Rows with a null score are excluded.
    """
    is_positive = quoted(label_col)

    def counts_sql(threshold: float | Decimal) -> str:
        literal = (
            f"{threshold:f}BD" if isinstance(threshold, Decimal) else f"{threshold!r}D"
        )
        is_flagged = f"{quoted(score_col)} {'>=' if inclusive else '>'} {literal}"
        tp = f"count_if({is_positive} AND {is_flagged})"
        fp = f"count_if(NOT {is_positive} AND {is_flagged})"
        return f"""struct({literal} AS threshold, {tp} AS tp, {fp} AS fp,
            count_if({is_positive}) - {tp} AS fn, count_if(NOT {is_positive}) - {fp} AS tn)"""

    group_cols = list(map(quoted, by))
    return (
        scored_df.filter(f"{quoted(score_col)} IS NOT NULL")
        .groupBy(*group_cols)
        .agg(expr(f"array({', '.join(map(counts_sql, thresholds))}) AS counts"))
        .selectExpr(*group_cols, "posexplode(counts) AS (place, found)")
        .selectExpr(*group_cols, "place", "found.*")
    )


def metric_exprs(*names: str) -> list[str]:
    """Return SQL expressions that compute the named metrics from confusion counts."""
    return [f"{METRICS[name]} AS {name}" for name in names]


def class_report_sql(class_names: tuple[str, str]) -> str:
    """Build SQL for a classification report from confusion counts, as an array of four structs.

    The entries are the negative and positive classes, labeled with ``class_names``, followed by
    their macro and support-weighted averages.
    """
    negatives = "(tn + fp)"
    positives = "(tp + fn)"
    total = "(tp + fp + fn + tn)"
    metric_pairs = {
        name: (negative, METRICS[name])
        for name, negative in _NEGATIVE_CLASS_METRICS.items()
    }
    report_rows = [
        (class_names[0], negatives, "{0}"),
        (class_names[1], positives, "{1}"),
        ("macro avg", total, "({0} + {1}) / 2"),
        (
            "weighted avg",
            total,
            safe_divide(f"{{0}} * {negatives} + {{1}} * {positives}", total),
        ),
    ]
    structs = (
        f"""struct({text(label)} AS label,
            {', '.join(f'{template.format(*pair)} AS {name}' for name, pair in metric_pairs.items())},
            {support} AS support, {METRICS['accuracy']} AS accuracy)"""
        for label, support, template in report_rows
    )
    return f"array({', '.join(structs)})"
