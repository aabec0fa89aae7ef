"""Row-level flags and ratios. None of them fails on nulls or division by zero."""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide

from staywatch.functions.expressions import finite_or_null


def in_date_range(column: str, start_date: date, end_date: date | None) -> Column:
    """Check if a date or timestamp is in an inclusive date range, open-ended if the end is None."""
    day = col(column).cast("date")
    return day.between(start_date, end_date) if end_date else day >= start_date


def starts_with_any(column: str, prefixes: Sequence[str]) -> Column:
    """Check if a string starts with any of the prefixes, ignoring case. Null returns false."""
    upper = F.upper(column)
    matches = (upper.startswith(prefix.upper()) for prefix in prefixes)
    return coalesce(functools.reduce(operator.or_, matches, lit(False)), lit(False))


def relative_difference(column: str, baseline: str) -> Column:
    """Return ``(column - baseline) / baseline``; 0 for nulls or a zero or non-finite baseline."""
    finite_baseline = expr(finite_or_null(baseline))
    return coalesce(
        try_divide(col(column) - finite_baseline, finite_baseline), lit(0.0)
    )
