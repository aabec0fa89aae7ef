"""Top-N selection per group and ranking of results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from staywatch.functions.expressions import listed, quoted


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    limit: int = 1,
    rank: str | None = None,
) -> DataFrame:
    """Keep the first ``limit`` rows per key, optionally numbered from 1 in column ``rank``.

    ``order`` contains SQL sort expressions such as ``"amount DESC"``; nulls sort last. Spark
    applies the limit before the shuffle, so a hot key shuffles at most ``limit`` rows per input
    partition.
    """
    rank_col = rank or "_rank"
    order_by = ", ".join(f"{expression} NULLS LAST" for expression in order)
    rank_expr = f"row_number() OVER (PARTITION BY {listed(keys)} ORDER BY {order_by}) AS {quoted(rank_col)}"
    return (
        df.selectExpr("*", rank_expr)
        .filter(f"{quoted(rank_col)} <= {limit}")
        .drop("_rank")
    )


def rank_by(df: DataFrame, metric_col: str, name_col: str) -> DataFrame:
    """Add ``rank`` after ``name_col``, with 1 for the highest metric and ties broken by name.

    Intended for reports that fit in a single task, with one row per model, rule or feature.
    """
    rank_expr = f"row_number() OVER (ORDER BY {quoted(metric_col)} DESC NULLS LAST, {quoted(name_col)}) AS rank"
    return df.selectExpr(quoted(name_col), rank_expr, f"* EXCEPT ({quoted(name_col)})")
