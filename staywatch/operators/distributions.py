"""Per-class value distributions for a binary label, aggregated for charting."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from staywatch.functions.expressions import finite_or_null, quoted, safe_divide
from staywatch.operators.frames import cells
from staywatch.operators.joins import lookup_join
from staywatch.sources.workspace import staged


def histogram_by_class(
    df: DataFrame, column: str, label: str, start: float = -0.5, width: float = 1.0
) -> DataFrame:
    """Count both classes over shared bins, omitting bins that are empty for both.

    The last bin is the first whose midpoint is at or above the negative class's maximum, and it is
    the only one that includes its right edge. Values outside the bins are dropped.
    """
    bins_df = staged(
        _assign_bins(df, column, label, start, width)
        .groupBy(
            "label",
            "bin",
            expr(f"value = {_bin_edge_expr('bin', start, width)} AS on_edge"),
        )
        .agg(expr("count(*) AS found"), expr("max(value) AS largest"))
    )
    negative_max = bins_df.filter("NOT label").selectExpr("max(largest)").first()[0]
    last_bin = (
        -1
        if negative_max is None
        else math.ceil((negative_max - (start + width / 2)) / width)
    )
    in_range_df = bins_df.selectExpr(
        "label", "found", f"IF(on_edge AND bin - 1 = {last_bin}, bin - 1, bin) AS bin"
    ).filter(f"bin BETWEEN 0 AND {last_bin}")
    return _count_by_class(in_range_df, ["bin"], "found").selectExpr(
        f"label AS {quoted(label)}",
        "bin",
        f"{_bin_edge_expr('bin', start, width)} AS bin_start",
        f"{_bin_edge_expr('bin + 1', start, width)} AS bin_end",
        "row_count",
    )


def density(
    df: DataFrame, column: str, label: str, start: float = -0.5, width: float = 1.0
) -> DataFrame:
    """Return each class's non-empty histogram bins from ``start`` up, normalized to unit area."""
    bins_df = staged(
        _assign_bins(df, column, label, start, width)
        .filter("bin >= 0")
        .groupBy("label", "bin")
        .agg(expr("count(*) AS row_count"))
    )
    return _with_total(bins_df, ["label"]).selectExpr(
        f"label AS {quoted(label)}",
        "bin",
        f"{_bin_edge_expr('bin', start, width)} AS bin_start",
        "row_count",
        f"row_count / (total * {width!r}D) AS density",
    )


def value_shares_by_class(
    df: DataFrame, columns: Sequence[str], label: str
) -> DataFrame:
    """Return the count (0 if none) and within-class share per column, non-null value and class."""
    long_df = cells(df, columns, keep=[label]).filter("value IS NOT NULL")
    counts_df = staged(
        _count_by_class(
            long_df.withColumnRenamed(label, "label"), ["column_name", "value"], "1"
        )
    )
    return _with_total(counts_df, ["column_name", "label"]).selectExpr(
        "column_name",
        "value",
        f"label AS {quoted(label)}",
        "row_count",
        f"{safe_divide('row_count', 'total')} AS share",
    )


def _bin_edge_expr(bin_index: str, start: float, width: float) -> str:
    return f"({start!r}D + ({bin_index}) * {width!r}D)"


def _assign_bins(
    df: DataFrame, column: str, label: str, start: float, width: float
) -> DataFrame:
    """Return the finite values with their bin indices. Values below ``start`` go to bin -1."""
    approx_bin = f"floor((value - {start!r}D) / {width!r}D)"
    # Rounding can push a value just below an edge into the next bin; the comparison corrects that.
    bin_index = (
        f"{approx_bin} - INT(value < {_bin_edge_expr(approx_bin, start, width)})"
    )
    return (
        df.selectExpr(f"{quoted(label)} AS label", f"{finite_or_null(column)} AS value")
        .filter("value IS NOT NULL")
        .selectExpr("*", f"IF(value < {start!r}D, -1, {bin_index}) AS bin")
    )


def _count_by_class(df: DataFrame, keys: Sequence[str], weight: str) -> DataFrame:
    class_structs = (
        f"struct({label_value} AS label, sum(IF(label = {label_value}, {weight}, 0)) AS row_count)"
        for label_value in ("false", "true")
    )
    counts_df = df.groupBy(*keys).agg(
        expr(f"array({', '.join(class_structs)}) AS sides")
    )
    return counts_df.selectExpr(*keys, "inline(sides)")


def _with_total(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return lookup_join(
        counts_df, counts_df.groupBy(*keys).agg(expr("sum(row_count) AS total")), keys
    )
