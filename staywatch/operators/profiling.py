"""Exact data profiling for any table, with one function per profile section.

Columns are unpivoted and pre-aggregated by value before the shuffle, so each section covers all
its columns in the same pass and a heavily skewed value shuffles only one row per task.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from staywatch.functions.expressions import finite_or_null, quoted, text
from staywatch.functions.ordering import count_at_or_below
from staywatch.operators.correlation import with_pair_names, pair_counts, pearson
from staywatch.operators.frames import (
    cells,
    union_all,
    value_counts,
    fill_missing_groups,
)
from staywatch.operators.ranking import top_n_per_key
from staywatch.operators.running import running

PERCENTILES = (5, 25, 50, 75, 95)

_FLOAT_TYPES = (FloatType, DoubleType)
_TEMPORAL_TYPES = (DateType, TimestampType, TimestampNTZType)


@dataclass(frozen=True)
class AlertThresholds:
    """Thresholds above which a column metric triggers an alert."""

    missing: float = 0.01
    imbalanced: float = 0.5
    zeros: float = 0.01
    skewed: float = 20.0
    correlated: float = 0.9


def get_columns_by_type(rows: DataFrame, *data_types: type[DataType]) -> list[str]:
    """Return the names of the columns matching any of the given types."""
    return [
        field.name for field in rows.schema if isinstance(field.dataType, data_types)
    ]


def select_as_doubles(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the columns as doubles, mapping non-finite values to null and booleans to 0 or 1."""
    return rows.selectExpr(
        *(f"{finite_or_null(name)} AS {quoted(name)}" for name in columns)
    )


def overview(rows: DataFrame) -> DataFrame:
    """Return a one-row summary of table size, null or NaN cells, and duplicate rows."""
    missing_flags = [f"INT({quoted(name)} IS NULL)" for name in rows.columns]
    missing_flags += [
        f"INT(isnan({quoted(name)}))"
        for name in get_columns_by_type(rows, *_FLOAT_TYPES)
    ]
    distinct_df = rows.groupBy(*map(quoted, rows.columns)).agg(
        expr("count(*) AS _copies")
    )
    missing_cells = f"coalesce(sum(_copies * ({' + '.join(missing_flags)})), 0)"
    return distinct_df.selectExpr(
        "coalesce(sum(_copies), 0) AS row_count",
        f"{len(rows.columns)} AS column_count",
        f"{missing_cells} AS missing_cells",
        f"{missing_cells} / (sum(_copies) * {len(rows.columns)}) AS missing_share",
        "coalesce(sum(_copies), 0) - count(*) AS duplicate_rows",
        "count_if(_copies > 1) AS duplicate_groups",
    )


def summarize_columns(rows: DataFrame) -> DataFrame:
    """Compute per-column null, distinct and singleton counts, entropy, and length or time range."""
    float_cols = get_columns_by_type(rows, *_FLOAT_TYPES)
    # Adding zero normalizes -0.0 to 0.0, so both cast to the same string.
    strings_df = rows.selectExpr(
        *(
            f"STRING({quoted(name)}{' + 0' if name in float_cols else ''}) AS {quoted(name)}"
            for name in rows.columns
        )
    )
    length = f"IF({_column_name_in_sql(get_columns_by_type(rows, StringType))}, BIGINT(length(value)), NULL)"
    timestamp = f"IF({_column_name_in_sql(get_columns_by_type(rows, *_TEMPORAL_TYPES))}, CAST(value AS TIMESTAMP_NTZ), NULL)"
    non_null_count = "IF(value IS NULL, NULL, row_count)"
    count_exprs = {
        "row_count": "sum(row_count)",
        "missing_count": "sum(IF(value IS NULL, row_count, 0))",
        "distinct_count": "count(value)",
        "single_count": f"count_if({non_null_count} = 1)",
    }
    stat_exprs = {
        "entropy": f"ln(sum({non_null_count})) - sum({non_null_count} * ln(row_count)) / sum({non_null_count})",
        "min_length": f"min({length})",
        "max_length": f"max({length})",
        "mean_length": f"sum({length} * row_count) / sum({non_null_count})",
        "earliest": f"min({timestamp})",
        "latest": f"max({timestamp})",
    }
    return _aggregate_by_column(
        value_counts(strings_df, rows.columns), rows.columns, count_exprs, stat_exprs
    )


def summarize_numeric_columns(*dfs: DataFrame) -> DataFrame:
    """Compute counts, range, moments and exact interpolated quantiles for each input column.

    Columns must be numeric and uniquely named across the inputs. Standard deviation, skewness and
    excess kurtosis use the bias-adjusted sample estimators.
    """
    columns = [name for df in dfs for name in df.columns]
    value_counts_df = union_all(
        value_counts(select_as_doubles(df, df.columns), df.columns) for df in dfs
    ).dropna()
    cumulative_df = running(
        value_counts_df, ["column_name"], ["value"], {"reached": "row_count"}
    )
    totals_df = cumulative_df.groupBy("column_name").agg(
        expr("sum(row_count) AS n"),
        expr("sum(value * row_count) / sum(row_count) AS centre"),
    )
    # One row per column, so the broadcast size is bounded by the schema.
    cumulative_df = cumulative_df.join(broadcast(totals_df), "column_name")

    def moment_sql(power: int) -> str:
        return f"sum(row_count * pow(value - centre, {power}) / n)"

    def quantile_sql(percent: int) -> str:
        index = f"{percent} * (n - 1) DIV 100"
        low, high = (
            f"max(IF(reached - row_count <= {index} + {i}, value, NULL))"
            for i in (0, 1)
        )
        return f"{low} + ({high} - {low}) * ({percent} * (max(n) - 1) % 100) / 100"

    n, has_variance = "DOUBLE(max(n))", "count(*) > 1"
    skewness = _adjusted_skewness_sql(
        f"try_divide({moment_sql(3)}, pow({moment_sql(2)}, 1.5))", n
    )
    excess = f"try_divide({moment_sql(4)}, pow({moment_sql(2)}, 2)) - 3"
    kurtosis = f"(({n} + 1) * ({excess}) + 6) * ({n} - 1) / (({n} - 2) * ({n} - 3))"
    count_exprs = {
        "value_count": "sum(row_count)",
        "zero_count": "sum(IF(value = 0, row_count, 0))",
        "negative_count": "sum(IF(value < 0, row_count, 0))",
    }
    stat_exprs = {
        "min_value": "min(value)",
        "max_value": "max(value)",
        "mean": f"IF({has_variance}, max(centre), max(value))",
        "stddev": f"sqrt(IF({has_variance}, {moment_sql(2)}, 0) * try_divide({n}, {n} - 1))",
        **{f"p{percent:02d}": quantile_sql(percent) for percent in PERCENTILES},
        "skewness": f"IF({has_variance}, {skewness}, NULL)",
        "kurtosis": f"IF({has_variance} AND {n} > 3, {kurtosis}, NULL)",
    }
    return _aggregate_by_column(cumulative_df, columns, count_exprs, stat_exprs)


def get_frequent_and_extreme_values(rows: DataFrame, limit: int = 10) -> DataFrame:
    """Return each column's most frequent, smallest and largest values as strings, with ranks."""
    sort_orders = {
        "frequent": ["row_count DESC", "value"],
        "smallest": ["value"],
        "largest": ["value DESC"],
    }
    columns_by_type: dict[str, list[str]] = {}
    for name, data_type in rows.dtypes:
        columns_by_type.setdefault(data_type, []).append(name)
    counts_dfs = [
        value_counts(rows, columns).filter("value IS NOT NULL")
        for columns in columns_by_type.values()
    ]
    return union_all(
        top_n_per_key(counts_df, ["column_name"], order, limit, rank="rank").selectExpr(
            "column_name",
            f"{text(kind)} AS kind",
            "rank",
            "STRING(value) AS value",
            "row_count",
        )
        for counts_df in counts_dfs
        for kind, order in sort_orders.items()
    )


def compute_joint_distributions(rows: DataFrame, num_bins: int = 20) -> DataFrame:
    """Compute a 2D histogram for each pair of numeric columns, omitting empty cells.

    Bins are equal-width and span each column's range. A value on an edge falls in the upper bin.
    """
    bounds = (
        f"struct(min({quoted(name)}), max({quoted(name)}))" for name in rows.columns
    )
    bins_by_column = {
        field.name: _bin_exprs(field, low or 0, high or 0, num_bins)
        for field, (low, high) in zip(rows.schema, rows.selectExpr(*bounds).first())
    }
    pairs = list(itertools.combinations(rows.columns, 2))
    histogram_df = pair_counts(
        rows, {pair: [bins_by_column[name][0] for name in pair] for pair in pairs}
    )
    lower_edges = ", ".join(
        f"{text(name)}, {edges}" for name, (_, edges) in bins_by_column.items()
    )
    return with_pair_names(histogram_df, pairs).selectExpr(
        "column_a",
        "column_b",
        "a AS bin_a",
        "b AS bin_b",
        f"map({lower_edges})[column_a][a] AS start_a",
        f"map({lower_edges})[column_b][b] AS start_b",
        "row_count",
    )


def _bin_exprs(field: StructField, low, high, num_bins: int) -> tuple[str, str]:
    """Build SQL for a value's bin index and for the array of lower bin edges.

    Edges are exact fractions, rounded up to the next value representable in the column's type.
    """
    edges = [
        Fraction(low) + (Fraction(high) - Fraction(low)) * i / num_bins
        for i in range(num_bins)
    ]

    def ceil_to_literal(edge: Fraction) -> str:
        if isinstance(field.dataType, _FLOAT_TYPES):
            nearest = float(edge)
            return f"{nearest if nearest >= edge else math.nextafter(nearest, math.inf)!r}D"
        scale = getattr(field.dataType, "scale", 0)
        return (
            f"{math.ceil(edge * 10**scale)}E-{scale}BD"
            if scale
            else str(math.ceil(edge))
        )

    column = quoted(field.name)
    inner_edges = [ceil_to_literal(edge) for edge in edges[1:]]
    bin_index = (
        count_at_or_below(f"array({', '.join(inner_edges)})", len(inner_edges), column)
        if high > low
        else "0"
    )
    bin_expr = f"IF({column} IS NULL, NULL, {bin_index})"
    return bin_expr, f"array({', '.join(f'{float(edge)!r}D' for edge in edges)})"


def alerts(
    rows: DataFrame,
    limits: AlertThresholds = AlertThresholds(),
    summary: DataFrame | None = None,
    correlations: DataFrame | None = None,
) -> DataFrame:
    """Return one row per column and triggered ``alert``, with the ``measure`` that triggered it.

    NaN and infinite values count as missing, and undefined metrics never trigger an alert. If the
    table has no such values, precomputed ``summarize_columns`` and ``pearson`` results can be
    passed as ``summary`` and ``correlations``.
    """
    rows = rows.withColumns(
        {
            name: expr(finite_or_null(name))
            for name in get_columns_by_type(rows, *_FLOAT_TYPES)
        }
    )
    is_string = _column_name_in_sql(get_columns_by_type(rows, StringType))
    imbalance = f"IF({is_string} AND distinct_count > 1, 1 - entropy / ln(distinct_count), NULL)"
    alert_dfs = [
        _evaluate_alert_rules(
            summarize_columns(rows) if summary is None else summary,
            constant=("distinct_count", "= 1"),
            unique=("IF(distinct_count = row_count, distinct_count, NULL)", "> 1"),
            missing=("try_divide(missing_count, row_count)", f"> {limits.missing!r}D"),
            imbalanced=(imbalance, f"> {limits.imbalanced!r}D"),
        )
    ]
    if numeric_cols := get_columns_by_type(rows, NumericType):
        skewness = _adjusted_skewness_sql("skewness(value)", "DOUBLE(count(value))")
        distribution_df = (
            cells(select_as_doubles(rows, numeric_cols), numeric_cols)
            .groupBy("column_name")
            .agg(
                expr("count_if(value = 0) / count(*) AS zero_share"),
                expr(f"IF(min(value) < max(value), abs({skewness}), NULL) AS skew"),
            )
        )
        max_correlation_df = (
            (pearson(rows, numeric_cols) if correlations is None else correlations)
            .filter(
                col("column_a").isin(numeric_cols) & col("column_b").isin(numeric_cols)
            )
            .filter("column_a != column_b")
            .groupBy(expr("column_a AS column_name"))
            .agg(expr("max(abs(correlation)) AS strongest"))
        )
        alert_dfs += [
            _evaluate_alert_rules(
                distribution_df,
                zeros=("zero_share", f"> {limits.zeros!r}D"),
                skewed=("skew", f"> {limits.skewed!r}D"),
            ),
            _evaluate_alert_rules(
                max_correlation_df,
                correlated=("strongest", f"> {limits.correlated!r}D"),
            ),
        ]
    return union_all(alert_dfs)


def _evaluate_alert_rules(metrics_df: DataFrame, **rules: tuple[str, str]) -> DataFrame:
    """Return the triggered alerts. Each rule is a ``(metric, comparison)`` pair of SQL strings."""
    checks = (
        f"struct({text(alert)} AS alert, DOUBLE({metric}) AS measure, {metric} {comparison} AS holds)"
        for alert, (metric, comparison) in rules.items()
    )
    results_df = metrics_df.selectExpr(
        "column_name", f"inline(array({', '.join(checks)}))"
    )
    return results_df.filter("holds").drop("holds")


def _adjusted_skewness_sql(population_skewness: str, n: str) -> str:
    return (
        f"IF({n} > 2, {population_skewness} * sqrt({n} * ({n} - 1)) / ({n} - 2), NULL)"
    )


def _column_name_in_sql(columns: Sequence[str]) -> str:
    return f"column_name IN ({', '.join(map(text, columns))})" if columns else "false"


def _aggregate_by_column(
    values_df: DataFrame,
    columns: Sequence[str],
    count_exprs: Mapping[str, str],
    stat_exprs: Mapping[str, str],
) -> DataFrame:
    """Aggregate by ``column_name``. Columns with no rows get zero counts and null statistics."""
    agg_exprs = (
        expr(f"{sql} AS {name}") for name, sql in {**count_exprs, **stat_exprs}.items()
    )
    summary = values_df.groupBy("column_name").agg(*agg_exprs)
    return fill_missing_groups(summary, {"column_name": columns}, list(count_exprs))
