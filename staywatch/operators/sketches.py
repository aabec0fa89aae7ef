"""Single-pass, fixed-memory estimates for exploring tables too large to profile exactly.

Sketches are merged in a two-level tree aggregation, first within bundles of partitions, so that no
task receives a sketch from every partition.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from staywatch.functions.expressions import quoted, text

# 2**15 HyperLogLog registers give a standard error of 0.6%.
REGISTER_BITS = 15
# The KLL sketch is exact up to this many rows; beyond that, the rank error is about 0.02%.
QUANTILE_SKETCH_SIZE = 16_000
# Caps the number of sketches a task merges per aggregate, for up to a million partitions.
PARTITIONS_PER_BUNDLE = 1_000


def _aggregate_by_bundle(
    rows: DataFrame, agg_exprs: Iterable[str], by: Sequence[str] = ()
) -> DataFrame:
    bundled_df = rows.selectExpr(
        "*", f"spark_partition_id() DIV {PARTITIONS_PER_BUNDLE} AS _bundle"
    )
    return bundled_df.groupBy("_bundle", *by).agg(*map(expr, agg_exprs))


def distinct_estimates(rows: DataFrame) -> DataFrame:
    """Return the exact non-null count and approximate distinct count for each column."""

    def sketch_sql(column: str) -> str:
        # Hash first to support any data type, and empty strings, which the sketch would skip.
        sketch = f"hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {REGISTER_BITS})"
        return f"struct(count({column}) AS n, {sketch} AS sketch) AS {column}"

    def estimate_sql(name: str) -> str:
        count = f"coalesce(sum({quoted(name)}.n), 0)"
        estimate = f"hll_sketch_estimate(hll_union_agg({quoted(name)}.sketch, true))"
        return f"""struct({text(name)} AS column_name, {count} AS value_count,
            least({count}, {estimate}) AS distinct_estimate)"""

    sketches_df = _aggregate_by_bundle(
        rows, (sketch_sql(quoted(name)) for name in rows.columns)
    )
    summary_df = sketches_df.selectExpr(
        f"array({', '.join(map(estimate_sql, rows.columns))}) AS columns"
    )
    return summary_df.selectExpr("inline(columns)")


def estimate_frequent_values(rows: DataFrame, min_support: float) -> DataFrame:
    """Find all values in each column with a relative frequency of at least ``min_support``.

    Values below half that frequency are never returned. ``total`` is exact, and the error in
    ``count_estimate`` is less than ``total * min_support / 4``.
    """
    # Sketch error is below total * 3 / max_tracked. The cutoff is midway between the two bounds.
    max_tracked = math.ceil(16 / min_support)
    cutoff = 0.75 * min_support

    def sketch_sql(name: str) -> str:
        column = quoted(name)
        sketch = f"approx_top_k_accumulate(STRING({column}), {max_tracked})"
        return f"""struct({text(name)} AS column_name, count({column}) AS n,
            {sketch} FILTER (WHERE {column} IS NOT NULL) AS sketch)"""

    merged_sketch = f"approx_top_k_combine(sketch, {max_tracked})"
    top_k = f"approx_top_k_estimate({merged_sketch}, {math.ceil(2 / min_support)})"
    return (
        _aggregate_by_bundle(
            rows, [f"array({', '.join(map(sketch_sql, rows.columns))}) AS columns"]
        )
        .selectExpr("inline(columns)")
        .groupBy("column_name")
        .agg(expr("sum(n) AS total"), expr(f"{top_k} AS top"))
        .selectExpr("column_name", "inline(top) AS (value, count_estimate)", "total")
        .filter(f"count_estimate >= total * {cutoff!r}D")
    )


def estimate_quantiles(
    rows: DataFrame, column: str, percentiles: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Return an approximate quantile per group and ``percent``, with the group's ``value_count``.

    The column must be a decimal with precision up to 18. Values are sketched as unscaled integers,
    such as cents, so every result occurs in the data, which doubles could not guarantee.
    """
    value_col = quoted(column)
    group_cols = list(map(quoted, by))
    data_type = rows.schema[column].dataType
    scale_factor = 10**data_type.scale
    sketch = f"kll_sketch_agg_bigint(BIGINT({value_col} * {scale_factor}), {QUANTILE_SKETCH_SIZE})"
    probabilities = ", ".join(f"{percent / 100!r}D" for percent in percentiles)
    merged_sketch = f"kll_merge_agg_bigint(sketch, {QUANTILE_SKETCH_SIZE}) AS sketch"
    non_null_df = rows.filter(f"{value_col} IS NOT NULL")
    return (
        _aggregate_by_bundle(
            non_null_df, ["count(*) AS n", f"{sketch} AS sketch"], group_cols
        )
        .groupBy(*group_cols)
        .agg(expr("sum(n) AS value_count"), expr(merged_sketch))
        .filter("value_count > 0")
        .selectExpr(
            "*",
            f"posexplode(kll_sketch_get_quantile_bigint(sketch, array({probabilities})))",
        )
        .selectExpr(
            *group_cols,
            f"array({', '.join(map(str, percentiles))})[pos] AS percent",
            "value_count",
            f"CAST(col / {scale_factor}BD AS {data_type.simpleString()}) AS {value_col}",
        )
    )
