"""Reshaping and combining DataFrames."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from staywatch.functions.expressions import quoted, text


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return functools.reduce(DataFrame.unionByName, dfs)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a table scan for costly per-row work if at least half the cores would be idle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )


def cells(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot columns into ``column_name`` and ``value`` rows, using their widest common type."""
    structs = (
        f"struct({text(name)} AS column_name, {quoted(name)} AS value)"
        for name in columns
    )
    return df.selectExpr(*map(quoted, keep), f"inline(array({', '.join(structs)}))")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``row_count`` per ``column_name`` and ``value`` in one pass, including nulls."""
    return (
        cells(df, columns)
        .groupBy("column_name", "value")
        .agg(expr("count(*) AS row_count"))
    )


def fill_missing_groups(
    counts_df: DataFrame, groups: Mapping[str, Iterable], zeros: Sequence[str]
) -> DataFrame:
    """Reindex a summary to have a row for every combination of the expected group values.

    In the added rows, the columns in ``zeros`` are 0 and the others are null.
    """
    expected_df = counts_df.sparkSession.range(1, numPartitions=1).drop("id")
    for column, values in groups.items():
        expected_df = expected_df.withColumn(column, explode(lit(list(values))))
    return expected_df.join(counts_df, list(groups), "left").fillna(0, list(zeros))
