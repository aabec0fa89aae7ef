"""Helpers for reading corpus tables and joining results back to their input rows."""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from staywatch.functions.expressions import quoted
from staywatch.sources.files import Location
from staywatch.sources.readers import source_path

# Approximate minimum size of the file split that Spark assigns to a scan task.
SPLIT_BYTES = 4 * 2**20


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the source directory."""
    return spark.read.parquet(source_path(source, name))


def read_texts(spark: SparkSession, source: str, name: str = "documents") -> DataFrame:
    """Read a table for costly per-row work, repartitioning across cores if too small to split."""
    parallelism = spark.sparkContext.defaultParallelism
    n_files, size, _ = Location(spark, source_path(source, name)).signature()
    df = read_table(spark, source, name)
    return (
        df.repartition(parallelism)
        if n_files < parallelism and size < parallelism * SPLIT_BYTES
        else df
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def non_conflicting_columns(df: DataFrame, reserved: Iterable[str]) -> list[str]:
    """Return the quoted names of the columns not in ``reserved``, ignoring case."""
    reserved_lower = {name.lower() for name in reserved}
    return [quoted(name) for name in df.columns if name.lower() not in reserved_lower]


def left_join_null_safe(
    df: DataFrame, lookup_df: DataFrame, on: Mapping[str, str]
) -> DataFrame:
    """Left join ``df`` to ``lookup_df`` using null-safe equality on the join keys.

    ``on`` maps each join key of ``lookup_df`` to a SQL expression over ``df``. The other columns of
    ``lookup_df`` replace those of the same name; no column name in ``df`` can break the join.
    """
    value_cols = [name for name in lookup_df.columns if name not in on]
    passthrough_cols = non_conflicting_columns(df, value_cols)
    key_exprs = (f"{expression} AS {key}" for key, expression in on.items())
    aliased_cols = (f"{name} AS _own{i}" for i, name in enumerate(passthrough_cols))
    left = df.selectExpr(*aliased_cols, *key_exprs).alias("l")
    right = lookup_df.alias("r")
    conditions = (col(f"l.{key}").eqNullSafe(col(f"r.{key}")) for key in on)
    return left.join(
        right, functools.reduce(operator.and_, conditions), "left"
    ).selectExpr(
        *(f"_own{i} AS {name}" for i, name in enumerate(passthrough_cols)), *value_cols
    )
