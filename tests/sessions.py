"""Test helpers for temporarily overriding Spark session config and inspecting query plans."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


@contextmanager
def configured(spark: SparkSession, options: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After a ``collect``, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()
