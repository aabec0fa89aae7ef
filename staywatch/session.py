"""SparkSession factory with project defaults. The jobs also run on any existing session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession


def create_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` supplies it."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        # Recording the Python call site of every expression slows down building wide plans.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # A single table build generates more classes than the default codegen cache size of 100.
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    builder = SparkSession.builder.appName("staywatch").config(
        map={**defaults, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
