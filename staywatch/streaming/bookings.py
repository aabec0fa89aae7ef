"""Streaming jobs that maintain each booking's first version, label and daily rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from staywatch.functions.ordering import nulls_last_struct
from staywatch.plans.labels import BOOKING, get_booking_versions
from staywatch.plans.prices import daily_rates
from staywatch.settings import DEFAULT_SETTINGS, Settings
from staywatch.sources.readers import read_stream
from staywatch.sources.store import TableStore
from staywatch.streaming.sinks import upsert_stream


def stream_first_versions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert each booking's earliest version, handling versions that arrive out of order."""
    value_columns = ["credential", "hotel_code", "lead_time_days"]
    first_versions = (
        get_booking_versions(read_stream(spark, source, "booking_log"))
        .filter("booking_ts IS NOT NULL")
        .groupBy(*BOOKING)
        .agg(
            expr(f"min({nulls_last_struct(['booking_ts', *value_columns])}) AS first"),
            expr("max(booking_ts) AS last_ts"),
            expr("count(*) AS log_rows"),
        )
        .selectExpr(
            *BOOKING,
            "first.booking_ts AS first_ts",
            *(f"first.{name}" for name in value_columns),
            "last_ts",
            "log_rows",
        )
    )
    return upsert_stream(
        first_versions, TableStore.for_run(spark, target), "first_versions", BOOKING
    )


def stream_case_labels(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert booking labels as fraud cases are confirmed, whether before or long after the booking."""
    versions = read_stream(spark, source, "booking_log").selectExpr(
        *BOOKING, "booking_ts", "false AS is_case"
    )
    cases = read_stream(spark, source, "fraud_cases").selectExpr("*", "true AS is_case")
    labels = (
        versions.unionByName(cases, allowMissingColumns=True)
        .filter("booking_ref IS NOT NULL")
        .groupBy(*BOOKING)
        .agg(
            expr("min(booking_ts) AS first_ts"),
            expr("any(is_case) AS is_fraud"),
            expr("count_if(is_case) AS case_rows"),
            expr("min(created_date) AS first_case_date"),
            expr("any(NOT is_case) AS is_booked"),
        )
        .filter("is_booked")
        .drop("is_booked")
    )
    return upsert_stream(
        labels, TableStore.for_run(spark, target), "case_labels", BOOKING
    )


def stream_daily_rate(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Upsert each booking's daily rate as sales lines, reversals and compensations arrive."""
    rates = daily_rates(read_stream(spark, source, "sales_lines"), settings)
    return upsert_stream(
        rates, TableStore.for_run(spark, target), "daily_rates", BOOKING
    )
