"""Data quality checks to run on the source tables before a build."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull

from staywatch.functions.expressions import all_present, listed, text
from staywatch.operators.frames import union_all
from staywatch.plans.bookings import get_client_accounts, get_booking_payments
from staywatch.plans.documents import with_document_fields
from staywatch.plans.labels import (
    BOOKING,
    in_period,
    label_bookings,
    get_cases_in_period,
)
from staywatch.settings import DEFAULT_SETTINGS, Settings
from staywatch.sources.readers import Sources
from staywatch.sources.schemas import SCHEMAS


def source_schema_check(spark: SparkSession, source: str) -> DataFrame:
    """Validate all sources against their declared schemas, and count nulls per column."""
    sources = Sources.at(spark, source)
    sources.verify()

    def profile_table(table: str) -> DataFrame:
        column_stats_sql = ", ".join(
            f"""struct({text(name)} AS column_name, {text(data_type)} AS data_type,
                count(*) AS row_count, count(*) - count({name}) AS null_count)"""
            for name, data_type in sources[table].dtypes
        )
        summary_df = sources[table].selectExpr(f"array({column_stats_sql}) AS columns")
        return summary_df.selectExpr(f"{text(table)} AS table_name", "inline(columns)")

    return union_all(map(profile_table, SCHEMAS))


def booking_filter_funnel(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count log rows by the first filter, if any, that excludes them from the labelled table."""
    sources = Sources.at(spark, source)
    is_valid_lead_time = f"lead_time_days <= {settings.max_lead_time_days}"
    is_web = f"coalesce(application, channel) = {text(settings.web_application)}"
    # Count the rows remaining per booking after each filter.
    remaining_counts_df = (
        with_document_fields(sources.spread("booking_log"), ["application"])
        .withColumn(
            "in_period", in_period("booking_ts", settings) & isnotnull("booking_ref")
        )
        .groupBy(*BOOKING)
        .agg(
            expr("count(*) AS logged"),
            expr("count(booking_ref) AS numbered"),
            expr("count_if(in_period) AS dated"),
            expr(f"count_if(in_period AND {is_valid_lead_time}) AS timely"),
            expr(f"count_if(in_period AND {is_valid_lead_time} AND {is_web}) AS web"),
        )
    )
    outcome_exprs = {
        "no_reference": "logged - numbered",
        "outside_period": "numbered - dated",
        "lead_time": "dated - timely",
        "not_web": "timely - usable",
        "later_version": "usable - least(usable, 1)",
        "kept": "least(usable, 1)",
    }
    outcome_structs_sql = ", ".join(
        f"""struct({text(outcome)} AS outcome, {is_fraud} AS is_fraud,
            coalesce(sum({count_expr}) FILTER (WHERE is_fraud = {is_fraud}), 0) AS row_count)"""
        for outcome, count_expr in outcome_exprs.items()
        for is_fraud in (False, True)
    )
    return (
        label_bookings(remaining_counts_df, get_cases_in_period(sources, settings))
        .selectExpr("*", "IF(is_fraud, timely, web) AS usable")
        .selectExpr(f"array({outcome_structs_sql}) AS lines")
        .selectExpr("inline(lines)")
    )


def lookup_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """List join keys with conflicting payment, client or price rows, which would cause fan-out."""
    sources = Sources.at(spark, source)
    return union_all(
        [
            _find_key_conflicts(
                "payment_audit", get_booking_payments(sources), BOOKING
            ),
            _find_key_conflicts(
                "client_master", get_client_accounts(sources), ["credential_key"]
            ),
            _find_key_conflicts(
                "price_stats", sources["price_stats"], ["hotel_code", "arrival_month"]
            ),
        ]
    )


def _find_key_conflicts(
    table_name: str, df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    return (
        df.filter(all_present(key_columns))
        .groupBy(*df.columns)
        .count()
        .groupBy(*key_columns)
        .agg(expr("count(*) AS variants"), expr("sum(count) AS row_count"))
        .filter("variants > 1")
        .selectExpr(
            f"{text(table_name)} AS source",
            f"concat_ws('/', {listed(key_columns)}) AS lookup_key",
            "variants",
            "row_count",
        )
    )
