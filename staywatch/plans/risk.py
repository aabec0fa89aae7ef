"""Manually maintained risk rules and the reports a fraud team uses to update them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from staywatch.functions.expressions import text
from staywatch.functions.ordering import nulls_last_struct
from staywatch.functions.scalars import starts_with_any
from staywatch.operators.joins import lookup_join, with_membership_flag
from staywatch.operators.running import with_row_number
from staywatch.plans.labels import (
    BOOKING,
    get_booking_versions,
    compute_fraud_rates,
    in_period,
    label_bookings,
    get_cases_in_period,
    with_label,
)
from staywatch.settings import DEFAULT_SETTINGS, NO_CHECK_RATE, Settings
from staywatch.sources.readers import Sources
from staywatch.sources.workspace import staged

NO_CHECK_RATE_EXPR = (
    f"IF(checkrate_ts IS NULL, {text(NO_CHECK_RATE)}, '') AS no_check_rate"
)


def _get_destination_countries(sources: Sources, settings: Settings) -> DataFrame:
    destinations = sources["destinations"].filter(
        f"company = {text(settings.destination_company)}"
    )
    return destinations.selectExpr("destination_id AS destination_code", "country_code")


def _has_risky_agency_prefix(column: str, settings: Settings) -> Column:
    return starts_with_any(column, settings.risky_agency_prefixes)


def with_risk_flags(df: DataFrame, sources: Sources, settings: Settings) -> DataFrame:
    """Add the non-null boolean columns ``risky_agency`` and ``risky_destination``."""
    risky_destinations = _get_destination_countries(sources, settings).filter(
        col("country_code").isin(*settings.risky_countries)
    )
    flagged_df = df.withColumn(
        "risky_agency", _has_risky_agency_prefix("client_reference", settings)
    )
    return with_membership_flag(
        flagged_df, risky_destinations, ["destination_code"], "risky_destination"
    )


def risk_flags(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the risky agency, risky destination and skipped rate check flags for each log row."""
    sources = Sources.at(spark, source)
    return with_risk_flags(sources["booking_log"], sources, settings).selectExpr(
        "booking_ref",
        "booking_ts",
        "risky_agency",
        "risky_destination",
        NO_CHECK_RATE_EXPR,
    )


def fraud_by_destination_country(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank destination countries by confirmed fraud count, for updating ``risky_countries``."""
    sources = Sources.at(spark, source)
    versions = get_booking_versions(sources["booking_log"])
    countries = _get_destination_countries(sources, settings).dropna()
    versions_with_country = lookup_join(
        versions, countries, ["destination_code"], "inner"
    )
    bookings = versions_with_country.select(*BOOKING, "country_code").distinct()
    rates = compute_fraud_rates(
        with_label(bookings, sources["fraud_cases"]), "country_code"
    )
    return with_row_number(rates, [], ["-fraud_bookings", "country_code"], "rank")


def fraud_by_agency_prefix(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute fraud rates by agency reference prefix, for updating ``risky_agency_prefixes``."""
    sources = Sources.at(spark, source)
    bookings = (
        get_booking_versions(sources["booking_log"])
        .selectExpr(
            *BOOKING,
            "upper(regexp_extract(client_reference, '^[A-Za-z]+', 0)) AS prefix",
        )
        .filter("prefix != ''")
        .distinct()
    )
    rates = compute_fraud_rates(with_label(bookings, sources["fraud_cases"]), "prefix")
    return rates.withColumn("listed", _has_risky_agency_prefix("prefix", settings))


def fraud_lead_time_cap(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Derive the lead-time cap from confirmed fraud and count bookings above it per channel."""
    sources = Sources.at(spark, source)
    version_struct = nulls_last_struct(["booking_ts", "lead_time_days", "channel"])
    first_versions = (
        get_booking_versions(sources["booking_log"])
        .filter(in_period("booking_ts", settings))
        .groupBy(*BOOKING)
        .agg(expr(f"min({version_struct}) AS first"))
    )
    labelled = label_bookings(first_versions, get_cases_in_period(sources, settings))
    counts = staged(
        labelled.groupBy("first.channel", "first.lead_time_days", "is_fraud").count()
    )
    cap = counts.filter("is_fraud").selectExpr("max(lead_time_days)").first()[0]
    return (
        counts.withColumn("cap", lit(cap).cast("bigint"))
        .groupBy("channel", "cap")
        .agg(
            expr("sum(count) AS bookings"),
            expr("sum(IF(lead_time_days > cap, count, 0)) AS over_cap"),
            expr("sum(IF(lead_time_days IS NULL, count, 0)) AS no_lead_time"),
        )
    )
