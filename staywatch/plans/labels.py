"""Label bookings as fraud and reconcile confirmed cases against the labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, get, isnull, lit, when

from staywatch.functions.scalars import in_date_range
from staywatch.operators.joins import lookup_join, with_membership_flag
from staywatch.operators.running import running
from staywatch.plans.prices import IS_HOTEL_SALE, get_sales_with_booking_ref
from staywatch.settings import DEFAULT_SETTINGS, Settings
from staywatch.sources.readers import Sources

BOOKING = ["booking_ref"]


def in_period(column: str, settings: Settings) -> Column:
    """Check whether a date or timestamp is in the labelled period, including its entire last day."""
    return in_date_range(column, settings.period_start, settings.period_end)


def get_booking_versions(log: DataFrame) -> DataFrame:
    """Filter out failed booking attempts, which have no ``booking_ref``."""
    return log.filter("booking_ref IS NOT NULL")


def get_cases_in_period(sources: Sources, settings: Settings) -> DataFrame:
    """Return the fraud cases confirmed in the labelled period."""
    return sources["fraud_cases"].filter(in_period("created_date", settings))


def with_label(df: DataFrame, cases: DataFrame) -> DataFrame:
    """Add an ``is_fraud`` flag that is true when the row's booking appears in ``cases``."""
    return with_membership_flag(df, cases, BOOKING, "is_fraud")


def label_bookings(bookings: DataFrame, cases: DataFrame) -> DataFrame:
    """Add ``is_fraud`` like ``with_label``, reusing the shuffle of a preceding groupBy on booking."""
    fraud_labels = cases.groupBy(*BOOKING).agg(expr("true AS is_fraud"))
    return bookings.join(fraud_labels, BOOKING, "left").fillna({"is_fraud": False})


def aggregate_labelled_bookings(sources: Sources, *agg_exprs: str) -> DataFrame:
    """Aggregate the log to one row per booking with SQL expressions and label it using all cases."""
    versions = get_booking_versions(sources["booking_log"])
    if agg_exprs:
        bookings = versions.groupBy(*BOOKING).agg(*map(expr, agg_exprs))
    else:
        bookings = versions.select(*BOOKING).distinct()
    return label_bookings(bookings, sources["fraud_cases"])


def compute_fraud_rates(bookings: DataFrame, group_column: str) -> DataFrame:
    """Compute the booking count, fraud count and fraud rate per value of ``group_column``."""
    return bookings.groupBy(group_column).agg(
        expr("count(*) AS bookings"),
        expr("count_if(is_fraud) AS fraud_bookings"),
        expr("count_if(is_fraud) / count(*) AS fraud_rate"),
    )


def monthly_class_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count total and fraud bookings per month to show class imbalance and label coverage.

    Each booking is assigned to the month of its earliest version.
    """
    month_expr = "trunc(CAST(min(booking_ts) AS DATE), 'MONTH') AS month"
    bookings = aggregate_labelled_bookings(Sources.at(spark, source), month_expr)
    return compute_fraud_rates(bookings.filter("month IS NOT NULL"), "month")


def case_reconciliation(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report whether each confirmed case becomes a training label, or why it is excluded."""
    sources = Sources.at(spark, source)
    cases = sources["fraud_cases"]
    # Statuses for cases matching a log row or sales line, indexed by evidence rank (0 is strongest).
    statuses = ["matched", "booking_outside_period", "sales_only", "other_sales"]
    log_evidence = sources["booking_log"].select(
        *BOOKING,
        when(in_period("booking_ts", settings), 0).otherwise(1).alias("evidence"),
    )
    sales_evidence = get_sales_with_booking_ref(sources["sales_lines"]).selectExpr(
        *BOOKING, f"IF({IS_HOTEL_SALE}, 2, 3) AS evidence"
    )
    matches = lookup_join(
        log_evidence.union(sales_evidence),
        cases.select(*BOOKING).distinct(),
        BOOKING,
        "left_semi",
    )
    best_matches = matches.groupBy(*BOOKING).agg(expr("min(evidence) AS evidence"))
    match_status = coalesce(get(lit(statuses), "evidence"), lit("unknown"))
    status = (
        when(isnull("booking_ref"), "no_reference")
        .when(in_period("created_date", settings), match_status)
        .otherwise("case_outside_period")
    )
    return lookup_join(cases, best_matches, BOOKING).select(
        *cases.columns, status.alias("status")
    )


def case_confirmation_delays(spark: SparkSession, source: str) -> DataFrame:
    """Compute the distribution of confirmation delays to show when a month's labels are complete.

    The delay is the number of days from a fraud booking's earliest version to its earliest case.
    ``confirmed_share`` is the cumulative share of fraud bookings confirmed within that delay.
    """
    sources = Sources.at(spark, source)
    confirmation_dates = (
        sources["fraud_cases"].groupBy(*BOOKING).agg(expr("min(created_date) AS day"))
    )
    delays = (
        lookup_join(sources["booking_log"], confirmation_dates, BOOKING, "inner")
        .groupBy(*BOOKING)
        .agg(expr("datediff(min(day), DATE(min(booking_ts))) AS delay_days"))
        .filter("delay_days IS NOT NULL")
        .groupBy("delay_days")
        .agg(expr("count(*) AS fraud_bookings"))
    )
    cumulative_counts = running(
        delays, [], ["delay_days"], {"confirmed": "fraud_bookings"}
    )
    total = cumulative_counts.selectExpr("sum(fraud_bookings)").scalar()
    return cumulative_counts.withColumn(
        "confirmed_share", col("confirmed") / total
    ).drop("confirmed")
