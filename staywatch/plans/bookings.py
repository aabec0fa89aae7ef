"""Deduplicate bookings to their first version, and look up their payments and clients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from staywatch.functions.expressions import text
from staywatch.functions.ordering import nulls_last_struct
from staywatch.operators.joins import disable_broadcast, lookup_join, salted_lookup_join
from staywatch.plans.labels import BOOKING, get_booking_versions, in_period
from staywatch.settings import BOOKING_OPERATION, DEFAULT_SETTINGS, Settings
from staywatch.sources.readers import Sources

PAYMENT_COLUMNS = ["operator_id", "username", "amount", "currency", "payment_type"]


def get_booking_payments(sources: Sources) -> DataFrame:
    """Return the payment operations that created a booking, excluding modifications and refunds."""
    audit_df = sources["payment_audit"]
    return audit_df.filter(f"operation = {text(BOOKING_OPERATION)}").drop("operation")


def get_client_accounts(sources: Sources) -> DataFrame:
    """Return each client master row's lowercase credential and client ID, preferring the parent ID."""
    return sources["client_master"].selectExpr(
        "lower(credential) AS credential_key",
        "coalesce(main_client_id, client_id) AS client_id",
    )


def with_client_id(df: DataFrame, sources: Sources) -> DataFrame:
    """Add ``client_id`` by credential lookup, using the smallest ID if several match."""
    grouped_clients = get_client_accounts(sources).groupBy("credential_key")
    keyed_df = df.selectExpr("*", "lower(credential) AS credential_key")
    return lookup_join(
        keyed_df,
        grouped_clients.agg(expr("min(client_id) AS client_id")),
        ["credential_key"],
    ).drop("credential_key")


def first_booking_versions(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Deduplicate the log to the first version of each booking in the labelled period.

    The period filter runs first, so a booking created earlier gets its first in-period version.
    """
    columns = [
        "booking_ts",
        "credential",
        "client_ip",
        "hotel_code",
        "checkin",
        "lead_time_days",
        "length_of_stay",
        "modification_flag",
    ]
    return (
        get_booking_versions(Sources.at(spark, source)["booking_log"])
        .filter(in_period("booking_ts", settings))
        .groupBy(*BOOKING)
        .agg(
            expr(f"min({nulls_last_struct(columns)}) AS first"),
            expr("count(*) AS log_rows"),
        )
        .selectExpr(*BOOKING, *(f"first.{name}" for name in columns), "log_rows")
    )


def booking_payments(spark: SparkSession, source: str) -> DataFrame:
    """List every booking with its distinct payments, including bookings with no payment."""
    sources = Sources.at(spark, source)
    payments_df = (
        get_booking_payments(sources).filter("booking_ref IS NOT NULL").distinct()
    )
    counts_df = payments_df.groupBy(*BOOKING).agg(expr("count(*) AS payment_count"))
    bookings_df = (
        get_booking_versions(sources["booking_log"]).select(*BOOKING).distinct()
    )
    with_counts_df = bookings_df.join(
        disable_broadcast(counts_df), BOOKING, "left"
    ).fillna({"payment_count": 0})
    # Put payments on the left (salted) side, since a booking with many payments causes skew.
    joined_df = salted_lookup_join(
        payments_df.selectExpr("*", "true AS is_payment"),
        with_counts_df.selectExpr("*", "booking_ref AS booking"),
        BOOKING,
        "right",
    )
    return joined_df.filter("is_payment OR payment_count = 0").selectExpr(
        "booking AS booking_ref", *PAYMENT_COLUMNS, "payment_count"
    )


def credential_clients(spark: SparkSession, source: str) -> DataFrame:
    """Resolve every credential in the log to its client, ignoring case and preferring the parent ID."""
    sources = Sources.at(spark, source)
    credentials_df = (
        sources["booking_log"]
        .filter("credential IS NOT NULL")
        .groupBy(expr("lower(credential) AS credential_key"))
        .agg(expr("count(*) AS log_rows"))
    )
    clients_df = (
        get_client_accounts(sources)
        .groupBy("credential_key")
        .agg(
            expr("min(client_id) AS client_id"),
            expr("count(DISTINCT client_id) AS found"),
        )
    )
    return credentials_df.join(clients_df, "credential_key", "left").selectExpr(
        "credential_key AS credential",
        "client_id",
        "coalesce(found, 0) AS candidates",
        "log_rows",
    )
