"""Extract the fields used by the fraud tables from the booking log's JSON documents."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from staywatch.operators.json_fields import (
    JsonField,
    compute_field_coverage,
    with_json_fields,
)
from staywatch.plans.labels import get_booking_versions
from staywatch.sources.readers import Sources

# Maps each output column to its source log column and JSON path.
DOCUMENT_FIELDS = {
    "application": JsonField("request", "body.xapplication"),
    "creation_user": JsonField("request", "body.creationUser"),
    "holder_name": JsonField("response", "body.holder.name"),
    "holder_surname": JsonField("response", "body.holder.surname"),
    "status": JsonField("response", "body.status"),
    "hotel_currency": JsonField("response", "booking.hotel.currency"),
    "total_price": JsonField("response", "booking.totalSellingRate"),
    "payment_data_required": JsonField("rate_response", "hotel.paymentDataRequired"),
    "rate_payment_type": JsonField("rate_response", "hotel.rooms.rates.paymentType"),
    "room_price": JsonField("rate_response", "hotel.rooms.rates.roomPrice"),
}


def with_document_fields(
    log_df: DataFrame, field_names: Iterable[str] = DOCUMENT_FIELDS
) -> DataFrame:
    """Add the given JSON document fields to the log as columns."""
    return with_json_fields(
        log_df, {name: DOCUMENT_FIELDS[name] for name in field_names}
    )


def get_versions_with_creation_user(sources: Sources) -> DataFrame:
    """Return the booking versions with a non-null ``creation_user``, regardless of date."""
    versions_df = get_booking_versions(sources.spread("booking_log"))
    # Use explode to drop null users. A filter would be pushed down and parse the request JSON again.
    return with_document_fields(versions_df, ["creation_user"]).selectExpr(
        "booking_ref",
        "booking_ts",
        "explode(array_compact(array(creation_user))) AS creation_user",
    )


def get_user_first_seen(versions_df: DataFrame) -> DataFrame:
    """Return the earliest booking timestamp per ``creation_user`` as ``user_first_seen``."""
    return versions_df.groupBy("creation_user").agg(
        expr("min(booking_ts) AS user_first_seen")
    )


def booking_documents(spark: SparkSession, source: str) -> DataFrame:
    """Extract the ten ``DOCUMENT_FIELDS`` from the three JSON documents of every log row."""
    log_df = Sources.at(spark, source).spread("booking_log")
    return with_document_fields(log_df).selectExpr(
        "booking_ref", "booking_ts", *DOCUMENT_FIELDS
    )


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Report how often each JSON field cannot be extracted, and why."""
    log_df = Sources.at(spark, source).spread("booking_log")
    return compute_field_coverage(log_df, DOCUMENT_FIELDS.values())


def user_first_seen(spark: SparkSession, source: str) -> DataFrame:
    """Return the first-seen timestamp and distinct booking count per ``creation_user``."""
    return (
        get_versions_with_creation_user(Sources.at(spark, source))
        .groupBy("creation_user")
        .agg(
            expr("min(booking_ts) AS user_first_seen"),
            expr("count(DISTINCT booking_ref) AS bookings"),
        )
    )
