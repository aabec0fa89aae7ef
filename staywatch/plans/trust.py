"""Prior booking counts and reports on what the trusted-client rule excludes from the model."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from staywatch.functions.expressions import safe_divide
from staywatch.operators.running import with_row_number
from staywatch.plans.labelling import build_labelled_columns
from staywatch.plans.tables import BOOKING_ORDER, ORIGIN_KEY
from staywatch.settings import DEFAULT_SETTINGS, Settings
from staywatch.sources.readers import Sources


def prior_booking_counts(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """For each labelled booking, count prior bookings per client and per client and IP address.

    A null client or IP address is treated as its own grouping value.
    """
    columns = ["booking_ref", "booking_ts", *ORIGIN_KEY]
    bookings = build_labelled_columns(Sources.at(spark, source), settings, columns)
    bookings = with_row_number(
        bookings, ORIGIN_KEY, BOOKING_ORDER, "prior_by_client_ip", start=0
    )
    return with_row_number(
        bookings, ["client_id"], BOOKING_ORDER, "prior_by_client", start=0
    )


def _load_trust_metrics(
    spark: SparkSession, source: str, settings: Settings
) -> DataFrame:
    columns = [*BOOKING_ORDER, *ORIGIN_KEY, "active_days", "is_fraud"]
    bookings = build_labelled_columns(Sources.at(spark, source), settings, columns)
    return with_row_number(
        bookings, ORIGIN_KEY, BOOKING_ORDER, "prior_bookings", start=0
    )


def _is_trusted_sql(booking_threshold: int, day_threshold: int) -> str:
    return f"prior_bookings > {booking_threshold} AND coalesce(active_days > {day_threshold}, true)"


def trusted_bookings(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the labelled bookings excluded from the feature table, including any missed fraud.

    A booking above the prior booking threshold is excluded if its origin also exceeds the login
    day threshold or has no login history.
    """
    return (
        _load_trust_metrics(spark, source, settings)
        .filter(
            _is_trusted_sql(
                settings.trusted_after_bookings, settings.trusted_after_days
            )
        )
        .selectExpr(
            "booking_ref",
            *ORIGIN_KEY,
            "prior_bookings",
            "active_days",
            "is_fraud",
            "IF(active_days IS NULL, 'no_login_history', 'trusted') AS reason",
        )
    )


def trust_rule_sweep(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    limits: Sequence[int] = (5, 10, 20, 40, 80),
) -> DataFrame:
    """Count the bookings and fraud that each pair of trusted-client thresholds would exclude."""

    def build_metrics_struct(booking_threshold: int, day_threshold: int) -> str:
        excluded_count = (
            f"count_if({_is_trusted_sql(booking_threshold, day_threshold)})"
        )
        missed_fraud_count = f"count_if(is_fraud AND {_is_trusted_sql(booking_threshold, day_threshold)})"
        return f"""struct({booking_threshold} AS after_bookings, {day_threshold} AS after_days,
            {excluded_count} AS hidden_bookings, {missed_fraud_count} AS hidden_fraud,
            {safe_divide(excluded_count, 'count(*)')} AS booking_share,
            {safe_divide(missed_fraud_count, 'count_if(is_fraud)')} AS fraud_share)"""

    structs_sql = ", ".join(
        build_metrics_struct(*pair) for pair in itertools.product(limits, repeat=2)
    )
    bookings = _load_trust_metrics(spark, source, settings)
    return bookings.selectExpr(f"array({structs_sql}) AS lines").selectExpr(
        "inline(lines)"
    )
