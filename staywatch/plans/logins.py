"""Point-in-time features from a client's login history, computed as of the booking timestamp."""

from __future__ import annotations

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from staywatch.functions.expressions import text
from staywatch.operators.running import running
from staywatch.operators.temporal import (
    TemporalCounter,
    with_counts_as_of,
    cumulative_active_days,
    trailing_count,
)
from staywatch.plans.bookings import with_client_id
from staywatch.settings import LOGIN_FAILURE, LOGIN_SUCCESS
from staywatch.sources.readers import Sources

LOGIN_FEATURES = ("failed_logins_24h", "active_days")
FAILURE_LOOKBACK = timedelta(hours=24)

IS_SUCCESS = f"error = {text(LOGIN_SUCCESS)}"
IS_FAILURE = f"error = {text(LOGIN_FAILURE)}"
# Logins store the client ID as a string, so only its exact decimal representation matches.
CLIENT_KEY_EXPR = "CAST(client_id AS STRING) AS client_key"

_MAX_TIMESTAMP = "TIMESTAMP_NTZ '294247-01-01'"


def get_failed_logins(logins: DataFrame) -> DataFrame:
    """Return the ``client_key`` and ``event_ts`` of every failed login."""
    return logins.filter(IS_FAILURE).selectExpr("client_key", "event_ts")


def recent_failure_counter(failures: DataFrame) -> TemporalCounter:
    """Build a trailing 24-hour counter of failed logins per client, across all IP addresses."""
    return trailing_count(failures, ["client_key"], "event_ts", FAILURE_LOOKBACK)


def with_login_history(
    bookings: DataFrame,
    logins: DataFrame,
    feature_names: Collection[str] = LOGIN_FEATURES,
) -> DataFrame:
    """Add the requested login features as of ``booking_ts``.

    ``active_days`` counts the days, excluding the first, on which the client logged in from the
    booking's IP address. It is null if the client had never logged in from that address.
    """
    counters = {}
    if "failed_logins_24h" in feature_names:
        counters["failed_logins_24h"] = recent_failure_counter(
            get_failed_logins(logins)
        )
    if "active_days" in feature_names:
        successes = logins.filter(IS_SUCCESS).withColumnRenamed("ip", "client_ip")
        counters["active_days"] = cumulative_active_days(
            successes, ["client_key", "client_ip"], "event_ts"
        )
    enriched = with_counts_as_of(
        bookings.selectExpr("*", CLIENT_KEY_EXPR), "booking_ts", **counters
    )
    if "active_days" in feature_names:
        enriched = enriched.withColumn(
            "active_days", expr("nullif(active_days, 0) - 1")
        )
    return enriched.drop("client_key")


def failed_logins_24h(spark: SparkSession, source: str) -> DataFrame:
    """Count the client's failed logins in the 24 hours up to each log row."""
    sources = Sources.at(spark, source)
    log = with_client_id(sources["booking_log"], sources)
    versions = log.select("booking_ref", "booking_ts", "client_id")
    return with_login_history(versions, sources["login_events"], ["failed_logins_24h"])


def active_days(spark: SparkSession, source: str) -> DataFrame:
    """Compute ``active_days`` for each log row's client and IP address as of ``booking_ts``."""
    sources = Sources.at(spark, source)
    log = with_client_id(sources["booking_log"], sources)
    versions = log.select("booking_ref", "booking_ts", "client_id", "client_ip")
    return with_login_history(versions, sources["login_events"], ["active_days"])


def login_day_index(spark: SparkSession, source: str) -> DataFrame:
    """Assign a zero-based index to the days with a successful login, per client and IP address.

    Logins with a null client key form their own groups, and null timestamps sort last.
    """
    logins = Sources.at(spark, source)["login_events"]
    successes = logins.filter(f"{IS_SUCCESS} AND ip IS NOT NULL").drop("error")
    day_counter = cumulative_active_days(
        successes, ["client_key", "ip"], "event_ts", nulls_match=True
    )
    timestamped = successes.selectExpr(
        "*", f"coalesce(event_ts, {_MAX_TIMESTAMP}) AS at"
    )
    return with_counts_as_of(timestamped, "at", days=day_counter).selectExpr(
        *successes.columns, "days - INT(event_ts IS NOT NULL) AS day_index"
    )


def failures_before_success(spark: SparkSession, source: str) -> DataFrame:
    """Count consecutive failures before each successful login, a sign of password guessing."""
    attempts = (
        Sources.at(spark, source)["login_events"]
        .filter("client_key IS NOT NULL AND event_ts IS NOT NULL")
        .filter(f"{IS_SUCCESS} OR {IS_FAILURE}")
        .selectExpr("client_key", "event_ts", f"{IS_FAILURE} AS failed")
    )
    # In descending time order, a running minimum gives each attempt's next successful login.
    newest_first = ["TIMESTAMP_NTZ '1970-01-01' - event_ts", "failed"]
    value_exprs = {"success_ts": "IF(failed, NULL, event_ts)"}
    return (
        running(attempts, ["client_key"], newest_first, value_exprs, aggregate="min")
        .filter("success_ts IS NOT NULL")
        .groupBy("client_key", "success_ts")
        .agg(
            expr("count_if(failed) AS failures"),
            expr("min(event_ts) FILTER (WHERE failed) AS first_failure_ts"),
        )
    )
