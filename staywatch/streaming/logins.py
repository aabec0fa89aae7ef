"""Streaming jobs that maintain login features from the login event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, window

from staywatch.functions.expressions import all_present
from staywatch.operators.joins import lookup_join
from staywatch.operators.temporal import with_counts_as_of
from staywatch.plans.bookings import with_client_id
from staywatch.plans.logins import (
    CLIENT_KEY_EXPR,
    IS_FAILURE,
    IS_SUCCESS,
    get_failed_logins,
    recent_failure_counter,
)
from staywatch.settings import DEFAULT_SETTINGS, Settings
from staywatch.sources.readers import Sources, read_stream
from staywatch.sources.store import TableStore
from staywatch.sources.workspace import StagingFn, short_lived_tables
from staywatch.streaming.sinks import (
    append_batch_idempotently,
    process_available_batches,
    upsert_stream,
)

FAILURES_TABLE = "login_failures"
COUNTS_TABLE = "failed_logins_24h"
VERSION_KEY = ["booking_ref", "booking_ts", "client_id"]


def stream_hourly_login_failures(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Count failed logins per client in hourly event-time windows, including all late events."""
    hourly_counts = (
        read_stream(spark, source, "login_events")
        .filter(all_present(["client_key", "event_ts"]))
        .groupBy("client_key", window("event_ts", "1 hour"))
        .agg(
            expr(f"count_if({IS_FAILURE}) AS failures"),
            expr(f"count_if({IS_SUCCESS}) AS successes"),
            expr(f"max(event_ts) FILTER (WHERE {IS_FAILURE}) AS last_failure_ts"),
        )
        .filter("failures > 0")
        .selectExpr(
            "client_key",
            "window.start AS hour_start",
            "failures",
            "successes",
            "last_failure_ts",
        )
    )
    store = TableStore.for_run(spark, target)
    return upsert_stream(
        hourly_counts, store, "hourly_login_failures", ["client_key", "hour_start"]
    )


def stream_login_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Maintain the login history per client and IP address, used by the trusted-client rule."""
    key_columns = ["client_key", "ip"]
    history = (
        read_stream(spark, source, "login_events")
        .filter(f"{IS_SUCCESS} AND {all_present([*key_columns, 'event_ts'])}")
        .groupBy(*key_columns)
        .agg(
            expr("count(*) AS logins"),
            expr("min(event_ts) AS first_login_ts"),
            expr("max(event_ts) AS last_login_ts"),
            # The set holds calendar days, so it stays small however often a client logs in.
            expr("size(collect_set(DATE(event_ts))) - 1L AS active_days"),
        )
        .selectExpr("*", f"active_days > {settings.trusted_after_days} AS established")
    )
    return upsert_stream(
        history, TableStore.for_run(spark, target), "login_history", key_columns
    )


def stream_failed_logins_24h(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Maintain the 24-hour failed-login count per booking version, correcting it for late events.

    Failures are stored in a table because per-client state would grow too large for high-volume
    clients. Each micro-batch computes counts for its new bookings and recomputes them for stored
    bookings that its failures may affect.
    """
    store = TableStore.for_run(spark, target)
    sources = Sources.at(spark, source)
    versions = read_stream(spark, source, "booking_log").select(
        "booking_ref", "booking_ts", "credential"
    )
    failures = get_failed_logins(read_stream(spark, source, "login_events"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_tables(spark) as stage:
            update_counts(stage(batch_df), batch_id, stage)

    def update_counts(batch_df: DataFrame, batch_id: int, stage: StagingFn) -> None:
        new_failures = batch_df.select(*failures.columns).dropna()
        append_batch_idempotently(store, FAILURES_TABLE, new_failures, batch_id)
        affected_keys = with_client_id(batch_df, sources).select(*VERSION_KEY).dropna()
        if store.manifest(COUNTS_TABLE):
            stored_keys = store.read(COUNTS_TABLE).selectExpr(
                *VERSION_KEY, CLIENT_KEY_EXPR
            )
            stale_keys = _filter_by_day_offset(
                stored_keys, "booking_ts", new_failures, "event_ts", days=1
            )
            affected_keys = affected_keys.union(stale_keys.select(*VERSION_KEY))
        affected_keys = stage(affected_keys.distinct())
        bookings = affected_keys.selectExpr("*", CLIENT_KEY_EXPR)
        relevant_failures = _filter_by_day_offset(
            store.read(FAILURES_TABLE), "event_ts", bookings, "booking_ts", days=-1
        )
        counts = with_counts_as_of(
            bookings,
            "booking_ts",
            failed_logins_24h=recent_failure_counter(relevant_failures),
        )
        store.upsert(COUNTS_TABLE, counts.drop("client_key"), VERSION_KEY)

    process_available_batches(
        versions.unionByName(failures, allowMissingColumns=True),
        store,
        COUNTS_TABLE,
        process_batch,
    )
    return store.read(COUNTS_TABLE)


def _filter_by_day_offset(
    df: DataFrame,
    time_col: str,
    reference_df: DataFrame,
    reference_time_col: str,
    days: int,
) -> DataFrame:
    """Keep rows whose date equals a reference date for the same client, or that date plus ``days``."""
    day_expr = f"DATE({reference_time_col})"
    client_days = reference_df.selectExpr(
        "client_key", f"explode(array({day_expr}, {day_expr} + {days})) AS day"
    )
    # The range filter lets the scan skip most of a long history. String bounds can exceed year 9999.
    min_day, max_day = client_days.selectExpr(
        "STRING(min(day))", "STRING(max(day))"
    ).first()
    in_range_df = df.selectExpr("*", f"DATE({time_col}) AS day").filter(
        col("day").between(min_day, max_day)
    )
    return lookup_join(
        in_range_df, client_days.distinct(), ["client_key", "day"], "left_semi"
    ).drop("day")
