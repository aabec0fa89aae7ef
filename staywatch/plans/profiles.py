"""Exact and approximate data profiling for the source tables and the model table."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from staywatch.concurrency import side_by_side
from staywatch.functions.expressions import text
from staywatch.operators import profiling, sketches
from staywatch.operators.correlation import (
    cramers_v,
    null_correlation,
    pearson,
    spearman,
)
from staywatch.operators.frames import union_all
from staywatch.plans.bookings import get_booking_payments
from staywatch.plans.examples import load_encoded_features
from staywatch.plans.labels import with_label
from staywatch.plans.logins import IS_FAILURE
from staywatch.plans.tables import MODEL_FEATURES, PAYMENT_INDICATORS
from staywatch.settings import DEFAULT_SETTINGS, Settings
from staywatch.sources.readers import Sources
from staywatch.sources.schemas import SCHEMAS
from staywatch.sources.store import TableStore
from staywatch.sources.workspace import staged


def _profile_tables(
    sources: Sources,
    table_names: Iterable[str],
    profile_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    return union_all(
        profile_fn(sources[name]).selectExpr(f"{text(name)} AS table_name", "*")
        for name in table_names
    )


def feature_profile_report(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Profile the model table, store each section as ``profile_<section>`` and return a summary."""
    features_df = staged(load_encoded_features(spark, source, settings))
    numeric_df = profiling.select_as_doubles(features_df, [*MODEL_FEATURES, "is_fraud"])
    categorical_columns = [
        "risky_agency",
        "risky_destination",
        *PAYMENT_INDICATORS.values(),
        "is_fraud",
    ]
    store = TableStore.for_source(spark, source, target)

    def write_sections(sections: dict[str, Callable[[], DataFrame]]) -> list[DataFrame]:
        def write_section(name: str) -> DataFrame:
            return store.replace(f"profile_{name}", sections[name]())

        return side_by_side(spark, write_section, sections)

    alert_inputs = {
        "columns": lambda: profiling.summarize_columns(features_df),
        "correlations": lambda: pearson(numeric_df, numeric_df.columns),
    }
    thresholds = profiling.AlertThresholds()
    write_sections(
        {
            "overview": lambda: profiling.overview(features_df),
            "numeric": lambda: profiling.summarize_numeric_columns(numeric_df),
            "values": lambda: profiling.get_frequent_and_extreme_values(features_df),
            "rank_correlations": lambda: spearman(numeric_df, numeric_df.columns),
            "associations": lambda: cramers_v(features_df, categorical_columns),
            "interactions": lambda: profiling.compute_joint_distributions(numeric_df),
            "alerts": lambda: profiling.alerts(
                features_df, thresholds, *write_sections(alert_inputs)
            ),
        }
    )
    column_stats = store.read("profile_columns")
    numeric_stats = store.read("profile_numeric")
    return column_stats.join(numeric_stats, "column_name", "left").selectExpr(
        "column_name",
        "row_count",
        "missing_count",
        "distinct_count",
        "zero_count",
        "min_value",
        "max_value",
        "mean",
        "stddev",
        "p50 AS median",
    )


def profile_overview(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows, missing cells and duplicate rows in each source table."""
    return _profile_tables(Sources.at(spark, source), SCHEMAS, profiling.overview)


def profile_columns(spark: SparkSession, source: str) -> DataFrame:
    """Profile every log column: missing and distinct values, string lengths and time ranges."""
    log = Sources.at(spark, source).spread("booking_log")
    return profiling.summarize_columns(log).drop("row_count", "entropy")


def profile_numeric(spark: SparkSession, source: str) -> DataFrame:
    """Compute the exact range, moments and quantiles of the main numeric source columns."""
    sources = Sources.at(spark, source)
    return profiling.summarize_numeric_columns(
        sources["booking_log"].select("lead_time_days", "length_of_stay"),
        sources["payment_audit"].select("amount"),
        sources["sales_lines"].select("gross_sales", "room_nights"),
    )


def profile_values(spark: SparkSession, source: str) -> DataFrame:
    """List the ten most frequent, smallest and largest values of the log's main columns."""
    log = Sources.at(spark, source)["booking_log"]
    string_columns = ["credential", "client_ip", "destination_code"]
    numeric_columns = ["hotel_code", "lead_time_days", "length_of_stay"]
    return profiling.get_frequent_and_extreme_values(
        log.select(*string_columns, *numeric_columns)
    )


def profile_interactions(spark: SparkSession, source: str) -> DataFrame:
    """Compute the joint distribution of lead time and length of stay as a 20 by 20 histogram."""
    log = Sources.at(spark, source)["booking_log"]
    histogram = profiling.compute_joint_distributions(
        log.select("lead_time_days", "length_of_stay").dropna()
    )
    return histogram.drop("column_a", "column_b").toDF(
        "lead_bin", "stay_bin", "lead_start", "stay_start", "row_count"
    )


def profile_missing_together(spark: SparkSession, source: str) -> DataFrame:
    """Compute the nullity correlation to show which log columns tend to be missing together."""
    return null_correlation(Sources.at(spark, source)["booking_log"])


def profile_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Flag constant, unique, sparse, skewed, imbalanced or correlated columns in financial tables."""
    financial_tables = ["sales_lines", "payment_audit", "price_stats"]
    return _profile_tables(
        Sources.at(spark, source), financial_tables, profiling.alerts
    )


def approx_distinct_counts(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each column's distinct count in the booking and login logs, in one pass per table."""
    log_tables = ["booking_log", "login_events"]
    return _profile_tables(
        Sources.at(spark, source), log_tables, sketches.distinct_estimates
    )


def approx_quantiles_by_class(spark: SparkSession, source: str) -> DataFrame:
    """Estimate payment amount quantiles by currency and fraud label."""
    sources = Sources.at(spark, source)
    payments = with_label(
        get_booking_payments(sources).filter("currency IS NOT NULL"),
        sources["fraud_cases"],
    )
    percentiles = (*profiling.PERCENTILES, 99)
    return sketches.estimate_quantiles(
        payments, "amount", percentiles, by=["currency", "is_fraud"]
    )


def approx_frequent_values(
    spark: SparkSession, source: str, min_share: float = 0.002
) -> DataFrame:
    """Find the most frequent clients and IP addresses in failed logins, with approximate counts."""
    failures = Sources.at(spark, source)["login_events"].filter(IS_FAILURE)
    return sketches.estimate_frequent_values(
        failures.select("client_key", "ip"), min_share
    )
