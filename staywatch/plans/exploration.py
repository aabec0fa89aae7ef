"""Exploratory analysis of feature distributions by class, drift and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staywatch.operators.correlation import cramers_v, pearson, spearman
from staywatch.operators.curves import evaluate, ks_statistic
from staywatch.operators.distributions import (
    density,
    histogram_by_class,
    value_shares_by_class,
)
from staywatch.operators.frames import cells, fill_missing_groups
from staywatch.operators.ranking import rank_by
from staywatch.plans.examples import is_recent_sql, load_encoded_features, load_features
from staywatch.plans.tables import MODEL_FEATURES
from staywatch.settings import DEFAULT_SETTINGS, Settings
from staywatch.sources.readers import Sources
from staywatch.sources.workspace import staged

PEER_GAP_COLUMN = "price_gap_cluster"


def class_histogram(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    column: str = PEER_GAP_COLUMN,
) -> DataFrame:
    """Compute per-class histograms with shared bins for a feature, by default the peer price gap."""
    features_df = load_features(spark, source, settings)
    return histogram_by_class(features_df, column, "is_fraud")


def class_density(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    column: str = PEER_GAP_COLUMN,
) -> DataFrame:
    """Compute a feature's density per class, normalized by class size."""
    return density(load_features(spark, source, settings), column, "is_fraud")


def flag_shares_by_class(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report how often the agency and destination risk flags are set in each class."""
    flags = ["risky_agency", "risky_destination"]
    features_df = load_features(spark, source, settings)
    return fill_missing_groups(
        value_shares_by_class(features_df, flags, "is_fraud").withColumnRenamed(
            "column_name", "flag"
        ),
        {"flag": flags, "is_fraud": (False, True), "value": (False, True)},
        zeros=["row_count", "share"],
    )


def category_shares_by_class(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the distribution of applications and payment types in each class."""
    features_df = load_features(spark, source, settings, keep=["application"])
    shares_df = value_shares_by_class(
        features_df, ["application", "payment_type"], "is_fraud"
    )
    return shares_df.withColumnRenamed("value", "level")


def feature_correlations(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the Pearson correlation matrix of the model features and the label."""
    encoded_df = staged(load_encoded_features(spark, source, settings))
    return pearson(encoded_df, [*MODEL_FEATURES, "is_fraud"])


def feature_separation(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank the features by class separation, measured with univariate ROC AUC.

    ``auc`` is below 0.5 when fraud has the lower values. ``strength`` is its distance from 0.5.
    """
    unpivoted_df = _unpivot_features(
        load_encoded_features(spark, source, settings), "is_fraud"
    )
    auc_df = evaluate(unpivoted_df, "side", "value", by=["feature"])
    strength_df = auc_df.selectExpr("feature", "auc", "abs(auc - 0.5) AS strength")
    return rank_by(strength_df, "strength", "feature")


def feature_drift(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure each feature's drift in recent bookings, to help decide when to retrain.

    ``drift`` is the Kolmogorov-Smirnov statistic between the earlier and recent distributions.
    """
    unpivoted_df = _unpivot_features(
        load_encoded_features(spark, source, settings), is_recent_sql(settings)
    )
    return ks_statistic(unpivoted_df, "side", "value", by=["feature"]).selectExpr(
        "feature",
        "negatives AS earlier_rows",
        "positives AS recent_rows",
        "gap AS drift",
    )


def _unpivot_features(encoded_df: DataFrame, condition: str) -> DataFrame:
    """Unpivot the model features to ``feature``/``value`` rows, with the SQL condition as ``side``."""
    cast_exprs = (f"DOUBLE({name}) AS {name}" for name in MODEL_FEATURES)
    wide_df = encoded_df.selectExpr(f"{condition} AS side", *cast_exprs)
    return cells(wide_df, MODEL_FEATURES, keep=["side"]).withColumnRenamed(
        "column_name", "feature"
    )


def rank_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Compute Spearman rank correlations between the long-tailed sales metrics."""
    sales_df = Sources.at(spark, source)["sales_lines"]
    return spearman(sales_df, ["gross_sales", "room_nights", "room_nights_all"])


def category_associations(spark: SparkSession, source: str) -> DataFrame:
    """Measure the association between the log's categorical columns using Cramér's V."""
    columns = [
        "channel",
        "client_ip_country",
        "destination_code",
        "interface",
        "rate_class",
        "source_market",
    ]
    return cramers_v(Sources.at(spark, source)["booking_log"], columns)
