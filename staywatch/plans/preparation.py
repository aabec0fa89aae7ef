"""Training data preparation: encoding, imputation, class weighting, splitting and oversampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from staywatch.functions.expressions import text
from staywatch.models.fitting import FEATURES, LABEL
from staywatch.models.registry import assemble_features
from staywatch.models.validation import FOLDS
from staywatch.operators import encoding, sampling
from staywatch.operators.frames import union_all, value_counts
from staywatch.operators.neighbours import nearest_neighbours
from staywatch.operators.oversampling import NEIGHBOURS, minority_points, smote
from staywatch.operators.running import with_row_number
from staywatch.plans.examples import FOREST_TEST_PERCENT, load_encoded_features
from staywatch.plans.labels import BOOKING, in_period, aggregate_labelled_bookings
from staywatch.plans.tables import MODEL_FEATURES
from staywatch.settings import DEFAULT_SETTINGS, MISSING_CATEGORY, Settings
from staywatch.sources.readers import Sources
from staywatch.sources.workspace import staged

# The approximate search probes other cells only within this fraction of the search radius.
NEIGHBOUR_APPROXIMATION_FACTOR = 0.5


def category_codes(spark: SparkSession, source: str) -> DataFrame:
    """Fit the mappings from channels, destinations and payment types to integer codes."""
    sources = Sources.at(spark, source)
    log_counts = value_counts(sources["booking_log"], ["channel", "destination_code"])
    payment_counts = value_counts(sources["payment_audit"], ["payment_type"])
    return encoding.fit_codes(log_counts.union(payment_counts))


def one_hot_fitted_levels(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """One-hot encode every log row's channel with the levels seen in the labelled period."""
    df = Sources.at(spark, source)["booking_log"].selectExpr(
        "booking_ref",
        "booking_ts",
        f"coalesce(channel, {text(MISSING_CATEGORY)}) AS level",
    )
    encoded = encoding.with_indicators(
        df, "level", df.filter(in_period("booking_ts", settings))
    )
    return encoded.selectExpr("*", "NOT array_contains(indicators, 1) AS unseen")


def impute_missing(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Impute missing values in the log with the mean or mode from the labelled period."""
    numeric_columns = ["lead_time_days", "length_of_stay"]
    categorical_columns = ["channel", "rate_class"]
    cast_exprs = [f"DOUBLE({name}) AS {name}" for name in numeric_columns]
    log = Sources.at(spark, source)["booking_log"]
    df = log.selectExpr("booking_ref", "booking_ts", *cast_exprs, *categorical_columns)
    train_df = df.filter(in_period("booking_ts", settings))
    return encoding.fill_missing(
        df, encoding.fit_fill_values(train_df, numeric_columns, categorical_columns)
    )


def _load_bookings(spark: SparkSession, source: str) -> DataFrame:
    return staged(aggregate_labelled_bookings(Sources.at(spark, source)))


def class_weights(spark: SparkSession, source: str) -> DataFrame:
    """Add 1:1000, 1:10000 and inverse-frequency class weights to each booking."""
    bookings = _load_bookings(spark, source)
    non_fraud_count, fraud_count = encoding.class_sizes(bookings, LABEL)
    weight_schemes = {
        "weight_1000": (1, 1000),
        "weight_10000": (1, 10000),
        "weight_inverse": (fraud_count, non_fraud_count),
    }
    return bookings.withColumns(
        {
            name: encoding.class_weight(LABEL, weights)
            for name, weights in weight_schemes.items()
        }
    )


def stratified_split(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Split the bookings into exactly 80% training and 20% test rows with the same fraud ratio."""
    bookings = _load_bookings(spark, source)
    return sampling.stratified_split(
        bookings, BOOKING, LABEL, FOREST_TEST_PERCENT, settings.seed
    )


def stratified_subsample(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    keep_percents: Sequence[int] = (10, 30),
) -> DataFrame:
    """Sample exact percentages of the bookings, preserving the fraud ratio, for cheaper tuning."""
    bookings = _load_bookings(spark, source)
    return union_all(
        sampling.stratified_sample(
            bookings, BOOKING, LABEL, percent, settings.seed
        ).selectExpr(f"{percent} AS keep_percent", "*")
        for percent in keep_percents
    )


def stratified_folds(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign the bookings to ten cross-validation folds with equal fraud ratios."""
    bookings = _load_bookings(spark, source)
    return sampling.stratified_folds(
        bookings, BOOKING, LABEL, FOLDS, settings.comparison_seed
    )


def sorted_and_shuffled_bookings(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add each booking's row number in label-sorted order and in a reproducible random order."""
    bookings = aggregate_labelled_bookings(Sources.at(spark, source))
    ordered = with_row_number(bookings, [], [LABEL, *BOOKING], "sorted_position")
    return sampling.with_random_order(
        ordered, BOOKING, settings.seed, "shuffled_position"
    )


def _load_feature_arrays(
    spark: SparkSession, source: str, settings: Settings
) -> DataFrame:
    encoded = load_encoded_features(spark, source, settings)
    return assemble_features(encoded, MODEL_FEATURES).select(*BOOKING, LABEL, FEATURES)


def fraud_neighbours(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    reach: float = 1.0,
) -> DataFrame:
    """Find each fraud booking's five nearest fraud neighbours using the unscaled features."""
    features_df = _load_feature_arrays(spark, source, settings)
    fraud_points = staged(minority_points(features_df, "booking_ref", LABEL, FEATURES))
    neighbours = nearest_neighbours(
        fraud_points, "booking_ref", FEATURES, NEIGHBOURS, reach=reach
    )
    return neighbours.withColumnRenamed("neighbour", "neighbour_ref")


def approx_fraud_neighbours(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find approximate nearest neighbours, each within twice the exact neighbour's distance."""
    return fraud_neighbours(
        spark, source, settings, reach=NEIGHBOUR_APPROXIMATION_FACTOR
    )


def synthetic_fraud_rows(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Generate the synthetic fraud rows needed to balance the classes, using SMOTE."""
    features_df = staged(_load_feature_arrays(spark, source, settings))
    synthetic = smote(
        features_df, "booking_ref", LABEL, FEATURES, settings.comparison_seed
    )
    return synthetic.withColumnsRenamed(
        {"base": "base_ref", "neighbour": "neighbour_ref"}
    )
