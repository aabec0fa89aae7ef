"""Load features for analysis and convert them to model inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from staywatch.models.fitting import KEY, LABEL, Classifier
from staywatch.models.registry import StoredModel, assemble_features
from staywatch.operators.sampling import with_duplicate_index, stratified_split
from staywatch.plans.labels import BOOKING
from staywatch.plans.tables import (
    MODEL_FEATURES,
    PAYMENT_INDICATORS,
    encode_features,
    build_features_from_sources,
    with_labelled_columns,
)
from staywatch.settings import Settings
from staywatch.sources.readers import Sources
from staywatch.sources.store import TableStore

IS_TRAIN = "split = 'train'"
IS_TEST = "split = 'test'"

# Percentage of rows held out as the test set for the forest and for the model comparison.
FOREST_TEST_PERCENT = 20
COMPARISON_TEST_PERCENT = 30


def to_examples(
    encoded_df: DataFrame, feature_columns: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Give each encoded row a unique key and assemble its features into a single array."""
    return assemble_features(with_duplicate_index(encoded_df, BOOKING), feature_columns)


def load_features(
    spark: SparkSession, source: str, settings: Settings, keep: Sequence[str] = ()
) -> DataFrame:
    """Load the feature table, plus the labelled table's columns listed in ``keep``.

    If ``source`` is a build output directory, read the stored tables and raise ``ValueError`` if
    their feature settings differ. Otherwise, derive the features from the raw tables in ``source``.
    """
    store = TableStore(spark, source)
    if (manifest := store.manifest("booking_features")) is None:
        return build_features_from_sources(Sources.at(spark, source), settings, keep)
    if mismatched_rules := dict(
        manifest.notes.get("rules", {}).items() - settings.feature_rules().items()
    ):
        raise ValueError(
            f"the features in {source} were built with other settings: {mismatched_rules}"
        )
    features_df = store.read("booking_features")
    return (
        with_labelled_columns(features_df, store.read("labelled_bookings"), keep)
        if keep
        else features_df
    )


def load_encoded_features(
    spark: SparkSession, source: str, settings: Settings
) -> DataFrame:
    """Load the features with the payment type one-hot encoded for the models."""
    return encode_features(load_features(spark, source, settings))


def load_examples(spark: SparkSession, source: str, settings: Settings) -> DataFrame:
    """Load the encoded features and convert them to model examples."""
    return to_examples(load_encoded_features(spark, source, settings))


def with_forest_split(examples_df: DataFrame, settings: Settings) -> DataFrame:
    """Add the stratified train/test ``split`` that all forest jobs share to prevent data leakage."""
    return stratified_split(examples_df, KEY, LABEL, FOREST_TEST_PERCENT, settings.seed)


def with_comparison_split(examples_df: DataFrame, settings: Settings) -> DataFrame:
    """Add the stratified train/test ``split`` used to compare model families."""
    return stratified_split(
        examples_df, KEY, LABEL, COMPARISON_TEST_PERCENT, settings.comparison_seed
    )


def is_recent_sql(settings: Settings) -> str:
    """Return a SQL predicate for bookings made on or after the training cutoff date."""
    return f"booking_ts >= DATE '{settings.recent_start}'"


def to_stored_model(classifier: Classifier) -> StoredModel:
    """Wrap a fitted classifier with its feature metadata so it can be saved."""
    return StoredModel(classifier, MODEL_FEATURES, PAYMENT_INDICATORS)
