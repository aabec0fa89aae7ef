"""Tests for the model jobs, using synthetic examples with an injected fraud signal."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from staywatch.models.families import Forest
from staywatch.models.registry import StoredModel
from staywatch.operators.curves import evaluate
from staywatch.plans import forest, tuning
from staywatch.plans.examples import (
    IS_TEST,
    with_forest_split,
    to_examples,
    to_stored_model,
)
from staywatch.plans.labels import with_label
from staywatch.plans.tables import MODEL_FEATURES
from staywatch.settings import DEFAULT_SETTINGS
from staywatch.sources.readers import Sources
from tests.compare import assert_same_rows

SIZE, FRAUDS = 2000, 160
SMALL_FOREST = Forest(trees=12, max_depth=5, weights=(1, 12))


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(11)
    is_fraud = rng.permutation(SIZE) < FRAUDS
    features_pdf = pd.DataFrame(rng.normal(size=(SIZE, 13)), columns=MODEL_FEATURES)
    features_pdf[MODEL_FEATURES[:5]] += 1.3 * is_fraud[:, None]
    return features_pdf.assign(
        pay_card=0.1,
        is_fraud=is_fraud,
        booking_ref=[f"b{i % 1900}" for i in range(SIZE)],
        booking_ts=[
            str(datetime(2024, 1, 1) + timedelta(days=i % 274)) for i in range(SIZE)
        ],
    )


@pytest.fixture(scope="module")
def examples(spark, table):
    df = spark.createDataFrame(table)
    return to_examples(df.withColumn("booking_ts", df.booking_ts.cast("timestamp_ntz")))


def test_forest_is_independent_of_test_rows_and_partitioning(examples):
    def score_training_rows(df):
        return forest.score_holdout(df, DEFAULT_SETTINGS, SMALL_FOREST).where(
            f"NOT {IS_TEST}"
        )

    perturbed_df = with_forest_split(examples, DEFAULT_SETTINGS).selectExpr(
        "booking_ref",
        "copy",
        "is_fraud",
        f"IF({IS_TEST}, reverse(features), features) AS features",
    )
    assert_same_rows(
        score_training_rows(perturbed_df.repartition(5)), score_training_rows(examples)
    )


@pytest.mark.parametrize(
    ("kept", "score"), [("NOT is_fraud", 0), ("is_fraud", 1), ("false", 0)]
)
def test_single_class_or_empty_input_yields_persistable_constant_model(
    examples, store, kept, score
):
    to_stored_model(SMALL_FOREST.fit(examples.where(kept), 42)).save(store, "model")
    scored_df = StoredModel.load(store, "model").score(examples.drop("features"))
    assert scored_df.select("score").distinct().collect() == [(score,)]


def test_loaded_model_reproduces_scores_regardless_of_column_order(examples, store):
    classifier = SMALL_FOREST.fit(examples, 42)
    to_stored_model(classifier).save(store, "model")
    reordered_df = examples.select("booking_ref", *reversed(MODEL_FEATURES))
    assert_same_rows(
        StoredModel.load(store, "model")
        .score(reordered_df)
        .select("booking_ref", "score"),
        classifier.score(examples).select("booking_ref", "score"),
    )


def test_forest_grid_has_108_distinct_configs():
    assert len(set(tuning.FOREST_GRID)) == 108


def test_compare_with_rules_matches_hand_computed_counts(spark):
    rows = [
        ("a", True, 0.9, False, False, 0),
        ("b", True, 0.45, True, True, 0),
        ("c", False, 0.45, False, False, 1),
        ("d", False, 0.6, True, False, 0),
        ("e", False, 0.1, False, False, 0),
    ]
    columns = [
        "booking_ref",
        "is_fraud",
        "score",
        "risky_agency",
        "risky_destination",
        "pay_card",
    ]
    report_df = forest.compare_with_rules(spark.createDataFrame(rows, columns), 0.45)
    counts = {row[:2]: row[2:] for row in report_df.collect()}
    assert len(counts) == 10
    assert counts["any_rule", True] == (2, 1, 0, 1, 1, 0, 2)
    assert counts["any_rule", False] == (3, 2, 1, 1, 0, 1, 1)
    assert counts["two_rules", False] == (3, 0, 0, 0, 1, 2, 0)


def test_scores_new_bookings_with_stored_forest(spark, data_dir, store):
    source = str(data_dir / "sf0.1")
    scored_df = forest.score_new_bookings(
        spark, source, store.root, forest=Forest(trees=20)
    )
    assert scored_df.where(
        "booking_ts < DATE '2024-10-31' OR flagged != (score > 0.45)"
    ).isEmpty()
    assert_same_rows(store.read("new_booking_scores"), scored_df)
    labelled_df = with_label(scored_df, Sources.at(spark, source)["fraud_cases"])
    assert evaluate(labelled_df, "is_fraud", "score").first().auc > 0.8
