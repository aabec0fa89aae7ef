"""Test that training cache usage stays bounded. Limits are lowered so synthetic data reaches them."""

import pytest

from staywatch.models import fitting
from staywatch.models.families import Forest
from staywatch.models.registry import StoredModel
from staywatch.operators.curves import evaluate
from staywatch.sources.workspace import staged
from tests.compare import assert_same_rows

NUM_ROWS = 400
TINY_FOREST = Forest(trees=2, max_depth=2, min_leaf=2, weights=(1, 4))


@pytest.fixture(scope="module")
def examples(spark):
    features_expr = "array(INT(id % 5 = 0) + sin(id) / 3, cos(id)) AS features"
    columns = (
        "STRING(id) AS booking_ref",
        "1L AS copy",
        "id % 5 = 0 AS is_fraud",
        features_expr,
    )
    return staged(spark.range(NUM_ROWS, numPartitions=1).selectExpr(*columns))


def record_fit_concurrency(monkeypatch, module):
    """Minimize the cache budget and record how many concurrent fits ``module`` requests."""
    requested_concurrency = []
    original_side_by_side = module.side_by_side

    def concurrency_spy(spark, func, items, *concurrency):
        requested_concurrency.extend(concurrency)
        return original_side_by_side(spark, func, items, *concurrency)

    monkeypatch.setattr(fitting, "TREE_ROWS_PER_CORE", 1)
    monkeypatch.setattr(module, "side_by_side", concurrency_spy)
    return requested_concurrency


def test_tree_batches_shrink_with_row_count_and_preserve_tree_count():
    assert fitting.tree_batches(1_000_000, 200) == [200]
    assert fitting.tree_batches(3_000_000, 200) == [66, 67, 67]
    assert fitting.tree_batches(10**9, 200) == [10] * 20
    assert fitting.tree_batches(10**9, 3) == fitting.tree_batches(0, 3) == [3]


def test_batched_forest_scores_and_saves_as_single_model(examples, store, monkeypatch):
    monkeypatch.setattr(fitting, "MAX_BATCH_TREE_ROWS", NUM_ROWS * 15)
    forest = Forest(trees=25, max_depth=2, weights=(1, 4)).fit(examples, 42)
    first_batch, second_batch = forest.model.stages
    assert (first_batch.getNumTrees, second_batch.getNumTrees) == (12, 13)
    assert first_batch.getSeed() != second_batch.getSeed()

    scored_df = forest.score(examples)
    assert scored_df.columns == [*examples.columns, "score"]
    assert evaluate(scored_df, "is_fraud", "score").first().auc == 1
    batch_scores_df = fitting.Classifier(second_batch).score(
        fitting.Classifier(first_batch).score(scored_df, "a"), "b"
    )
    assert all(
        row.score == (12 * row.a + 13 * row.b) / 25 for row in batch_scores_df.collect()
    )
    StoredModel(forest, [], {}).save(store, "model")
    assert_same_rows(
        StoredModel.load(store, "model").classifier.score(examples), scored_df
    )
