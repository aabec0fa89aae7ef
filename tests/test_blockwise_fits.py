"""Tests for blockwise tree training, which is used for large datasets. All examples are synthetic."""

from dataclasses import asdict, replace

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier

from staywatch.models import ensembles, fitting, trees
from staywatch.models.families import Forest, boosted_trees
from staywatch.models.registry import StoredModel
from staywatch.operators.curves import evaluate
from staywatch.sources.workspace import staged
from tests.sessions import get_physical_plan

NUM_ROWS = 3001
SMALL_FOREST = Forest(trees=30, max_depth=4, weights=(1, 4))


@pytest.fixture(scope="module")
def examples(spark):
    fraud_offset = "INT(id % 5 = 0)"
    features_expr = f"""array({fraud_offset} + randn(1), {fraud_offset} * randn(2) + randn(3), INT(rand(4) < 0.3),
        greatest(randn(5) + {fraud_offset}, 0), 7) AS features"""
    columns = (
        "STRING(id) AS booking_ref",
        "1L AS copy",
        "id % 5 = 0 AS is_fraud",
        features_expr,
    )
    return staged(spark.range(NUM_ROWS, numPartitions=2).selectExpr(*columns))


@pytest.fixture
def fit_blockwise(monkeypatch):
    def fit(estimator, examples, weights=None, min_task_rows=1000):
        with monkeypatch.context() as patch:
            patch.setattr(fitting, "MIN_BLOCKWISE_ROWS", 0)
            patch.setattr(ensembles, "MIN_TASK_ROWS", min_task_rows)
            return fitting.fit(estimator, examples, weights)

    return fit


def collect_scores(classifier, examples):
    return dict(classifier.score(examples).select("booking_ref", "score").collect())


def make_unsampled_forest(criterion):
    forest = Forest(trees=2, max_depth=5, min_leaf=40, criterion=criterion).estimator(1)
    return forest.setBootstrap(False).setFeatureSubsetStrategy("all")


@pytest.mark.parametrize(
    ("criterion", "weights"), [("gini", (1, 4)), ("entropy", None)]
)
def test_forest_without_sampling_matches_mllib(
    examples, fit_blockwise, criterion, weights
):
    classifier = fit_blockwise(make_unsampled_forest(criterion), examples, weights)
    expected = collect_scores(
        fitting.fit(make_unsampled_forest(criterion), examples, weights), examples
    )
    assert (
        isinstance(classifier.model, ensembles.Ensemble)
        and len(set(expected.values())) > 5
    )
    assert collect_scores(classifier, examples) == pytest.approx(expected, abs=1e-12)


@pytest.mark.parametrize("weights", [None, (1, 4)])
def test_boosted_trees_match_mllib(examples, fit_blockwise, store, weights):
    estimator = boosted_trees(1, rounds=5, depth=3)
    classifier = fit_blockwise(estimator, examples, weights)
    expected = collect_scores(fitting.fit(estimator, examples, weights), examples)
    StoredModel(classifier, [], {}).save(store, "model")
    loaded = StoredModel.load(store, "model").classifier
    assert isinstance(loaded.model, ensembles.Ensemble)
    assert collect_scores(loaded, examples) == pytest.approx(expected, abs=1e-7)


def test_forest_matches_mllib_auc_and_is_independent_of_partitioning(
    examples, fit_blockwise
):
    def compute_auc(classifier):
        return evaluate(classifier.score(examples), "is_fraud", "score").first().auc

    baseline = fit_blockwise(SMALL_FOREST.estimator(42), examples, SMALL_FOREST.weights)
    repartitioned = fit_blockwise(
        SMALL_FOREST.estimator(42),
        examples.repartition(5),
        SMALL_FOREST.weights,
        NUM_ROWS,
    )
    assert len({tree.value[0] for tree in baseline.model.trees}) == SMALL_FOREST.trees
    assert max(tree.depth for tree in baseline.model.trees) == SMALL_FOREST.max_depth
    assert collect_scores(baseline, examples) == collect_scores(repartitioned, examples)
    assert compute_auc(baseline) == pytest.approx(
        compute_auc(SMALL_FOREST.fit(examples, 42)), abs=0.01
    )


def test_bootstrap_samples_are_poisson_and_independent():
    draws = np.random.default_rng(3).integers(2**64, size=200_002, dtype=np.uint64)
    first, second = (ensembles.bootstrap_counts(draws[2:], salt) for salt in draws[:2])
    stats = (
        first.mean(),
        first.var(),
        (first == 0).mean(),
        np.corrcoef(first, second)[0, 1],
    )
    assert stats == pytest.approx((1, 1, np.exp(-1), 0), abs=0.01)


def test_unsupported_params_fall_back_to_mllib(examples, fit_blockwise):
    estimator = RandomForestClassifier(numTrees=2, maxDepth=2, subsamplingRate=0.5)
    assert fit_blockwise(estimator, examples).model.getSubsamplingRate() == 0.5


@pytest.mark.parametrize("size", [0, 1, 64, 1001])
def test_bitset_routing_matches_tree_traversal(size):
    rng = np.random.default_rng(5)
    bins = rng.integers(16, size=(3, 4000), dtype=np.uint8)
    sample = (
        trees.Block(bins, np.arange(4000) >= 2000),
        np.arange(4000),
        [np.ones(4000)],
    )
    partial_tree = trees.PartialTree.planted(
        0, trees.TreeParams(3, 2, 16, 11, 2, "gini", (1, 1), 1)
    )
    block = trees.Block(np.ascontiguousarray(bins[:, :size]))

    def find_leaf(tree, row_bins, node=0):
        while tree.cut[node] != trees.NO_SPLIT:
            node = tree.left[node] + (row_bins[tree.feature[node]] > tree.cut[node])
        return node

    for _ in range(11):
        router = trees.TreeRouter(partial_tree.tree)
        expected = [find_leaf(partial_tree.tree, x) for x in block.bins.T]
        for block_variant in (block, block.compared()):
            assert (
                router.leaves[router.stops(block_variant, np.arange(size))].tolist()
                == expected
            )
        partial_tree = partial_tree.deeper(partial_tree.histogram([sample]))


def test_oversampling_balances_classes_without_higher_order_functions(examples):
    balanced_df = fitting.oversample_fraud(examples, 1)
    assert "lambdafunction" not in get_physical_plan(balanced_df)
    grouped = balanced_df.selectExpr("is_fraud", "size(features) AS width").groupBy(
        "is_fraud", "width"
    )
    assert set(grouped.count().collect()) == {(False, 5, 2400), (True, 5, 2400)}


def test_forests_with_different_max_depth_reuse_trained_levels(
    spark, examples, monkeypatch
):
    def fit_trees(training_set, depth):
        forest = replace(SMALL_FOREST, trees=3, max_depth=depth).estimator(42)
        return [
            asdict(tree)
            for tree in training_set.fit(forest, SMALL_FOREST.weights).model.trees
        ]

    broadcast_calls = []
    original_broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda x: broadcast_calls.append(x) or original_broadcast(x),
    )
    monkeypatch.setattr(fitting, "MIN_BLOCKWISE_ROWS", 0)
    with fitting.training_set(examples) as shared_set:
        trees_by_depth = {depth: fit_trees(shared_set, depth) for depth in (3, 5, 2)}
    assert len(broadcast_calls) == 5
    for depth in (5, 2):
        with fitting.training_set(examples) as fresh_set:
            np.testing.assert_equal(trees_by_depth[depth], fit_trees(fresh_set, depth))


def test_scoring_deduplicates_rows_with_identical_bins(monkeypatch):
    split_bins = np.uint8([0, trees.NO_SPLIT, trees.NO_SPLIT])
    values = np.array([0, 0.25, 1])
    router = trees.TreeRouter(
        trees.Tree(np.int32([1, 0, 0]), split_bins, np.int32([1, 1, 2]), values, 1)
    )
    routed_rows, original_stops = [], router.stops
    monkeypatch.setattr(
        router,
        "stops",
        lambda *args: routed_rows.extend(args[1]) or original_stops(*args),
    )
    bins = np.uint8([[0, 1, 0, 0, 1, 0], [1, 0, 0, 1, 0, 2]])
    assert ensembles._votes([router], bins).tolist() == [1, 0.25, 0.25, 1, 0.25, 1]
    assert len(routed_rows) == 4 and len(ensembles._votes([router], bins[:, :0])) == 0


def test_feature_ablation_avoids_higher_order_functions(spark):
    df = spark.range(2).selectExpr("array(DOUBLE(id), id * 4D) AS features")
    ablated_df = fitting.ablate_features(df.filter("features[0] = 1"), df, ["a", "b"])
    assert "lambdafunction" not in get_physical_plan(ablated_df)
    assert {row.feature: row.features for row in ablated_df.collect()} == {
        "a": [0.5, 4],
        "b": [1, 2],
    }


def test_boosting_builds_histograms_only_for_smaller_child_nodes():
    rng = np.random.default_rng(6)
    block = trees.Block(
        rng.integers(16, size=(3, 900), dtype=np.uint8), np.arange(900) >= 600
    )
    sample = (
        block,
        np.arange(900),
        [np.ones(900), rng.integers(-(2**26), 2**26, 900) * 1.0],
    )
    partial_tree = trees.PartialTree.planted(
        0, trees.TreeParams(3, 3, 16, 5, 12, "variance", (1, 3), 1)
    )
    row_counts = []

    def histogram_spy(current_tree):
        histogram = current_tree.histogram([sample])
        row_counts.append(histogram[0, 0].sum())
        return histogram

    actual = partial_tree.grown(histogram_spy)
    while partial_tree.is_growing:
        partial_tree = partial_tree.deeper(partial_tree.histogram([sample]))
    np.testing.assert_equal(asdict(actual), asdict(partial_tree.tree))
    assert len(row_counts) == 5 and row_counts[0] == 900 and max(row_counts[1:]) <= 450
