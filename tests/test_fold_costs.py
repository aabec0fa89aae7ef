"""Test that cross-validation optimizations do not change results. All rows are synthetic."""

from dataclasses import asdict

import numpy as np
import pytest

from staywatch.models import ensembles, fitting, trees
from staywatch.models.families import Forest


def make_noisy_blocks(num_bins):
    rng, blocks = np.random.default_rng(8), []
    for num_rows, num_fraud in [
        (1500, 700),
        (64, 0),
        (301, 301),
        (1, 1),
        *[(200, 90)] * 10,
    ]:
        labels = (np.arange(num_rows) >= num_rows - num_fraud).astype(np.uint8)
        bins = (
            rng.integers(num_bins - 2, size=(5, num_rows), dtype=np.uint8) + 2 * labels
        )
        bins[4] = 0
        draws = rng.integers(2**64, size=num_rows, dtype=np.uint64)
        blocks.append(trees.Block(bins, labels, draws))
    return blocks


def grow_tree_with_full_counts(partial_tree, blocks, bootstrap):
    rng = np.random.default_rng([partial_tree.growth.seed, partial_tree.number])
    salt = rng.integers(2**64, dtype=np.uint64)
    samples = [ensembles._sample_block(block, salt, bootstrap) for block in blocks]
    while partial_tree.is_growing:
        partial_tree = partial_tree.deeper(partial_tree.histogram(samples))
    return asdict(partial_tree.tree)


@pytest.mark.parametrize(("depth", "bins", "bagged"), [(12, 16, True), (3, 255, False)])
def test_shallow_levels_use_histogram_subtraction(
    spark, monkeypatch, depth, bins, bagged
):
    def count_deep_levels_only(broadcast_trees, *args):
        if (
            min(
                partial_tree.tree.depth
                for partial_tree in broadcast_trees.value.values()
            )
            < 10
        ):
            raise AssertionError("an upper level counted every row")
        # Executors import the unpatched module, so this call does not recurse.
        return ensembles._count(broadcast_trees, *args)

    monkeypatch.setattr(ensembles, "_count", count_deep_levels_only)
    blocks = make_noisy_blocks(bins)
    params = trees.TreeParams(5, 2, bins, depth, 2, "gini", (1, 3), 1)
    initial_trees = [
        trees.PartialTree.planted(tree_index, params) for tree_index in range(4)
    ]
    block_groups_rdd = spark.sparkContext.parallelize([blocks[:3], [], blocks[3:]], 3)
    fitted_trees = ensembles._grow_trees(
        initial_trees, block_groups_rdd.flatMap(iter), bagged
    )
    assert max(partial_tree.tree.depth for partial_tree in fitted_trees) == depth
    expected = [
        grow_tree_with_full_counts(partial_tree, blocks, bagged)
        for partial_tree in initial_trees
    ]
    np.testing.assert_equal(
        [asdict(partial_tree.tree) for partial_tree in fitted_trees], expected
    )


def test_trees_can_stop_at_different_depths(spark):
    blocks = make_noisy_blocks(16)
    params = trees.TreeParams(5, 1, 16, 5, 300, "gini", (1, 1), 1)
    initial_trees = [
        trees.PartialTree.planted(tree_index, params) for tree_index in range(20)
    ]
    fitted_trees = ensembles._grow_trees(
        initial_trees, spark.sparkContext.parallelize(blocks, 2), True
    )
    assert len({partial_tree.tree.depth for partial_tree in fitted_trees}) > 2
    expected = [
        grow_tree_with_full_counts(partial_tree, blocks, True)
        for partial_tree in initial_trees
    ]
    np.testing.assert_equal(
        [asdict(partial_tree.tree) for partial_tree in fitted_trees], expected
    )


def test_blockwise_forests_have_lower_cached_tree_count():
    forest = Forest().estimator(1)
    min_rows = fitting.MIN_BLOCKWISE_ROWS
    assert (
        fitting.count_cached_trees(forest, min_rows)
        == fitting.count_cached_trees(None, min_rows)
        == 10
    )
    assert fitting.count_cached_trees(forest, min_rows - 1) == 200
    assert fitting.count_cached_trees(forest.setSubsamplingRate(0.5), min_rows) == 200
