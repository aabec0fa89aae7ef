"""Random forests and gradient-boosted trees for large training sets, following MLlib's algorithms.

Examples are binned once and cached in blocks, using one byte per feature. Each tree level is one
Spark job: tasks build histograms of their blocks, and the merged histograms determine the splits.
Every tree trains on the full dataset, and nothing is cached per row and tree. All sums are over
integers and all random draws derive from the row keys, so models do not depend on row order or
cluster configuration.
"""

from __future__ import annotations

import itertools
import math
import operator
import threading
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from staywatch.models.sides import LevelState, BlockGroup, update_root_histograms
from staywatch.models.trees import (
    RESIDUAL_UNIT,
    Block,
    TreeParams,
    TreeRouter,
    PartialTree,
    Tree,
    pick,
)
from staywatch.sources.workspace import distribute_package

# Approximate number of rows sampled to compute bin edges, as in MLlib.
BIN_SAMPLE_ROWS = 10_000
# A task needs enough rows to amortise sending its histograms, but holds all its blocks in memory.
MIN_TASK_ROWS = 80_000
MAX_TASK_ROWS = 1_000_000
# Arrow batches per block, chosen so that a block fits in the CPU cache.
BATCHES_PER_BLOCK = 6
# Number of blocks that fit in the CPU cache when encoded as bitsets.
BLOCKS_PER_GROUP = 6
# Number of trees whose root histograms are built together. Each takes one byte per row of a block.
ROOT_BATCH_SIZE = 256

# Lookup table from 16 random bits to a row's bootstrap count, distributed as Poisson(1).
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
_BOOTSTRAP_COUNT_TABLE = np.searchsorted(
    _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)
_NUM_OUT_OF_BAG_BUCKETS = np.count_nonzero(_BOOTSTRAP_COUNT_TABLE == 0)
_NODE_TYPES = {
    "feature": np.int32,
    "cut": np.uint8,
    "left": np.int32,
    "value": np.float64,
}


@dataclass(frozen=True)
class Ensemble:
    """Trees over features binned by ``edges``. Outputs are summed if ``boosted``, else averaged."""

    trees: list[Tree]
    edges: list[list[float]]
    boosted: bool

    def probability(self, spark: SparkSession, features: str) -> Column:
        """Return the fraud probability for a column of feature arrays."""
        distribute_package(spark)
        routers = list(map(TreeRouter, self.trees))
        edges = self.edges
        boosted = self.boosted

        @arrow_udf("double")
        def probability(values: pa.Array) -> pa.Array:
            bins = _bin_features(_to_feature_matrix(values, len(edges)), edges)
            if boosted:
                return pa.array((1 + np.tanh(_total(routers, Block(bins)))) / 2)
            return pa.array(_votes(routers, bins) / len(routers))

        return probability(features)

    def save(self, spark: SparkSession, path: str) -> dict:
        """Write one row per tree and return the remaining ``load`` arguments as JSON values."""
        nodes = {
            key: [getattr(tree, key).tolist() for tree in self.trees]
            for key in _NODE_TYPES
        }
        table = pa.table({**nodes, "depth": [tree.depth for tree in self.trees]})
        indexed_table = table.append_column("number", pa.array(range(len(table))))
        spark.createDataFrame(indexed_table).write.parquet(path)
        return {"edges": self.edges, "boosted": self.boosted}

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, edges: list, boosted: bool
    ) -> Ensemble:
        trees = [
            Tree(
                *(np.array(row[name], dtype) for name, dtype in _NODE_TYPES.items()),
                row.depth,
            )
            for row in spark.read.parquet(path).sort("number").collect()
        ]
        return cls(trees, edges, boosted)


class SharedForestTrainer:
    """Shares trees between forests that are fitted to the same rows and differ only in depth.

    A level does not depend on deeper levels, so each is trained once, when a forest first needs it.
    """

    def __init__(self, trees: int, bagged: bool):
        self._trees, self._bagged = trees, bagged
        self._saplings: list[PartialTree] = []
        self._edges: list[list[float]] = []
        self._lock = threading.Lock()

    def forest(self, rows: DataFrame, size: int, growth: TreeParams) -> Ensemble:
        """Fit a forest to ``size`` rows of ``features``, ``label`` and a random ``draw``."""
        with self._lock:
            if not self._saplings:
                self._edges = _edges(rows, size, growth)
                self._saplings = [
                    PartialTree.planted(tree_id, growth)
                    for tree_id in range(self._trees)
                ]
            partial_trees = [
                replace(partial_tree, growth=growth) for partial_tree in self._saplings
            ]
            if any(partial_tree.is_growing for partial_tree in partial_trees):
                with _persisted(_build_blocks(rows, size, self._edges)) as blocks:
                    self._saplings = partial_trees = _grow_trees(
                        partial_trees, blocks, self._bagged
                    )
        trees = [
            partial_tree.tree.topped(growth.max_depth).pruned()
            for partial_tree in partial_trees
        ]
        return Ensemble(trees, self._edges, False)


def _grow_trees(
    initial_trees: Iterable[PartialTree], blocks: RDD, bagged: bool
) -> list[PartialTree]:
    """Grow all trees by one level per Spark job, shuffling the partial histograms by tree ID."""
    trees_by_id = {tree.number: tree for tree in initial_trees}
    if not any(partial_tree.tree.depth for partial_tree in trees_by_id.values()):
        trees_by_id = _grow_upper_levels(trees_by_id, blocks, bagged)
    while active_trees := {
        tree_id: tree for tree_id, tree in trees_by_id.items() if tree.is_growing
    }:
        broadcast_trees = blocks.context.broadcast(active_trees)
        histograms = blocks.mapPartitions(partial(_count, broadcast_trees, bagged))
        histograms_by_tree = histograms.groupByKey(
            min(blocks.getNumPartitions(), len(active_trees))
        )
        trees_by_id |= histograms_by_tree.map(
            partial(_split_leaves, broadcast_trees)
        ).collectAsMap()
        broadcast_trees.destroy()
    return list(trees_by_id.values())


def _grow_upper_levels(
    initial_trees: dict[int, PartialTree], blocks: RDD, bagged: bool
) -> dict[int, PartialTree]:
    """Grow the upper levels using histogram subtraction (see ``sides``).

    Parent histograms stay on the executors, partitioned by tree ID.
    """
    levels = {tree_id: LevelState(tree) for tree_id, tree in initial_trees.items()}
    num_partitions = min(blocks.getNumPartitions(), len(levels))
    parent_rdd = None
    with ExitStack() as cleanup:
        while active_levels := {
            tree_id: level for tree_id, level in levels.items() if level.is_growing
        }:
            broadcast_levels = blocks.context.broadcast(active_levels)
            # Keep broadcasts until the end, as lost histograms are recomputed from earlier levels.
            cleanup.callback(broadcast_levels.destroy)
            build_histograms = partial(
                (
                    _build_smaller_child_histograms
                    if parent_rdd
                    else _build_root_histograms
                ),
                broadcast_levels,
                bagged,
            )
            histograms = (
                blocks.mapPartitions(build_histograms)
                .groupByKey(num_partitions)
                .map(partial(_added, broadcast_levels), True)
            )
            if parent_rdd:
                # Finished trees have no new histograms, so they are filtered out.
                histograms = histograms.union(parent_rdd).reduceByKey(
                    operator.or_, num_partitions
                )
                histograms = histograms.filter(lambda kv: "counted" in kv[1])
            parent_rdd = cleanup.enter_context(
                _persisted(
                    histograms.map(partial(_split_upper_level, broadcast_levels), True)
                )
            )
            levels |= parent_rdd.mapValues(operator.itemgetter("level")).collectAsMap()
    return {tree_id: level.sapling for tree_id, level in levels.items()}


def fit_boosted_trees(
    rows: DataFrame, size: int, growth: TreeParams, rounds: int, rate: float
) -> Ensemble:
    """Fit gradient-boosted trees to the same input as ``SharedForestTrainer.forest``.

    The first tree is fitted to the labels, and each later tree to the log loss pseudo-residuals.
    """
    trees, edges = [], _edges(rows, size, growth)
    with _persisted(_build_blocks(rows, size, edges)) as blocks:
        for tree_id in range(rounds):
            with _persisted(
                blocks.map(partial(_with_residuals, tuple(trees)))
            ) as residuals:
                tree = _fit_residual_tree(
                    PartialTree.planted(tree_id, growth), residuals
                )
            trees.append(replace(tree, value=tree.value * (rate if trees else 1)))
    return Ensemble(trees, edges, True)


def _fit_residual_tree(sapling: PartialTree, residuals: RDD) -> Tree:
    def build_histogram(partial_tree: PartialTree) -> np.ndarray:
        return residuals.mapPartitions(partial(_sum_residuals, partial_tree)).reduce(
            operator.add
        )

    return sapling.grown(build_histogram)


def _build_root_histograms(
    shared: Broadcast, bagged: bool, blocks: Iterable[Block]
) -> Iterator[tuple]:
    """Yield each tree's root histogram over all rows in these blocks."""
    blocks = list(blocks)
    for levels in itertools.batched(shared.value.values(), ROOT_BATCH_SIZE):
        salts = np.array([_bootstrap_salt(level.sapling) for level in levels])
        num_features, _, num_classes, num_bins = levels[0].shape
        histograms = np.zeros(
            (num_features, num_classes * num_bins, len(levels)), np.int64
        )
        for block in blocks:
            draw_chunks = np.array_split(block.draws[:, None], len(levels))
            update_root_histograms(
                histograms,
                block,
                np.vstack(
                    [_sample_weights(bagged, salts, chunk) for chunk in draw_chunks]
                ),
            )
        for i, level in enumerate(levels):
            yield level.sapling.number, _pack_histogram(histograms[..., i])


def _build_smaller_child_histograms(
    shared: Broadcast, bagged: bool, blocks: Iterable[Block]
) -> Iterator[tuple]:
    """Yield each active tree's partial histogram for the smaller children of its latest splits."""
    blocks, levels = list(blocks), shared.value
    num_groups = math.ceil(len(blocks) / BLOCKS_PER_GROUP)
    num_bins = levels[min(levels)].shape[-1]
    block_groups = [
        BlockGroup(blocks[start::num_groups], num_bins) for start in range(num_groups)
    ]
    for tree_id, level in levels.items():
        weight_fn = partial(_sample_weights, bagged, _bootstrap_salt(level.sapling))
        yield tree_id, _pack_histogram(level.histogram(block_groups, weight_fn))


def _added(shared: Broadcast, counted: tuple[int, Iterable[tuple]]) -> tuple[int, dict]:
    tree_id, partial_histograms = counted
    return tree_id, {
        "counted": _pack_histogram(
            _sum_packed_histograms(partial_histograms, shared.value[tree_id].shape)
        )
    }


def _split_upper_level(shared: Broadcast, summed: tuple[int, dict]) -> tuple[int, dict]:
    tree_id, histograms = summed
    level = shared.value[tree_id]
    parent_hist = (
        _sum_packed_histograms([histograms["parents"]], level.shape)
        if "parents" in histograms
        else None
    )
    level, parent_hist = level.deeper(
        _sum_packed_histograms([histograms["counted"]], level.shape), parent_hist
    )
    return tree_id, {"level": level, "parents": _pack_histogram(parent_hist)}


def _pack_histogram(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode a histogram as a bitmask of its non-empty cells and the values of those cells."""
    is_nonempty = histogram > 0
    return np.packbits(is_nonempty), _downcast(
        histogram.take(np.flatnonzero(is_nonempty)).astype(np.int64)
    )


def _sum_packed_histograms(
    parts: Iterable[tuple], shape: tuple[int, ...]
) -> np.ndarray:
    """Sum histograms encoded by ``_pack_histogram`` into a dense array."""
    total = np.zeros(math.prod(shape), np.int64)
    for bitmask, counts in parts:
        np.add.at(
            total,
            np.flatnonzero(np.unpackbits(bitmask).view(bool)),
            counts.astype(np.int64),
        )
    return total.reshape(shape)


def _count(shared: Broadcast, bagged: bool, blocks: Iterable[Block]) -> Iterator[tuple]:
    """Yield each active tree's sparse histogram over these blocks, as cell indices and counts."""
    blocks = [block.compared() for block in blocks]
    for tree_id, partial_tree in shared.value.items():
        salt = _bootstrap_salt(partial_tree)
        histogram = partial_tree.histogram(
            _sample_block(block, salt, bagged) for block in blocks
        )
        cell_indices = np.flatnonzero(histogram > 0)
        yield tree_id, (
            _downcast(cell_indices),
            _downcast(histogram.take(cell_indices)),
        )


def _sample_block(block: Block, salt: np.uint64, bagged: bool) -> tuple:
    """Return the block, the row indices sampled for a tree, and their sample weights."""
    if not bagged:
        return block, np.arange(len(block.labels)), [np.ones(len(block.labels))]
    buckets = _bootstrap_buckets(block.draws, salt)
    row_indices = np.flatnonzero(buckets >= _NUM_OUT_OF_BAG_BUCKETS)
    return (
        block,
        row_indices,
        [pick(_BOOTSTRAP_COUNT_TABLE, pick(buckets, row_indices)).astype(np.float64)],
    )


def _split_leaves(
    shared: Broadcast, counted: tuple[int, Iterable[tuple]]
) -> tuple[int, PartialTree]:
    tree_id, partial_histograms = counted
    partial_tree = shared.value[tree_id]
    histogram = partial_tree.histogram([])
    for cell_indices, counts in partial_histograms:
        histogram.reshape(-1)[cell_indices] += counts
    return tree_id, partial_tree.deeper(histogram)


def _bootstrap_salt(sapling: PartialTree) -> np.uint64:
    rng = np.random.default_rng([sapling.growth.seed, sapling.number])
    return rng.integers(2**64, dtype=np.uint64)


def _sample_weights(
    bagged: bool, mixers: np.uint64 | np.ndarray, draws: np.ndarray
) -> np.ndarray:
    if bagged:
        return bootstrap_counts(draws, mixers)
    return np.ones(np.broadcast(draws, mixers).shape, np.uint8)


def bootstrap_counts(draws: np.ndarray, salt: np.uint64) -> np.ndarray:
    """Return each row's count in the bootstrap sample of the tree with this random ``salt``."""
    return pick(_BOOTSTRAP_COUNT_TABLE, _bootstrap_buckets(draws, salt))


def _bootstrap_buckets(draws: np.ndarray, salt: np.uint64) -> np.ndarray:
    buckets = draws * (salt | np.uint64(1))
    buckets >>= np.uint64(48)
    return buckets.view(np.int64)


def _with_residuals(trees: tuple[Tree, ...], block: Block) -> tuple[Block, np.ndarray]:
    signed_labels = 2.0 * block.labels - 1
    residuals = (
        2 * (signed_labels - np.tanh(_total(map(TreeRouter, trees), block)))
        if trees
        else signed_labels
    )
    return block._replace(draws=None), np.rint(residuals / RESIDUAL_UNIT).astype(
        np.int32
    )


def _sum_residuals(sapling: PartialTree, blocks: Iterable[tuple]) -> list[np.ndarray]:
    samples = (
        (
            block,
            np.arange(len(residuals)),
            [np.ones(len(residuals)), residuals.astype(np.float64)],
        )
        for block, residuals in blocks
    )
    return [sapling.histogram(samples)]


def _total(routers: Iterable[TreeRouter], block: Block) -> np.ndarray:
    row_indices = np.arange(block.bins.shape[1])
    return sum(
        (router.predict(block, row_indices) for router in routers),
        np.zeros(len(row_indices)),
    )


def _votes(routers: Iterable[TreeRouter], bins: np.ndarray) -> np.ndarray:
    """Compute ``_total`` for many deep trees, deduplicating rows with identical bins first."""
    row_keys = np.frombuffer(bins.T.tobytes(), f"S{len(bins)}")
    _, unique_indices, inverse = np.unique(
        row_keys, return_index=True, return_inverse=True
    )
    return _total(routers, Block(bins.take(unique_indices, axis=1)).compared())[inverse]


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


@contextmanager
def _persisted(blocks: RDD) -> Iterator[RDD]:
    try:
        yield blocks.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        blocks.unpersist()


def _edges(rows: DataFrame, size: int, growth: TreeParams) -> list[list[float]]:
    """Compute approximate weighted quantile bin edges per feature, as midpoints between values."""
    sample = rows.filter(
        f"pmod(draw, {size}) < {max(BIN_SAMPLE_ROWS, growth.bins**2)}"
    ).toArrow()
    weights = np.take(growth.weights, sample["label"].to_numpy().astype(int))
    edges = []
    edge_indices = np.arange(growth.bins - 1)
    for column in _to_feature_matrix(
        sample["features"].combine_chunks(), growth.width
    ).T:
        values, inverse = np.unique(column, return_inverse=True)
        split_indices = np.arange(len(values) - 1)
        if len(values) > growth.bins:
            cum_weights = np.bincount(inverse, weights).cumsum()
            targets = (edge_indices + 1) * cum_weights[-1] / growth.bins
            split_indices = np.searchsorted(
                (cum_weights[:-1] + cum_weights[1:]) / 2, targets, "right"
            )
            # A frequent value gets one bin. The other bins it would span go to larger values.
            split_indices = (
                np.maximum.accumulate(split_indices - edge_indices) + edge_indices
            )
            split_indices = split_indices[split_indices < len(values) - 1]
        edges.append(((values[split_indices] + values[split_indices + 1]) / 2).tolist())
    return edges


def _build_blocks(rows: DataFrame, size: int, edges: list[list[float]]) -> RDD:
    """Build blocks with fraud rows last, spread evenly over partitions of bounded size."""

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _to_feature_matrix(batch["features"], len(edges))
            if not np.isfinite(values).all():
                raise ValueError("the features of examples must be finite numbers")
            labels_and_draws = (
                batch[name].to_numpy(zero_copy_only=False) for name in ("label", "draw")
            )
            columns = [
                [array.tobytes()]
                for array in (_bin_features(values, edges).T, *labels_and_draws)
            ]
            yield pa.record_batch(columns, names=["bins", "labels", "draws"])

    def decode_blocks(batches: Iterable[tuple]) -> Iterator[Block]:
        for block_batches in itertools.batched(batches, BATCHES_PER_BLOCK):
            buffers = map(b"".join, zip(*block_batches))
            bins, labels, draws = map(
                np.frombuffer, buffers, (np.uint8, np.uint8, np.uint64)
            )
            order = labels.argsort(kind="stable")
            bins = bins.reshape(len(labels), len(edges))[order]
            yield Block(np.ascontiguousarray(bins.T), labels[order], draws[order])

    distribute_package(rows.sparkSession)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        math.ceil(size / MIN_TASK_ROWS),
        num_cores * math.ceil(size / num_cores / MAX_TASK_ROWS),
    )
    encoded_df = rows.mapInArrow(
        encode_batches, "bins binary, labels binary, draws binary"
    )
    return encoded_df.repartition(num_partitions).rdd.mapPartitions(decode_blocks)


def _to_feature_matrix(features: pa.Array, width: int) -> np.ndarray:
    values = (
        features.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    )
    return values.reshape(len(features), width)


def _bin_features(values: np.ndarray, edges: list[list[float]]) -> np.ndarray:
    bins = np.empty(values.shape[::-1], np.uint8)
    for i, feature_edges in enumerate(edges):
        bins[i] = np.searchsorted(feature_edges, values[:, i])
    return bins
