"""Histogram-based decision tree on binned features: per-task aggregation and split selection."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np

# Sentinel threshold for leaves. No bin exceeds it, so rows that reach a leaf stay there.
NO_SPLIT = 255
# Residuals are summed in fixed point at this scale, so the sums do not depend on row order.
RESIDUAL_UNIT = 2.0**-26
# Number of levels routed with bitsets (at most 8, to fit a byte). Deeper ones have too many nodes.
TOP_LEVELS = 7


class Block(NamedTuple):
    """A batch of examples, each with a column of bin indices, a label and a random 64-bit value."""

    bins: np.ndarray
    labels: np.ndarray | None = None
    draws: np.ndarray | None = None
    outcomes: np.ndarray | None = None

    def compared(self) -> Block:
        """Return a copy with ``above`` precomputed for every split, for reuse across trees."""
        thresholds = np.arange(int(self.bins.max(initial=0)) + 1).astype(np.uint8)[
            :, None
        ]
        return self._replace(
            outcomes=np.stack([pack_bitsets(bins > thresholds) for bins in self.bins])
        )

    def above(self, features: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return a bitset per (feature, threshold) pair, marking examples above the threshold."""
        if self.outcomes is None:
            return pack_bitsets(self.bins[features] > thresholds[:, None])
        _, num_thresholds, num_words = self.outcomes.shape
        indices = features * num_thresholds + np.minimum(thresholds, num_thresholds - 1)
        return self.outcomes.reshape(-1, num_words).take(indices, axis=0)


class TreeParams(NamedTuple):
    """Tree hyperparameters. Each node samples ``tried`` of the ``width`` features."""

    width: int
    tried: int
    bins: int
    max_depth: int
    min_leaf: int
    impurity: str
    weights: tuple[int, int]
    seed: int


@dataclass(frozen=True)
class Tree:
    """A decision tree stored as arrays indexed by node.

    A row goes to node ``left``, or to ``left + 1`` if its ``feature`` exceeds ``cut``.
    """

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    value: np.ndarray
    depth: int

    def topped(self, depth: int) -> Tree:
        """Return the tree truncated to ``depth``. Relies on breadth-first node numbering."""
        if depth >= self.depth:
            return self
        start, end = 0, 1
        for _ in range(depth):
            start, end = end, end + 2 * np.count_nonzero(
                self.cut[start:end] != NO_SPLIT
            )
        feature, cut, left = (
            array[:end].copy() for array in (self.feature, self.cut, self.left)
        )
        feature[start:], cut[start:], left[start:] = 0, NO_SPLIT, np.arange(start, end)
        return Tree(feature, cut, left, self.value[:end], depth)

    def pruned(self) -> Tree:
        """Return a copy without splits whose children predict the same class, as in MLlib."""
        cut = self.cut.copy()
        left = self.left.copy()
        classes = self.value > 0.5
        for _ in range(self.depth):
            internal = np.flatnonzero(cut != NO_SPLIT)
            lefts, rights = left[internal], left[internal] + 1
            redundant = internal[
                (cut[lefts] == NO_SPLIT)
                & (cut[rights] == NO_SPLIT)
                & (classes[lefts] == classes[rights])
            ]
            cut[redundant], left[redundant] = NO_SPLIT, redundant
        return replace(self, cut=cut, left=left)


class TreeRouter:
    """Routes a block's rows through a tree, mapping each row to an index into ``leaves``."""

    def __init__(self, tree: Tree):
        self._tree, self._levels = tree, []
        nodes = node_by_path = np.zeros(1, np.intp)
        for _ in range(min(tree.depth, TOP_LEVELS)):
            internal = np.flatnonzero(tree.cut[nodes] != NO_SPLIT)
            nodes = nodes[internal]
            self._levels.append((internal, tree.feature[nodes], tree.cut[nodes]))
            nodes = np.concatenate([tree.left[nodes], tree.left[nodes] + 1])
            lefts = tree.left[node_by_path].astype(np.intp)
            node_by_path = np.stack(
                [lefts, lefts + (tree.cut[node_by_path] != NO_SPLIT)], axis=1
            ).ravel()
        self._ends = node_by_path
        self.leaves = (
            node_by_path if tree.depth <= TOP_LEVELS else np.arange(len(tree.cut))
        )

    @cached_property
    def _step(self) -> np.ndarray:
        """Per-node transition table: the left child index packed above the inverted threshold.

        Adding a bin above the threshold carries out of the low byte and selects the right child.
        """
        return self._tree.left.astype(np.intp) << 8 | ~self._tree.cut

    def stops(self, block: Block, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into ``leaves``. ``rows`` must be distinct and ascending."""
        block_size = block.bins.shape[1]
        paths = self._turns(block)
        leaf_idx = (pick(paths, rows) if len(rows) < block_size else paths).astype(
            np.intp
        )
        nodes = self._ends
        for _ in range(self._tree.depth - TOP_LEVELS):
            offsets = pick(
                self._tree.feature[nodes].astype(np.intp) * block_size, leaf_idx
            )
            offsets += rows
            leaf_idx = pick(self._step[nodes], leaf_idx)
            leaf_idx += pick(block.bins, offsets)
            leaf_idx >>= 8
            nodes = slice(None)
        return leaf_idx

    def predict(self, block: Block, rows: np.ndarray) -> np.ndarray:
        return pick(self._tree.value[self.leaves], self.stops(block, rows))

    def _turns(self, block: Block) -> np.ndarray:
        """Encode each row's path through the top levels as one bit per level (1 = right)."""
        block_size = block.bins.shape[1]
        paths = np.zeros(block_size, np.uint8)
        node_masks = ~np.zeros((1, block_size // 64 + 1), np.uint64)
        for level, (internal, features, thresholds) in enumerate(self._levels, 1):
            node_masks = node_masks.take(internal, axis=0)
            right_masks = block.above(features, thresholds)
            right_masks &= node_masks
            paths += paths
            paths += np.unpackbits(
                np.bitwise_or.reduce(right_masks).view(np.uint8), count=block_size
            )
            if level < len(self._levels):
                node_masks ^= right_masks
                node_masks = np.concatenate([node_masks, right_masks])
        return paths


@dataclass(frozen=True)
class PartialTree:
    """A partially trained tree.

    ``open`` lists the leaves that can still be split, and ``candidates`` holds a column of
    candidate features for each.
    """

    number: int
    growth: TreeParams
    tree: Tree
    open: np.ndarray
    candidates: np.ndarray

    @classmethod
    def planted(cls, tree_index: int, params: TreeParams) -> PartialTree:
        root = Tree(np.int32([0]), np.uint8([NO_SPLIT]), np.int32([0]), np.zeros(1), 0)
        return cls._opened(tree_index, params, root, np.arange(1))

    @classmethod
    def _opened(
        cls, tree_index: int, params: TreeParams, tree: Tree, leaves: np.ndarray
    ) -> PartialTree:
        rng = np.random.default_rng([params.seed, tree_index, tree.depth + 1])
        features = rng.random((params.width, len(leaves))).argsort(axis=0)[
            : params.tried
        ]
        return cls(
            tree_index, params, tree, leaves, np.sort(features, axis=0).astype(np.int32)
        )

    @property
    def is_growing(self) -> bool:
        return len(self.open) > 0 and self.tree.depth < self.growth.max_depth

    def histogram(
        self, samples: Iterable[tuple[Block, np.ndarray, Sequence[np.ndarray]]]
    ) -> np.ndarray:
        """Return sums indexed by statistic, candidate feature, open leaf, class and bin.

        Each sample holds a block with its fraud rows last, ascending row indices, and the
        statistics for those rows: sample counts and, for boosting, residuals.
        """
        num_bins = self.growth.bins
        num_stats = 2 if self.growth.impurity == "variance" else 1
        num_candidates, num_open = self.candidates.shape
        # Rows in closed leaves go to a dummy slot. Filtering only pays off when there are many.
        sums = np.zeros((num_stats, num_candidates, (num_open + 1) * 2 * num_bins))
        router = TreeRouter(self.tree)
        leaf_slots = np.full(len(self.tree.cut), num_open)
        leaf_slots[self.open] = np.arange(num_open)
        leaf_slots = leaf_slots[router.leaves]
        candidates = self.candidates.take(leaf_slots, axis=1, mode="clip").astype(
            np.intp
        )
        for block, rows, stats in samples:
            block_size = len(block.labels)
            leaf_idx = router.stops(block, rows)
            offsets = pick(leaf_slots * 2 * num_bins, leaf_idx)
            if np.count_nonzero(
                is_open := offsets < num_open * 2 * num_bins
            ) < 0.8 * len(rows):
                active = np.flatnonzero(is_open)
                rows = pick(rows, active)
                leaf_idx = pick(leaf_idx, active)
                offsets = pick(offsets, active)
                stats = [pick(stat, active) for stat in stats]
            offsets[
                np.searchsorted(rows, block_size - np.count_nonzero(block.labels)) :
            ] += num_bins
            for candidate_idx, feature_offsets in enumerate(candidates * block_size):
                if num_candidates == self.growth.width:
                    values = block.bins[candidate_idx]
                    indices = offsets + (
                        pick(values, rows) if len(rows) < block_size else values
                    )
                else:
                    indices = pick(feature_offsets, leaf_idx)
                    indices += rows
                    np.add(offsets, pick(block.bins, indices), out=indices)
                for stat_idx, stat in enumerate(stats):
                    _scatter_add(sums[stat_idx, candidate_idx], indices, stat)
        return sums.reshape(num_stats, num_candidates, -1, 2, num_bins)[
            :, :, :num_open
        ].astype(np.int64, order="C")

    def grown(self, histogram_fn: Callable[[PartialTree], np.ndarray]) -> Tree:
        """Grow the full tree. ``histogram_fn`` returns a partial tree's histogram over all rows."""
        current, previous = self, None
        while current.is_growing:
            histogram = (
                current._by_difference(histogram_fn, *previous)
                if previous
                else histogram_fn(current)
            )
            if self.growth.tried == self.growth.width:
                previous = current, histogram
            current = current.deeper(histogram)
        return current.tree

    def _by_difference(
        self,
        histogram_fn: Callable[[PartialTree], np.ndarray],
        parent: PartialTree,
        parent_hist: np.ndarray,
    ) -> np.ndarray:
        """Aggregate each new split's smaller child; derive its sibling by histogram subtraction."""
        split_idx = np.flatnonzero(self.tree.cut[parent.open] != NO_SPLIT)
        nodes = parent.open[split_idx]
        cumulative = (
            parent_hist[0, self.tree.feature[nodes], split_idx]
            .sum(axis=1)
            .cumsum(axis=1)
        )
        right_is_smaller = (
            2 * cumulative[np.arange(len(split_idx)), self.tree.cut[nodes]]
            > cumulative[:, -1]
        )
        smaller = self.tree.left[nodes] + right_is_smaller
        larger = self.tree.left[nodes] + ~right_is_smaller
        smaller_hist = histogram_fn(
            replace(self, open=smaller, candidates=parent.candidates[:, split_idx])
        )
        sums = np.zeros(
            (*smaller_hist.shape[:2], len(self.tree.cut), *smaller_hist.shape[3:]),
            np.int64,
        )
        sums[:, :, smaller], sums[:, :, larger] = (
            smaller_hist,
            parent_hist[:, :, split_idx] - smaller_hist,
        )
        return sums[:, :, self.open]

    def deeper(self, histogram: np.ndarray) -> PartialTree:
        """Grow one level, applying each open leaf's best split if its gain is positive.

        ``histogram`` must be aggregated over all rows.
        """
        tree = self.tree
        params = self.growth
        cumulative = histogram.cumsum(axis=-1)
        child_stats = np.stack([cumulative, cumulative[..., -1:] - cumulative], axis=1)
        non_fraud = child_stats[..., 0, :]
        fraud = child_stats[..., 1, :]
        counts, (non_fraud_weight, fraud_weight) = non_fraud[0] + fraud[0], map(
            float, params.weights
        )
        weight, *residuals = non_fraud_weight * non_fraud + fraud_weight * fraud
        target = residuals[0] * RESIDUAL_UNIT if residuals else fraud_weight * fraud[0]
        mean = target / np.where(weight > 0, weight, 1)
        is_valid = (counts.min(axis=0) >= params.min_leaf) & (mean[0] != mean[1])
        gain = np.zeros(is_valid.shape)
        gain[is_valid] = _impurity_gain(
            weight[:, is_valid], mean[:, is_valid], params.impurity
        )
        gain = gain.swapaxes(0, 1).reshape(len(self.open), -1)

        split_idx = np.flatnonzero(gain.max(axis=1) > 0)
        candidate_idx, best_bin = np.divmod(gain.argmax(axis=1)[split_idx], params.bins)
        parents = self.open[split_idx]
        children = len(tree.cut) + np.arange(2 * len(split_idx))
        feature, cut, left, value = (
            np.pad(array, (0, len(children)))
            for array in (tree.feature, tree.cut, tree.left, tree.value)
        )
        feature[parents], cut[parents], cut[children] = (
            self.candidates[candidate_idx, split_idx],
            best_bin,
            NO_SPLIT,
        )
        left[parents], left[children] = children[::2], children
        value[self.open], value[children] = (
            mean[0, 0, :, -1],
            mean[:, candidate_idx, split_idx, best_bin].T.ravel(),
        )
        is_open = (
            counts[:, candidate_idx, split_idx, best_bin].T.ravel()
            >= 2 * params.min_leaf
        )
        if not residuals:
            is_open &= (value[children] > 0) & (value[children] < 1)
        new_tree = Tree(feature, cut, left, value, tree.depth + 1)
        return self._opened(self.number, params, new_tree, children[is_open])


def pick(array: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather elements at indices known to be valid. NumPy's bounds check would double the time."""
    return array.take(indices, mode="wrap")


def pack_bitsets(flags: np.ndarray) -> np.ndarray:
    """Pack each row of boolean flags into 64-bit words."""
    packed = np.packbits(flags, axis=1)
    words = np.zeros((len(flags), flags.shape[1] // 64 + 1), np.uint64)
    words.view(np.uint8)[:, : packed.shape[1]] = packed
    return words


def _scatter_add(sums: np.ndarray, indices: np.ndarray, values: np.ndarray) -> None:
    """Add ``values`` to ``sums`` at ``indices``. ``bincount`` is faster when ``sums`` is small."""
    if len(sums) <= 2 * len(indices):
        sums += np.bincount(indices, values, len(sums))
    else:
        np.add.at(sums, indices, values)


def _impurity_gain(weight: np.ndarray, mean: np.ndarray, impurity: str) -> np.ndarray:
    """Compute each split's impurity decrease from the weight and mean target of its children."""
    fraction = weight / weight.sum(axis=0)
    if impurity == "entropy":
        return _entropy((fraction * mean).sum(axis=0)) - (
            fraction * _entropy(mean)
        ).sum(axis=0)
    # With two classes, Gini impurity is twice the variance of the label.
    return fraction[0] * fraction[1] * (mean[0] - mean[1]) ** 2


def _entropy(probability: np.ndarray) -> np.ndarray:
    return -sum(
        p * np.log2(np.where(p > 0, p, 1)) for p in (probability, 1 - probability)
    )
