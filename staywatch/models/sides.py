"""Histogram subtraction: build a tree level's histograms from the smaller child of each split.

Splits separate the classes, so most rows of a class go to the same child. Only the remaining rows
are counted, for every feature. The larger child's histogram is then the parent's minus the smaller
child's, whichever candidate features it evaluates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import numpy as np

from staywatch.models.trees import NO_SPLIT, Block, PartialTree, pack_bitsets, pick

# Up to this depth, the path to a split fits in a byte and there are few enough splits to loop over.
MAX_LEVELS = 10
# Counting every feature only pays off if a node evaluates at least one in this many features.
MAX_FEATURES_PER_CANDIDATE = 5


class BlockGroup:
    """Concatenated blocks, with histogram cells per row and a bitset per feature and threshold."""

    def __init__(self, blocks: Sequence[Block], bins: int):
        values, labels, self.draws = map(
            np.hstack, zip(*(block[:3] for block in blocks))
        )
        num_features, num_rows = values.shape
        # NumPy gathers rows faster if their length is a power of two.
        self.cells = np.zeros(
            (num_rows, 2 ** (num_features - 1).bit_length()),
            np.min_scalar_type(2 * bins),
        )
        self.cells[:, :num_features] = (
            values + labels.astype(self.cells.dtype) * bins
        ).T
        mask = np.empty(values.shape, bool)
        self.above = [
            list(pack_bitsets(np.greater(values, threshold, out=mask)))
            for threshold in range(bins)
        ]
        # Row bitsets indexed by class mask: bit 0 selects non-fraud rows, bit 1 selects fraud rows.
        self.classes = list(
            pack_bitsets(np.arange(4, dtype=np.uint8)[:, None] >> labels & 1)
        )


class LevelState(NamedTuple):
    """A partial tree, with ``fewer_left`` marking smaller left children per latest split and class."""

    sapling: PartialTree
    fewer_left: np.ndarray | None = None

    @property
    def is_growing(self) -> bool:
        partial_tree = self.sapling
        params = self.sapling.growth
        has_few_features = params.width <= MAX_FEATURES_PER_CANDIDATE * params.tried
        return (
            has_few_features
            and partial_tree.is_growing
            and partial_tree.tree.depth < MAX_LEVELS
        )

    @property
    def shape(self) -> tuple[int, int, int, int]:
        """Histogram shape: (features, latest splits, classes, bins). The root counts as one split."""
        params = self.sapling.growth
        return (
            params.width,
            1 if self.fewer_left is None else len(self.fewer_left),
            2,
            params.bins,
        )

    def histogram(
        self,
        block_groups: Iterable[BlockGroup],
        weight_fn: Callable[[np.ndarray], np.ndarray],
    ) -> np.ndarray:
        """Build the smaller children's histograms. ``weight_fn`` maps draws to sample weights."""
        num_features, num_splits, _, num_bins = self.shape
        histograms = np.zeros((num_features, num_splits * 2 * num_bins))
        for group in block_groups:
            row_indices, right_bitsets, split_by_path = self._smaller_sides(group)
            weights = weight_fn(pick(group.draws, row_indices))
            in_bag = np.flatnonzero(weights > 0)
            row_indices = pick(row_indices, in_bag)
            weights = pick(weights, in_bag).astype(np.float64)
            offsets = pick(
                split_by_path * 2 * num_bins, _path_bits(right_bitsets, row_indices)
            )
            for feature_hist, cells in zip(
                histograms, group.cells.take(row_indices, axis=0).T
            ):
                feature_hist += np.bincount(offsets + cells, weights, len(feature_hist))
        return histograms.reshape(self.shape)

    def _smaller_sides(
        self, group: BlockGroup
    ) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        """Find the rows in the smaller children of the latest splits.

        Returns their indices, a bitset per level of rows that go right, and a path-to-split lookup.
        """
        tree = self.sapling.tree
        num_rows = len(group.draws)
        split_by_path = np.zeros(256, np.intp)
        feature = tree.feature.tolist()
        threshold = tree.cut.tolist()
        left = tree.left.tolist()
        level_start = len(threshold) - 2 * len(self.fewer_left)
        flip_masks = (self.fewer_left @ [1, 2]).tolist()
        selected_rows, *right_bitsets = np.zeros(
            (tree.depth, num_rows // 64 + 1), np.uint64
        )
        stack = [(0, 0, 0, group.classes[-1].copy())]
        while stack:
            node, depth, path, node_rows = stack.pop()
            if threshold[node] == NO_SPLIT:
                continue
            goes_right = group.above[threshold[node]][feature[node]]
            if left[node] < level_start:
                right_rows = node_rows & goes_right
                node_rows ^= right_rows
                right_bitsets[depth] |= right_rows
                stack.append((left[node], depth + 1, 2 * path, node_rows))
                stack.append((left[node] + 1, depth + 1, 2 * path + 1, right_rows))
            else:
                split_by_path[path] = split = (left[node] - level_start) // 2
                node_rows &= (
                    goes_right ^ group.classes[flip_masks[split]]
                    if flip_masks[split]
                    else goes_right
                )
                selected_rows |= node_rows
        return (
            np.flatnonzero(np.unpackbits(selected_rows.view(np.uint8)).view(bool)),
            right_bitsets,
            split_by_path,
        )

    def deeper(
        self, merged_hist: np.ndarray, parent_hist: np.ndarray | None
    ) -> tuple[LevelState, np.ndarray]:
        """Split using the merged histograms. Return the next level and its parent histograms."""
        partial_tree = self.sapling
        histograms = merged_hist
        if self.fewer_left is not None:
            left_hist = np.where(
                self.fewer_left[..., None], merged_hist, parent_hist - merged_hist
            )
            histograms = np.concatenate([left_hist, parent_hist - left_hist], axis=1)
        split, side = np.divmod(
            partial_tree.open - (len(partial_tree.tree.cut) - histograms.shape[1]), 2
        )
        hist_indices = side * merged_hist.shape[1] + split
        next_tree = partial_tree.deeper(
            histograms[partial_tree.candidates, hist_indices][None]
        )
        is_split = next_tree.tree.cut[partial_tree.open] != NO_SPLIT
        nodes = partial_tree.open[is_split]
        hist_indices = hist_indices[is_split]
        cum_counts = histograms[next_tree.tree.feature[nodes], hist_indices].cumsum(
            axis=-1
        )
        fewer_left = (
            2 * cum_counts[np.arange(len(nodes)), :, next_tree.tree.cut[nodes]]
            < cum_counts[..., -1]
        )
        return LevelState(next_tree, fewer_left), histograms.take(hist_indices, axis=1)


def update_root_histograms(
    histograms: np.ndarray, block: Block, weights: np.ndarray
) -> None:
    """Add ``weights`` (rows, trees) to ``histograms`` (features, classes * bins, trees) in place.

    Before the first split, a row maps to the same cells in every tree, so all are updated at once.
    """
    num_cells = histograms.shape[1]
    class_offsets = block.labels.astype(np.uint16) * (num_cells // 2)
    for feature_hist, cells in zip(histograms, block.bins + class_offsets):
        end_offsets = np.bincount(cells, minlength=num_cells).cumsum()
        for cell_totals, row_indices in zip(
            feature_hist, np.split(cells.argsort(kind="stable"), end_offsets)
        ):
            cell_totals += weights.take(row_indices, axis=0).sum(
                axis=0, dtype=np.uint32
            )


def _path_bits(
    right_bitsets: Iterable[np.ndarray], row_indices: np.ndarray
) -> np.ndarray:
    """Encode each row's path as one bit per level, set where the row goes to the right child."""
    byte_indices = row_indices >> 3
    bit_masks = 128 >> (row_indices.astype(np.uint8) & 7)
    paths = np.zeros(len(row_indices), np.uint8)
    for bitset in right_bitsets:
        paths += paths
        paths += (pick(bitset.view(np.uint8), byte_indices) & bit_masks > 0).view(
            np.uint8
        )
    return paths
