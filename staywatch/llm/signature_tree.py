"""Signature trees for all-pairs set similarity search within a single task.

Each leaf is a set, stored as a bitmap over the task's tokens. Each node stores the OR of its
descendants' bitmaps and their minimum and maximum set sizes. The overlap of two nodes is an upper
bound on the overlap of any two sets below them, so a dual-tree traversal can prune whole blocks of
pairs. At the leaves the bound is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

FAN_OUT = 4
# Number of 64-bit bitmap words compared per step.
WORDS_PER_STEP = 2**19

_LEFT_CHILD, _RIGHT_CHILD = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)


class TreeLevel(NamedTuple):
    """The nodes at one tree level. Pairs of sets that share a bit in ``elsewhere`` are excluded."""

    tokens: np.ndarray
    elsewhere: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def take(self, selector: np.ndarray) -> TreeLevel:
        return TreeLevel(*(column[selector] for column in self))

    def parents(self) -> TreeLevel:
        starts = np.arange(0, len(self.smallest), FAN_OUT)
        reducers = (np.bitwise_or, np.bitwise_and, np.minimum, np.maximum)
        return TreeLevel(
            *(ufunc.reduceat(column, starts) for ufunc, column in zip(reducers, self))
        )


def build_bitmaps(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build a bitmap for each set, with one bit per value that occurs in at least two sets."""
    _, rank, counts = np.unique(values, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    keep_mask = is_shared[rank]
    bit_idx = (np.cumsum(is_shared) - 1)[rank[keep_mask]]
    width = np.count_nonzero(is_shared) // 64 + 1
    word_idx = np.repeat(np.arange(len(lengths)) * width, lengths)[keep_mask] + (
        bit_idx >> 6
    )
    bitmaps = np.zeros(len(lengths) * width, np.uint64)
    np.add.at(bitmaps, word_idx, np.uint64(1) << (bit_idx & 63).astype(np.uint64))
    return bitmaps.reshape(-1, width)


def leaf_order(leaves: TreeLevel) -> np.ndarray:
    """Return a sort order that clusters similar sets: by their first tokens, then by size."""
    word_idx = (leaves.tokens != 0).argmax(axis=1)
    first_word = leaves.tokens[np.arange(len(word_idx)), word_idx]
    return np.lexsort((leaves.smallest, first_word, word_idx))


def find_similar_pairs(
    left: TreeLevel, right: TreeLevel | None, percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of leaf pairs with a Jaccard similarity of at least ``percent / 100``.

    If ``right`` is None, self-join the left leaves and yield each pair once.
    """
    is_self_join = right is None
    levels = [(left, left if is_self_join else right)]
    while max(len(side.smallest) for side in levels[-1]) > FAN_OUT:
        left_parents = levels[-1][0].parents()
        levels.append(
            (left_parents, left_parents if is_self_join else levels[-1][1].parents())
        )
    step = max(1, WORDS_PER_STEP // left.tokens.shape[1] // FAN_OUT**2)

    def descend(a: np.ndarray, b: np.ndarray, height: int):
        left_level, right_level = levels[height]
        a = (a[:, None] * FAN_OUT + _LEFT_CHILD).ravel()
        b = (b[:, None] * FAN_OUT + _RIGHT_CHILD).ravel()
        is_valid = (a < len(left_level.smallest)) & (b < len(right_level.smallest))
        if is_self_join:
            is_valid &= a <= b if height else a < b
        a, b = _not_pruned(left_level, right_level, a[is_valid], b[is_valid], percent)
        if height == 0:
            yield a, b
        else:
            for start in range(0, len(a), step):
                yield from descend(
                    a[start : start + step], b[start : start + step], height - 1
                )

    root = np.zeros(1, int)
    return descend(root, root, len(levels) - 1)


def _not_pruned(
    ours: TreeLevel, theirs: TreeLevel, a: np.ndarray, b: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    overlap = np.bitwise_count(ours.tokens[a] & theirs.tokens[b]).sum(
        axis=1, dtype=np.int64
    )
    max_overlap = np.minimum(overlap, np.minimum(ours.largest[a], theirs.largest[b]))
    is_candidate = (100 + percent) * max_overlap >= percent * (
        ours.smallest[a] + theirs.smallest[b]
    )
    is_candidate &= ~(ours.elsewhere[a] & theirs.elsewhere[b]).any(axis=1)
    return a[is_candidate], b[is_candidate]
