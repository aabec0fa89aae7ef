"""Exact-size, deterministic sampling of tables with a binary label.

Each class is ordered by a seeded hash of ``key``, which must be unique. Two small aggregations find
the hash cutoff for each class quota, reducing the sample to a per-row comparison. Sample sizes are
exact, the table is never shuffled, and results do not depend on partitioning or task retries. The
input is scanned several times, so pass a stored or staged table.
"""

from __future__ import annotations

import bisect
import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

from staywatch.functions.expressions import listed, quoted, text
from staywatch.operators.running import with_row_number
from staywatch.sources.workspace import staged

# The hash range is divided into 2**bits buckets, a few per shuffle partition.
MIN_BUCKET_BITS = 6
MAX_BUCKET_BITS = 16


class TooFewRowsError(ValueError):
    """Raised when a class has too few rows to sample without replacement."""


def with_duplicate_index(
    rows: DataFrame, key: Sequence[str], output_col: str = "copy"
) -> DataFrame:
    """Add a row number per key, so that key and number are unique together, and stage the result."""
    non_key_cols = [quoted(column) for column in rows.columns if column not in key]
    return staged(with_row_number(rows, key, non_key_cols, output_col))


def stratified_split(
    rows: DataFrame,
    key: Sequence[str],
    label: str,
    test_percent: int,
    seed: int,
    salt: str = "split",
) -> DataFrame:
    """Add ``split``: 'test' for ``test_percent`` of the rows, rounded up, and 'train' for the rest.

    Use a different ``salt`` when splitting either subset again.
    """
    order = _RandomOrder(rows, key, label, salt, seed)
    quotas = order.share_out(-(-order.total * test_percent // 100))
    return rows.withColumn(
        "split", when(order.among_first(quotas), "test").otherwise("train")
    )


def stratified_sample(
    rows: DataFrame, key: Sequence[str], label: str, sample_percent: int, seed: int
) -> DataFrame:
    """Sample the given percentage of rows, rounded down, preserving the class ratio."""
    order = _RandomOrder(rows, key, label, "sample", seed)
    return rows.filter(
        order.among_first(order.share_out(order.total * sample_percent // 100))
    )


def stratified_folds(
    rows: DataFrame, key: Sequence[str], label: str, num_folds: int, seed: int
) -> DataFrame:
    """Add a zero-based ``fold``. Fold sizes differ by at most one row, per class and in total."""
    order = _RandomOrder(rows, key, label, "folds", seed)

    def fold_offset(count: int, fold: int) -> int:
        """Return how many of ``count`` rows, assigned round-robin, go to folds before ``fold``."""
        return count // num_folds * fold + min(count % num_folds, fold)

    positives = order.sizes[True]
    boundaries = {
        True: [fold_offset(positives, fold) for fold in range(1, num_folds)],
        False: [
            fold_offset(order.total, fold) - fold_offset(positives, fold)
            for fold in range(1, num_folds)
        ],
    }
    return rows.withColumn("fold", order.starts_reached(boundaries))


def downsample(
    rows: DataFrame,
    key: Sequence[str],
    label: str,
    ratio: int,
    seed: int,
    strict: bool = True,
) -> DataFrame:
    """Keep all positive rows and sample ``ratio`` times as many negative rows.

    If there are too few negatives, raise ``TooFewRowsError`` when ``strict``; otherwise keep all.
    """
    order = _RandomOrder(rows, key, label, "downsample", seed)
    positives = order.sizes[True]
    negatives = order.sizes[False]
    if strict and negatives < ratio * positives:
        raise TooFewRowsError(
            f"{positives} rows with {label} call for {ratio * positives} rows without, "
            f"but there are only {negatives}"
        )
    return rows.filter(order.among_first({True: positives, False: ratio * positives}))


def with_random_order(
    rows: DataFrame, key: Sequence[str], seed: int, output_col: str
) -> DataFrame:
    """Number all rows from 1 in a random order."""
    return with_row_number(
        rows, [], [random_hash_sql(key, "shuffle", seed), *map(quoted, key)], output_col
    )


def random_hash_sql(key: Sequence[str], salt: str, seed: int) -> str:
    """Build SQL for a uniform bigint hash of the key, independent across salts and seeds."""
    return f"xxhash64({text(salt)}, {seed}L, {listed(key)})"


class _RandomOrder:
    """A deterministic ordering of the rows within each class by seeded hash."""

    def __init__(
        self, rows: DataFrame, key: Sequence[str], label: str, salt: str, seed: int
    ):
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        bits = min(
            max(num_partitions.bit_length() + 1, MIN_BUCKET_BITS), MAX_BUCKET_BITS
        )
        self._key = key
        self._label = quoted(label)
        self._draw = random_hash_sql(key, salt, seed)
        self._draws = rows.selectExpr(
            f"{self._label} AS label",
            f"{self._draw} AS draw",
            f"shiftright({self._draw}, {64 - bits}) AS bucket",
        )
        counts = self._draws.groupBy("label", "bucket").count().collect()
        if any(row.label is None for row in counts):
            raise ValueError(f"{label} must not be null")
        self._buckets, self._starts = {}, {}
        for value in (False, True):
            bucket_counts = sorted(
                (row.bucket, row["count"]) for row in counts if row.label == value
            )
            self._buckets[value] = [bucket for bucket, _ in bucket_counts]
            self._starts[value] = [
                0,
                *itertools.accumulate(count for _, count in bucket_counts),
            ]
        self.sizes = {value: offsets[-1] for value, offsets in self._starts.items()}
        self.total = sum(self.sizes.values())

    def share_out(self, sample_size: int) -> dict[bool, int]:
        """Allocate a sample size proportionally by class, rounding the positive quota half up."""
        positives = (2 * sample_size * self.sizes[True] + self.total) // max(
            2 * self.total, 1
        )
        return {True: positives, False: sample_size - positives}

    def among_first(self, quotas: Mapping[bool, int]) -> Column:
        """Return a predicate that is true for rows ranked within their class quota."""
        return (
            self.starts_reached({value: [quota] for value, quota in quotas.items()})
            == 0
        )

    def starts_reached(self, boundaries: Mapping[bool, Sequence[int]]) -> Column:
        """Count the boundaries at or below each row's zero-based rank within its class."""
        class_ranks = [
            (value, rank)
            for value in boundaries
            for rank in boundaries[value]
            if rank < self.sizes[value]
        ]
        indicators = (
            f"CAST({self._label} = {value} AND {self._draw} >= {cutoff}L AS INT)"
            for (value, _), cutoff in zip(class_ranks, self._draws_at(class_ranks))
        )
        return expr(" + ".join(indicators) or "0")

    def _draws_at(self, class_ranks: Sequence[tuple[bool, int]]) -> list[int]:
        """Return the hash at each ``(label, rank)``, sorting only the buckets that contain one."""
        if not class_ranks:
            return []
        lookup_keys = []
        for value, rank in class_ranks:
            index = bisect.bisect_right(self._starts[value], rank) - 1
            lookup_keys.append(
                (value, self._buckets[value][index], rank - self._starts[value][index])
            )
        predicates = (
            "label = {} AND bucket = {} AND place = {}".format(*lookup_key)
            for lookup_key in lookup_keys
        )
        matches = (
            self._draws.filter(
                f"bucket IN ({', '.join(str(bucket) for _, bucket, _ in lookup_keys)})"
            )
            .selectExpr(
                "*",
                "rank() OVER (PARTITION BY label, bucket ORDER BY draw) - 1 AS place",
            )
            .filter(" OR ".join(predicates))
            .distinct()
            .collect()
        )
        hashes = {(row.label, row.bucket, row.place): row.draw for row in matches}
        if not hashes.keys() >= set(lookup_keys):
            raise ValueError(
                f"a quota ends among rows with the same {', '.join(self._key)}"
            )
        return [hashes[lookup_key] for lookup_key in lookup_keys]
