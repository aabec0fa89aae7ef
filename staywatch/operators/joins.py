"""Joins that keep partitions balanced when the join key is skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from staywatch.functions.expressions import all_present, listed, quoted

# Hot keys are detected from a hash-based sample of one in this many rows.
ROWS_PER_PROBE = 128
ROWS_PER_SALT = 1_000
MAX_SALTS = 10_000
# Caps the broadcast size. Any key beyond this limit has under 0.1% of the rows and joins unsalted.
MAX_SALTED_KEYS = 1_000
# Size of the broadcast bitmap of key hashes, in 64-bit words.
BITMAP_WORDS = 2**18


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``lookup_df`` to ``rows``, whose join key may be heavily skewed.

    Spark broadcasts ``lookup_df`` if its measured size is small enough. Otherwise adaptive query
    execution splits the skewed partitions of ``rows``, but only if both sides come directly from a
    shuffle. A table just grouped by the join columns does not, which is the usual case here.
    Packing the join columns into a struct forces a shuffle on both sides, so the skew join
    optimization still applies.
    """
    join_key = f"struct({listed(on)}) AS _lookup_key"
    if not nulls_match:
        lookup_df = lookup_df.filter(all_present(on))
    value_cols = [quoted(name) for name in lookup_df.columns if name not in on]
    joined_df = rows.selectExpr("*", join_key).join(
        lookup_df.selectExpr(join_key, *value_cols), "_lookup_key", how
    )
    return joined_df.drop("_lookup_key")


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that a side that grows as fast as the other is never broadcast.

    Spark estimates size from compressed files and can mistake millions of keys for a small table.
    """
    return df.hint("merge")


def salted_lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run ``lookup_join`` on distinct rows and a table too large to broadcast, salting hot keys.

    A hot key's rows are salted by row hash, and its lookup rows are replicated for each salt.
    A first pass estimates key frequencies, which only affect partitioning. In a right join, a hot
    key's lookup row may also appear unmatched if one of its salts received no rows.
    """
    row_hash = f"xxhash64({listed(rows.columns)})"
    hot_keys_df = (
        rows.filter(f"{row_hash} >= {2**63 - 2**64 // ROWS_PER_PROBE}L")
        .groupBy(*on)
        .agg(expr(f"count(*) * {ROWS_PER_PROBE} AS _size"))
        .filter(f"_size > {ROWS_PER_SALT}")
        .orderBy(desc("_size"), *on)
        .limit(MAX_SALTED_KEYS)
        .selectExpr(*on, f"least(ceil(_size / {ROWS_PER_SALT}), {MAX_SALTS}) AS _salts")
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = df.join(broadcast(hot_keys_df), list(on), "left")
        return joined_df.selectExpr(*map(quoted, df.columns), f"{salt_expr} AS _salt")

    return lookup_join(
        add_salt(rows, f"pmod({row_hash}, coalesce(_salts, 1))"),
        disable_broadcast(
            add_salt(lookup_df, "explode(sequence(0L, coalesce(_salts, 1) - 1))")
        ),
        [*on, "_salt"],
        how,
    ).drop("_salt")


def with_membership_flag(
    rows: DataFrame, members_df: DataFrame, on: Sequence[str], flag: str
) -> DataFrame:
    """Add a non-null ``flag`` column indicating whether the row's key exists in ``members_df``."""
    keys_df = (
        members_df.selectExpr(*map(quoted, on))
        .distinct()
        .selectExpr("*", "true AS _member")
    )
    flagged_df = lookup_join(rows, keys_df, on).selectExpr(
        "*", f"_member IS NOT NULL AS {quoted(flag)}"
    )
    return flagged_df.drop("_member")


def with_approx_membership_flag(
    rows: DataFrame, members_df: DataFrame, on: Sequence[str], flag: str
) -> DataFrame:
    """Approximate ``with_membership_flag`` without shuffling ``rows``, allowing false positives.

    Keys are looked up in a fixed-size bitmap (a single-hash Bloom filter) and must have the same
    types on both sides. Use this to pre-filter wide rows before an exact join.
    """
    key_hash = f"xxhash64({listed(on)})"
    word_index = f"pmod(shiftright({key_hash}, 6), {BITMAP_WORDS}) AS _word"
    bit_mask = f"shiftleft(1L, INT({key_hash} & 63))"
    bitmap_df = members_df.groupBy(expr(word_index)).agg(
        expr(f"bit_or({bit_mask}) AS _bits")
    )
    joined_df = rows.selectExpr("*", word_index).join(
        broadcast(bitmap_df), "_word", "left"
    )
    is_set = f"(coalesce(_bits, 0L) & {bit_mask}) != 0 AS {quoted(flag)}"
    return joined_df.selectExpr(*map(quoted, rows.columns), is_set)
