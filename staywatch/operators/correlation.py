"""Pairwise correlation and association measures.

Each pair is computed over the rows where both values are non-null. All pairs share the same table
scans, and an undefined measure is null, never NaN or an error.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywatch.functions.expressions import finite_or_null, quoted, text
from staywatch.operators.joins import lookup_join
from staywatch.operators.running import running
from staywatch.sources.workspace import staged

PAIR_COLUMNS = ["column_a", "column_b"]

Pair = tuple[str, str]


def pearson(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson ``correlation`` for every ordered column pair, including self-pairs.

    A first pass finds each column's mean and whether it has nulls. A single aggregation then
    computes all correlations.
    """
    finite_df = rows.selectExpr(
        *(f"{finite_or_null(name)} AS {quoted(name)}" for name in columns)
    )
    quoted_cols = list(map(quoted, columns))
    stat_exprs = (
        f"struct(coalesce(avg({name}), 0D), any({name} IS NULL))"
        for name in quoted_cols
    )
    means, has_nulls = zip(*finite_df.selectExpr(*stat_exprs).first())
    centred_df = finite_df.selectExpr(
        *(
            f"{name} - DOUBLE('{mean}') AS {name}"
            for name, mean in zip(quoted_cols, means)
        )
    )
    cols_with_nulls = set(itertools.compress(columns, has_nulls))
    pairs = _pairwise_complete_exprs(
        itertools.combinations_with_replacement(columns, 2), cols_with_nulls
    )
    symmetric_pairs = (
        "struct(column_a, column_b), struct(column_b AS column_a, column_a AS column_b)"
    )
    return _correlate(centred_df, pairs).selectExpr(
        f"inline(array_distinct(array({symmetric_pairs})))",
        "IF(column_a = column_b, sign(correlation), correlation) AS correlation",
    )


def spearman(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``spearman``, the correlation of average ranks, for each pair of numeric columns.

    A column is ranked once for all null-free columns it is paired with, and once more for each
    paired column with nulls. All rankings are unpivoted, go through one join and are regrouped by
    row, so the number of shuffles does not depend on the number of columns.
    """
    rows = staged(
        rows.selectExpr(*map(quoted, columns), "monotonically_increasing_id() AS _row")
    )
    num_rows, *has_nulls = rows.selectExpr(
        "count(*)", *(f"any({quoted(name)} IS NULL)" for name in columns)
    ).first()
    cols_with_nulls = set(itertools.compress(columns, has_nulls))
    pairs = _pairwise_complete_exprs(
        itertools.combinations(columns, 2), cols_with_nulls
    )
    exprs = list(dict.fromkeys(itertools.chain(*pairs.values())))
    long_df = rows.selectExpr(
        "_row", f"posexplode(array({', '.join(exprs)})) AS (ranking, value)"
    )
    counts_df = long_df.dropna().groupBy("ranking", "value").count()
    ranks_df = staged(
        running(counts_df, ["ranking"], ["value"], {"last": "count"}).selectExpr(
            "ranking", "value", f"last - (count + {num_rows}) / 2 AS rank"
        )
    )
    ranked_df = (
        lookup_join(long_df.dropna(), ranks_df, ["ranking", "value"])
        .groupBy("_row")
        .agg(
            *(
                F.expr(f"max(IF(ranking = {i}, rank, NULL)) AS r{i}")
                for i in range(len(exprs))
            )
        )
    )
    rank_cols = {
        pair: [f"r{exprs.index(expr)}" for expr in pairs[pair]] for pair in pairs
    }
    return _correlate(ranked_df, rank_cols).withColumnRenamed("correlation", "spearman")


def cramers_v(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the uncorrected Pearson ``chi_square`` and ``cramers_v`` for each column pair."""
    pairs = list(itertools.combinations(columns, 2))
    string_exprs = {
        pair: [f"STRING({quoted(name)})" for name in pair] for pair in pairs
    }
    observed_df = staged(
        pair_counts(rows, string_exprs).withColumnRenamed("row_count", "found")
    )
    contingency_df = observed_df
    for side in ("a", "b"):
        marginals_df = observed_df.groupBy("pair", side).agg(
            F.expr(f"sum(found) AS {side}_total")
        )
        totals_df = marginals_df.groupBy("pair").agg(
            F.expr(f"count(*) AS levels_{side}"),
            F.expr(f"sum({side}_total) AS {side}_rows"),
        )
        contingency_df = lookup_join(
            contingency_df,
            lookup_join(marginals_df, totals_df, ["pair"]),
            ["pair", side],
        )
    # Each unobserved combination contributes its expected count. These sum to the total minus the
    # expected counts of the observed combinations, so the full contingency table is never built.
    expected = "(DOUBLE(a_total) * b_total / a_rows)"
    sums_df = contingency_df.groupBy(
        "pair", F.expr("a_rows AS row_count"), "levels_a", "levels_b"
    ).agg(
        F.expr(f"sum(pow(found - {expected}, 2) / {expected}) AS seen"),
        F.expr("sum(CAST(a_total AS DECIMAL(17, 0)) * b_total) AS covered"),
    )
    unobserved_term = (
        "DOUBLE(CAST(row_count AS DECIMAL(17, 0)) * row_count - covered) / row_count"
    )
    min_dof = "(least(levels_a, levels_b) - 1)"
    max_chi_square = f"DOUBLE(row_count) * {min_dof}"
    return (
        _include_all_pairs(sums_df, pairs)
        .fillna(0, ["row_count", "levels_a", "levels_b"])
        .selectExpr(
            *PAIR_COLUMNS,
            "row_count",
            "levels_a",
            "levels_b",
            f"IF({min_dof} > 0, seen + {unobserved_term}, NULL) AS chi_square",
        )
        .selectExpr("*", f"sqrt(try_divide(chi_square, {max_chi_square})) AS cramers_v")
    )


def null_correlation(rows: DataFrame) -> DataFrame:
    """Compute null counts and nullity correlation for each pair of partially null columns."""
    columns = sorted(rows.columns)
    pairs = list(itertools.combinations(columns, 2))
    null_flags = ", ".join(f"TINYINT({quoted(name)} IS NULL)" for name in columns)
    patterns_df = rows.groupBy(F.expr(f"array({null_flags}) AS nulls")).count()
    flag_exprs = {
        pair: [f"nulls[{columns.index(name)}]" for name in pair] for pair in pairs
    }
    sums_df = (
        pair_values(patterns_df, flag_exprs, keep=["count"])
        .groupBy("pair")
        .agg(
            F.expr("sum(count) AS total"),
            F.expr("sum(a * count) AS missing_a"),
            F.expr("sum(b * count) AS missing_b"),
            F.expr("sum(a * b * count) AS missing_both"),
        )
    )
    variance_term = "DOUBLE(missing_a) * (total - missing_a) * (DOUBLE(missing_b) * (total - missing_b))"
    covariance_term = (
        "CAST(total AS DECIMAL(17, 0)) * missing_both"
        " - CAST(missing_a AS DECIMAL(17, 0)) * missing_b"
    )
    return with_pair_names(sums_df.filter(f"{variance_term} > 0"), pairs).selectExpr(
        *PAIR_COLUMNS,
        "missing_a",
        "missing_b",
        "missing_both",
        f"DOUBLE({covariance_term}) / sqrt({variance_term}) AS correlation",
    )


def pair_values(
    rows: DataFrame, pairs: dict[Pair, Sequence[str]], keep: Sequence[str] = ()
) -> DataFrame:
    """Explode each row into one row per pair, with index ``pair`` and SQL values ``a`` and ``b``.

    Pairs containing a null are dropped. Aggregate the result immediately, before any shuffle.
    """
    exprs = list(dict.fromkeys(itertools.chain(*pairs.values())))
    a_indices, b_indices = (
        f"array({', '.join(str(exprs.index(expr)) for expr in side)})"
        for side in zip(*pairs.values())
    )
    return (
        rows.selectExpr(*keep, f"array({', '.join(exprs)}) AS cells")
        .selectExpr("*", f"posexplode({a_indices}) AS (pair, first)")
        .selectExpr(
            *keep, "pair", "cells[first] AS a", f"cells[{b_indices}[pair]] AS b"
        )
        .filter("a IS NOT NULL AND b IS NOT NULL")
    )


def pair_counts(rows: DataFrame, pairs: dict[Pair, Sequence[str]]) -> DataFrame:
    """Return the ``row_count`` for each ``pair``, ``a`` and ``b`` from ``pair_values``.

    When pairs outnumber distinct expressions, identical rows are pre-aggregated before exploding.
    """
    exprs = dict.fromkeys(itertools.chain(*pairs.values()))
    aliases = {expr: f"value{i}" for i, expr in enumerate(exprs)}
    aliased_df = rows.selectExpr(
        *(f"{expr} AS {alias}" for expr, alias in aliases.items())
    )
    if len(pairs) > len(exprs):
        counts_df = aliased_df.groupBy(*aliased_df.columns).count()
    else:
        counts_df = aliased_df.selectExpr("*", "1L AS count")
    pair_aliases = {pair: [aliases[expr] for expr in pairs[pair]] for pair in pairs}
    paired_df = pair_values(counts_df, pair_aliases, keep=["count"])
    return paired_df.groupBy("pair", "a", "b").agg(
        F.expr("coalesce(sum(count), 0) AS row_count")
    )


def with_pair_names(stats_df: DataFrame, pairs: Iterable[Pair]) -> DataFrame:
    """Replace ``pair``, an index into ``pairs``, with the two column names."""
    name_structs = ", ".join(
        f"struct({text(a)} AS column_a, {text(b)} AS column_b)" for a, b in pairs
    )
    named_df = stats_df.selectExpr(f"array({name_structs})[pair] AS names", "*")
    return named_df.selectExpr("names.*", "* EXCEPT (names, pair)")


def _include_all_pairs(stats_df: DataFrame, pairs: Sequence[Pair]) -> DataFrame:
    indices_df = stats_df.sparkSession.range(len(pairs), numPartitions=1).selectExpr(
        "INT(id) AS pair"
    )
    return with_pair_names(indices_df.join(stats_df, "pair", "left"), pairs)


def _pairwise_complete_exprs(
    pairs: Iterable[Pair], cols_with_nulls: set[str]
) -> dict[Pair, Sequence[str]]:
    """Build two SQL expressions per pair, both null wherever either column is null."""

    def masked_expr(column: str, other: str) -> str:
        if other in cols_with_nulls and other != column:
            return f"IF({quoted(other)} IS NULL, NULL, {quoted(column)})"
        return quoted(column)

    return {(a, b): (masked_expr(a, b), masked_expr(b, a)) for a, b in pairs}


def _correlate(rows: DataFrame, pairs: dict[Pair, Sequence[str]]) -> DataFrame:
    """Compute ``row_count`` and ``correlation`` per pair of SQL expressions from one row of sums.

    Both expressions must be null on the same rows, and centred near 0 for numerical stability.
    """
    exprs = list(dict.fromkeys(itertools.chain(*pairs.values())))
    # Detect constant columns with min and max, as rounding can leave them a tiny nonzero variance.
    moments = (f"""struct(count({x}) AS n, sum({x}) AS total, sum({x} * {x}) AS squares,
            min({x}) < max({x}) AS varies)""" for x in exprs)
    products = (f"sum({a} * {b})" for a, b in pairs.values())
    a_indices, b_indices = (
        f"array({', '.join(str(exprs.index(expr)) for expr in side)})"
        for side in zip(*pairs.values())
    )
    denominator = " * ".join(
        f"sqrt({x}.squares - {x}.total * {x}.total / {x}.n)" for x in "ab"
    )
    corr_expr = (
        f"nanvl(try_divide(product - a.total * b.total / a.n, {denominator}), NULL)"
    )
    sums_df = rows.selectExpr(
        *(f"array({', '.join(terms)})" for terms in (moments, products))
    )
    stats_df = (
        sums_df.toDF("moments", "products")
        .selectExpr("moments", "posexplode(products) AS (pair, product)")
        .selectExpr(
            "*", f"moments[{a_indices}[pair]] AS a", f"moments[{b_indices}[pair]] AS b"
        )
        .selectExpr(
            "pair",
            "a.n AS row_count",
            f"IF(a.varies AND b.varies, {corr_expr}, NULL) AS r",
        )
        .selectExpr("pair", "row_count", "IF(abs(r) > 1, sign(r), r) AS correlation")
    )
    return with_pair_names(stats_df, pairs)
