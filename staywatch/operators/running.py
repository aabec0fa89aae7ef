"""Running totals and row numbers over groups of any size, up to a whole table.

A plain window sorts each group in a single task. This module samples the input to detect oversized
groups and range-partitions them into slices. Each slice gets an offset row with the total of the
preceding slices, so slices can be aggregated independently. Sampling affects only the partitioning,
never the result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from staywatch.functions.expressions import listed, quoted, text
from staywatch.sources.workspace import staged

MIN_SLICE_ROWS = 5_000
MAX_SLICES = 8_000
SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 16

_JSON_OPTIONS = "map('timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"


def running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, str],
    aggregate: str = "sum",
    subgroups: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Add an inclusive running total for each column name and SQL expression in ``totals``.

    Rows are grouped by ``keys`` with null-safe equality; with no keys, the table is one group.
    ``subgroups`` maps a total to additional grouping keys, which require no extra shuffle.
    ``order`` contains SQL expressions, sorted ascending with nulls first. Tie order is unspecified.
    ``aggregate`` is sum, min or max. The input is materialized once, eagerly.
    """
    if aggregate not in ("sum", "min", "max"):
        raise ValueError(f"{aggregate} cannot be carried from one slice to the next")
    # A materialized row ID breaks ties, so even identical rows can be split across slices.
    group_hash = f"hash({listed(keys)})" if keys else "0"
    indexed_df = rows.selectExpr(
        "*", f"{group_hash} AS _group", "monotonically_increasing_id() AS _row"
    )
    order = [*order, "_row"]
    sliced_df, split_predicate = _with_slices(staged(indexed_df), order)
    term_cols = {name: f"_term{i}" for i, name in enumerate(totals)}
    term_exprs = (f"{totals[name]} AS {term}" for name, term in term_cols.items())
    sliced_df = sliced_df.selectExpr("*", "true AS _real", *term_exprs)

    terms_by_grouping: dict[tuple[str, ...], dict[str, str]] = {}
    for name, term in term_cols.items():
        grouping = tuple(dict.fromkeys([*keys, *(subgroups or {}).get(name, ())]))
        terms_by_grouping.setdefault(grouping, {})[name] = term
    combined_df, window_exprs = sliced_df, []
    # Apply the coarsest window first so that finer windows can reuse its shuffle.
    for grouping in sorted(terms_by_grouping, key=len):
        terms = terms_by_grouping[grouping]
        if split_predicate:
            offsets_df = _compute_slice_offsets(
                sliced_df.filter(split_predicate), grouping, terms.values(), aggregate
            )
            combined_df = combined_df.unionByName(offsets_df, allowMissingColumns=True)
        window = (
            f"PARTITION BY {listed(['_slice', *grouping])} ORDER BY _real, {', '.join(order)} "
            "ROWS UNBOUNDED PRECEDING"
        )
        window_exprs += [
            f"{aggregate}({terms[name]}) OVER ({window}) AS {quoted(name)}"
            for name in terms
        ]
    result_df = combined_df.selectExpr("*", *window_exprs).filter("_real")
    return result_df.selectExpr(*map(quoted, [*rows.columns, *totals]))


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    start: int = 1,
) -> DataFrame:
    """Add consecutive bigint row numbers within each group. See ``running`` for the arguments."""
    numbered_df = running(rows, keys, order, {name: "1L"})
    return numbered_df.withColumn(name, expr(f"{quoted(name)} + {start - 1}"))


def _with_slices(rows: DataFrame, order: Sequence[str]) -> tuple[DataFrame, str | None]:
    """Return the rows with ``_slice`` added, and a SQL predicate for the split groups, if any.

    Unsplit groups use their hash as the slice ID, which makes an efficient leading sort key.
    """
    fields = ", ".join(
        f"{expression} AS _{i}" for i, expression in enumerate(["_group", *order])
    )
    rows = rows.selectExpr("*", f"struct({fields}) AS _position")
    boundaries = _compute_slice_boundaries(rows.select("_position"))
    # A group with fewer than two boundaries is smaller than two slices and is not split.
    large_groups = {
        group
        for group, count in Counter(group for group, _ in boundaries).items()
        if count > 1
    }
    if not large_groups:
        return rows.selectExpr("*", "_group AS _slice"), None

    split_points = [boundary for group, boundary in boundaries if group in large_groups]
    json_literal = text(f"[{','.join(split_points)}]")
    schema = text(f"array<{dict(rows.dtypes)['_position']}>")
    split_predicate = f"_group IN ({', '.join(map(str, sorted(large_groups)))})"
    rows = rows.selectExpr(
        "*",
        f"sort_array(from_json({json_literal}, {schema}, {_JSON_OPTIONS})) AS _cuts",
        f"IF({split_predicate}, 0, NULL) AS _slice",
    )
    # Binary search for the number of split points at or before the row, unrolled to allow codegen.
    for bit in reversed(range(len(split_points).bit_length())):
        candidate = f"_slice + {2**bit}"
        step = (
            f"IF(try_element_at(_cuts, {candidate}) <= _position, {candidate}, _slice)"
        )
        rows = rows.withColumn("_slice", expr(step))
    return rows.withColumn("_slice", expr("coalesce(_slice, _group)")), split_predicate


def _compute_slice_boundaries(positions_df: DataFrame) -> list[tuple[int, str]]:
    """Return the group hash and JSON-encoded start position of each roughly equal-sized slice.

    Collects at most ``2 * MAX_SLICES * SAMPLES_PER_SLICE`` positions, regardless of table size.
    """
    row_count = positions_df.count()
    num_partitions = int(
        positions_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_slices = min(
        num_partitions * SLICES_PER_PARTITION, row_count // MIN_SLICE_ROWS, MAX_SLICES
    )
    if num_slices < 2:
        return []
    sample_size = min(num_slices * SAMPLES_PER_SLICE, row_count)
    sample_df = (
        positions_df.sample(sample_size / row_count, seed=0)
        .orderBy("_position")
        .limit(2 * sample_size)
    )
    samples = sample_df.selectExpr(
        "_position._0", f"to_json(_position, {_JSON_OPTIONS})"
    ).collect()
    return samples[:: sample_size // num_slices]


def _compute_slice_offsets(
    sliced_df: DataFrame,
    keys: Sequence[str],
    term_cols: Collection[str],
    aggregate: str,
) -> DataFrame:
    """Return one offset row per group and slice, with the totals of the group's preceding slices.

    The window runs over per-slice aggregates, so its size is bounded by ``MAX_SLICES``.
    """
    group_cols = list(map(quoted, ["_group", *keys]))
    slice_totals_df = sliced_df.groupBy(*group_cols, "_slice").agg(
        *(expr(f"{aggregate}({term}) AS {term}") for term in term_cols)
    )
    window = (
        f"PARTITION BY {', '.join(group_cols)} ORDER BY _slice "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    offset_exprs = (
        f"{aggregate}({term}) OVER ({window}) AS {term}" for term in term_cols
    )
    return slice_totals_df.selectExpr(
        *group_cols, "_slice", *offset_exprs, "false AS _real"
    )
