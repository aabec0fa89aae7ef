"""Point-in-time joins that count events per key as of each row's timestamp.

Events are converted to increments and decrements on a per-key timeline. Input rows are unioned into
that timeline and take its running sum. Rows are never joined to individual events, so the cost
scales with the combined table size rather than the product of rows and events per key.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from staywatch.functions.expressions import all_present, quoted
from staywatch.operators.running import running

# Tie-break order for equal timestamps: event arrivals, then row lookups, then event expirations.
_ARRIVE, _READ, _EXPIRE = "0Y", "1Y", "2Y"


class TemporalCounter(NamedTuple):
    """A per-key count over time, with delta ``_step``, time ``_at`` and tie-breaker ``_turn``."""

    keys: Sequence[str]
    steps: DataFrame


def trailing_count(
    events_df: DataFrame, keys: Sequence[str], time_col: str, lookback: timedelta
) -> TemporalCounter:
    """Count events per key in the ``lookback`` window, both ends inclusive. Nulls never match."""
    expiry = f"{quoted(time_col)} + INTERVAL '{lookback.total_seconds():f}' SECOND"
    deltas_expr = f"""inline(array(
        struct({quoted(time_col)} AS _at, {_ARRIVE} AS _turn, 1 AS _step),
        struct({expiry} AS _at, {_EXPIRE} AS _turn, -1 AS _step)))"""
    non_null_df = events_df.filter(all_present([*keys, time_col]))
    return TemporalCounter(
        keys, non_null_df.selectExpr(*map(quoted, keys), deltas_expr)
    )


def cumulative_active_days(
    events_df: DataFrame, keys: Sequence[str], time_col: str, nulls_match: bool = False
) -> TemporalCounter:
    """Count cumulative calendar days with an event per key. A day counts as of its first event."""
    first_events_df = (
        events_df.filter(all_present([time_col] if nulls_match else [*keys, time_col]))
        .groupBy(*keys, expr(f"DATE({quoted(time_col)}) AS _day"))
        .agg(expr(f"min({quoted(time_col)}) AS _at"))
    )
    deltas_df = first_events_df.selectExpr(
        *map(quoted, keys), "_at", f"{_ARRIVE} AS _turn", "1 AS _step"
    )
    return TemporalCounter(keys, deltas_df)


def with_counts_as_of(
    rows: DataFrame, time_col: str, **counters: TemporalCounter
) -> DataFrame:
    """Add a column for each counter, with its value for the row's keys as of the row's timestamp.

    Rows with a null timestamp get 0. All counters share a single shuffle on their common keys.
    """
    timeline_df = rows.selectExpr(
        "*", f"{quoted(time_col)} AS _at", f"{_READ} AS _turn"
    )
    for index, counter in enumerate(counters.values()):
        deltas_df = counter.steps.selectExpr("*", f"{index}Y AS _tally")
        timeline_df = timeline_df.unionByName(deltas_df, allowMissingColumns=True)
    first, *others = counters.values()
    common_keys = [
        key for key in first.keys if all(key in other.keys for other in others)
    ]
    counts_df = running(
        timeline_df,
        common_keys,
        ["_at", "_turn"],
        {
            name: f"IF(_tally = {index}, _step, 0)"
            for index, name in enumerate(counters)
        },
        subgroups={name: counter.keys for name, counter in counters.items()},
    )
    return counts_df.filter(f"_turn = {_READ}").drop("_at", "_turn", "_tally", "_step")
