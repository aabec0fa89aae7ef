"""Mix sources to target weights with Pfair scheduling, using only built-in Spark functions.

Each source's documents are shuffled, concatenated and split into equal-sized blocks. For a source
with share ``w``, block ``k`` (zero-based) is released at slot ``floor(k / w)`` and must be
scheduled before slot ``ceil((k + 1) / w)``. Each slot goes to the released block with the earliest
deadline. On a single timeline this meets all deadlines (Baruah et al., 1996), so after any number
of slots every source is less than one block away from its share.

When shares are multiples of ``1 / period``, the schedule repeats after ``period`` slots. Only one
period is scheduled iteratively; every document's slot is then computed arithmetically. Any other
weight is rounded to such a share of the slots, and its source's block size is scaled to compensate,
so that the share of characters still matches the exact weight.

The period's slots are allocated to streams. If there are too many sources for one stream each,
``n`` sources of similar weight share a stream round-robin. Block ``k`` of the source at index ``i``
(its ``seat``) is then the stream's block ``k * n + i``, whose window lies within the source's own.
Any number of sources therefore keep their own weights, blocks, release times and deadlines, and
each stays within one block of its share.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr

from staywatch.functions.expressions import text
from staywatch.llm.tables import left_join_null_safe
from staywatch.operators.joins import lookup_join
from staywatch.operators.running import with_row_number, running
from staywatch.sources.workspace import staged

# Caps the size of the broadcast schedule. Shares that need a longer period are rounded to this one.
MAX_PERIOD = 4096
# Sources share a stream only if their weights differ by less than 20%.
STREAMS_PER_DOUBLING = 4
# Enough streams to cover every weight derived from a 64-bit size, for any number of sources.
MAX_STREAMS = 64 * STREAMS_PER_DOUBLING
BLOCK_CHARS = 2048

# Catch-all key for the combined weight of all sources without an explicit weight.
OTHERS = ...

_STREAM_SCHEMA = "stream: int, target_share: double, quota: long, block_chars: long, source_size: long"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    ``weights`` maps sources (``None`` for null, ``OTHERS`` for the rest) to relative shares of the
    characters. If omitted, large sources are damped: a source above the mean size is weighted by
    the geometric mean of its size and the mean, and any other source by its size.

    ``total_chars`` is the length of the mix. With explicit weights, it defaults to the longest mix
    that all sources can fill. Otherwise each source contributes its damped size, so only large ones
    are downsampled. A source is repeated up to ``max_epochs`` times; once it is exhausted, its
    remaining slots stay empty.
    """

    weights: Mapping[object, float] | None = None
    total_chars: int | None = None
    max_epochs: int = 1
    block_chars: int = BLOCK_CHARS
    seed: int = 0


class _SlotAllocation(NamedTuple):
    """Allocation of schedule slots to sources."""

    # Each text with its source's ``_STREAM_SCHEMA`` columns, round-robin index (``seat``) and the
    # number of sources sharing the stream (``seats``).
    texts: DataFrame
    quotas: list[int]
    # SQL predicate that selects blocks when ``total_chars`` is not set.
    selected: str


def schedule_documents(docs: DataFrame, mix: MixConfig = MixConfig()) -> DataFrame:
    """Annotate each row of ``doc_id``, ``source`` and ``text`` with its position in the mix.

    Adds the source's ``target_share`` of the characters, its ``slot_share`` and its
    ``block_chars``; the ``epoch``, the ``block`` in which the text starts and its ``block_offset``;
    the block's ``release``, ``deadline`` and ``slot``; and whether it is part of the mix
    (``selected``). Every row appears for epoch 0, and again for each later epoch in which it is
    selected. A source with no weight has no position and is not selected.

    A null source is treated as a separate source, and a null or empty text counts as one character.
    A long text spans its source's subsequent blocks. Ties in the shuffle order are broken by id and
    text; null ids are scheduled like any other, and duplicate rows each take up space but share one
    position. Empty input gives empty output. Other columns pass through unless their names collide
    with an output column.
    """
    scheduled = left_join_null_safe(
        docs, _compute_positions(docs, mix), _key("doc_id", "source", "text")
    )
    return scheduled.withColumns(
        {
            "epoch": expr("coalesce(epoch, 0)"),
            "selected": expr("coalesce(selected, false)"),
        }
    )


def mix_documents(docs: DataFrame, mix: MixConfig = MixConfig()) -> DataFrame:
    """Return the rows that ``schedule_documents`` selects, unchanged and in schedule order."""
    join_keys = _key("doc.doc_id", "doc.source", "doc.text")
    positions = (
        _compute_positions(docs, mix)
        .filter("selected")
        .select(*join_keys, "slot", "block_offset")
    )
    scheduled = left_join_null_safe(
        docs.selectExpr("struct(*) AS doc"), positions, join_keys
    ).filter("slot IS NOT NULL")
    return scheduled.orderBy("slot", "block_offset").select("doc.*")


def build_period_schedule(spark: SparkSession, quotas: list[int]) -> DataFrame:
    """Assign a slot in the period (``phase``) to each ``stream`` and each ``turn`` of its quota.

    The period is the sum of the quotas. Deadline ties go to the lowest stream index.
    """
    period = sum(quotas)
    quota = f"array({', '.join(map(str, quotas))})[stream]"
    candidate = f"struct({_deadline_slot_expr('done', quota, period)} AS deadline, stream, done AS turn)"
    is_released = (
        f"{quota} > 0 AND {_release_slot_expr('done', quota, period)} <= phase"
    )
    earliest = f"array_min(transform(state.done, (done, stream) -> IF({is_released}, {candidate}, NULL)))"
    initial_state = f"""struct(array_repeat(0L, {len(quotas)}) AS done,
        CAST(array() AS array<struct<deadline: long, stream: int, turn: long>>) AS picks)"""
    next_state = f"""transform(array({earliest}), pick -> struct(
        transform(state.done, (done, stream) -> done + INT(stream = pick.stream)) AS done,
        state.picks || array(pick) AS picks))[0]"""
    schedule_expr = f"aggregate(sequence(0, {period - 1}), {initial_state}, (state, phase) -> {next_state}).picks"
    one_row = spark.range(1, numPartitions=1)
    phases = one_row.selectExpr(f"posexplode({schedule_expr}) AS (phase, pick)")
    return phases.select("pick.stream", "pick.turn", "phase")


def to_integer_quotas(weights: list[float]) -> list[int]:
    """Convert weights to proportional integer quotas, at least 1 for any positive weight."""
    shares = _normalize_weights(weights)
    period = min(math.lcm(*(share.denominator for share in shares)), MAX_PERIOD)
    return [max(round(share * period), 1) if share else 0 for share in shares]


def _normalize_weights(weights: list[float]) -> list[Fraction]:
    if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )
    exact_weights = [Fraction(str(weight)) for weight in weights]
    total = sum(exact_weights)
    return [weight / total for weight in exact_weights]


def _release_slot_expr(block: str, quota: str, period: int | str) -> str:
    return f"({block} * {period} DIV {quota})"


def _deadline_slot_expr(block: str, quota: str, period: int | str) -> str:
    return f"((({block} + 1) * {period} + {quota} - 1) DIV {quota})"


def _key(id_col: str, source_col: str, text_col: str) -> dict[str, str]:
    return {
        "id_key": id_col,
        "source_key": f"STRING({source_col})",
        "text_key": f"xxhash64({text_col})",
    }


def _literal_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Build a small broadcast table from a SQL literal, so that no Python worker is needed."""
    rows_expr = f"from_json({text(json.dumps(rows))}, 'array<struct<{schema}>>')"
    return broadcast(spark.range(1, numPartitions=1).selectExpr(f"inline({rows_expr})"))


def _compute_damped_weights(texts: DataFrame) -> DataFrame:
    """Return each source with its ``source_size``, damped ``weight``, ``stream`` and ``seat``."""
    sizes = texts.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    n_sources, total_size = sizes.selectExpr(
        "count(*)", "coalesce(sum(source_size), 0)"
    ).first()
    weight_expr = (
        f"least(source_size, sqrt(source_size * {total_size / max(n_sources, 1)}D))"
    )
    sources = sizes.withColumn("weight", expr(weight_expr))
    order_by = ["-source_size", "source_key"]
    if n_sources <= MAX_STREAMS:
        return with_row_number(sources, [], order_by, "stream", start=0).selectExpr(
            "*", "0L AS seat"
        )
    stream = expr(f"floor({STREAMS_PER_DOUBLING} * log2({total_size} / weight))")
    return with_row_number(
        sources.withColumn("stream", stream), ["stream"], order_by, "seat", start=0
    )


def _allocate_by_damped_size(texts: DataFrame, mix: MixConfig) -> _SlotAllocation:
    """Allocate slots by damped source size, collecting only one row per stream to the driver."""
    sources = staged(_compute_damped_weights(texts))
    # Sum as decimals so that the result does not depend on row order.
    weight_sum = F.sum(col("weight").cast("decimal(38, 18)")).alias("weight")
    stream_stats = (
        sources.groupBy("stream").agg(weight_sum, count("*").alias("seats")).collect()
    )
    weight_by_stream = {row.stream: row.weight for row in stream_stats} or {0: 1}
    stream_weights = [
        weight_by_stream.get(stream, 0) for stream in range(max(weight_by_stream) + 1)
    ]
    quotas = to_integer_quotas(stream_weights)
    total_weight = float(sum(stream_weights))

    streams = [
        {"stream": stream, "quota": quotas[stream], "seats": n_sources}
        for stream, _, n_sources in stream_stats
    ]
    streams = _literal_table(
        texts.sparkSession, streams, "stream: long, quota: long, seats: long"
    )
    block_chars = f"ceil(weight * {mix.block_chars * sum(quotas)} * seats / (quota * {total_weight}D))"
    allocated = (
        lookup_join(texts, sources, ["source_key"], nulls_match=True)
        .join(streams, "stream")
        .selectExpr(
            "*",
            f"weight / {total_weight}D AS target_share",
            f"{block_chars} AS block_chars",
        )
    )
    # Filter on release: a small source's last block is released in time, but its deadline may be
    # much later than the others.
    return _SlotAllocation(
        allocated, quotas, f"release < {math.ceil(total_weight / mix.block_chars)}"
    )


def _allocate_by_weights(texts: DataFrame, mix: MixConfig) -> _SlotAllocation:
    """Allocate one stream per weight, treating the sources under ``OTHERS`` as a single source."""
    spark = texts.sparkSession
    weights = dict(mix.weights)
    other_weight = weights.pop(OTHERS, 0)
    stream_weights = [*weights.values(), other_weight]
    shares = _normalize_weights(stream_weights)
    quotas = to_integer_quotas(stream_weights)
    period = sum(quotas)

    stream_lookup = [
        {"name": source, "stream": stream} for stream, source in enumerate(weights)
    ]
    stream_lookup = _literal_table(spark, stream_lookup, "name: string, stream: int")
    with_streams = texts.join(
        stream_lookup, expr("source_key <=> name"), "left"
    ).selectExpr(
        *texts.columns,
        f"coalesce(stream, {len(weights)}) AS stream",
        "0L AS seat",
        "1L AS seats",
    )
    sizes = dict(with_streams.groupBy("stream").agg(F.sum("size")).collect())
    active_streams = [
        {
            "stream": stream,
            "target_share": float(shares[stream]),
            "quota": quotas[stream],
            "block_chars": math.ceil(
                mix.block_chars * shares[stream] * period / quotas[stream]
            ),
            "source_size": size,
        }
        for stream, size in sizes.items()
        if quotas[stream]
    ]
    allocated = with_streams.join(
        _literal_table(spark, active_streams, _STREAM_SCHEMA), "stream"
    )
    n_slots = _slots_until_exhaustion(active_streams, period, mix.max_epochs)
    return _SlotAllocation(allocated, quotas, f"slot < {n_slots}")


def _compute_positions(docs: DataFrame, mix: MixConfig) -> DataFrame:
    """Compute the position of each distinct document key. Only keys and numbers are shuffled."""
    spark = docs.sparkSession
    key_exprs = _key("doc_id", "source", "text")
    texts = staged(
        docs.groupBy(
            *(expr(f"{sql} AS {name}") for name, sql in key_exprs.items())
        ).agg(expr("sum(greatest(char_length(text), 1)) AS size"))
    )
    allocate = _allocate_by_damped_size if mix.weights is None else _allocate_by_weights
    allocated, quotas, selected_expr = allocate(texts, mix)
    period = sum(quotas)
    if mix.total_chars is not None:
        selected_expr = f"slot < {math.ceil(mix.total_chars / mix.block_chars)}"

    shuffle_order = [
        f"xxhash64({mix.seed}, id_key, text_key)",
        "id_key",
        "text_key",
        "source_key",
    ]
    start_offset = "epoch * source_size + reached - size"
    stream_block = "(block * seats + seat)"
    source_period = f"({period} * seats)"
    blocks = (
        running(allocated, ["stream", "seat"], shuffle_order, {"reached": "size"})
        .selectExpr("*", f"explode(sequence(0, {mix.max_epochs - 1})) AS epoch")
        .selectExpr("*", f"({start_offset}) DIV block_chars AS block")
        .selectExpr(
            "*",
            f"({start_offset}) % block_chars AS block_offset",
            f"{stream_block} % quota AS turn",
        )
    )
    scheduled = blocks.join(
        broadcast(build_period_schedule(spark, quotas)), ["stream", "turn"]
    )
    positions = scheduled.selectExpr(
        *key_exprs,
        "target_share",
        f"quota / {source_period} AS slot_share",
        *("block_chars", "epoch", "block", "block_offset"),
        f"{_release_slot_expr('block', 'quota', source_period)} AS release",
        f"{_deadline_slot_expr('block', 'quota', source_period)} AS deadline",
        f"{stream_block} DIV quota * {period} + phase AS slot",
    )
    return positions.withColumn("selected", expr(selected_expr)).filter(
        "epoch = 0 OR selected"
    )


def _slots_until_exhaustion(streams: list[dict], period: int, epochs: int) -> int:
    """Return the number of slots until the earliest deadline of a block that its stream lacks."""
    first_missing = (
        (
            math.ceil(stream["source_size"] * epochs / stream["block_chars"]),
            stream["quota"],
        )
        for stream in streams
    )
    return min(
        (-(-block * period // quota) for block, quota in first_missing), default=0
    )
