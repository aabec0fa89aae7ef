"""Build a global index over many archives, sorted by URL and time, with an external merge sort.

1. Each task sorts its captures into runs of bounded length, which are materialized.
2. Range bounds are computed from a sample of the keys and used to partition every run. The sort key
   ends with the record's location, so even the captures of a single URL can span multiple ranges.
3. Each range's slices are merged with a loser tree. Cumulative range sizes convert positions within
   a range to global positions.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode
from pyspark.sql.types import ArrayType, StructType

from staywatch.llm import loser_tree, urls
from staywatch.llm.ragged import to_list_array, expand_indices, run_length_encode
from staywatch.llm.tables import non_conflicting_columns, shuffle_partitions
from staywatch.sources.workspace import distribute_package, staged

RUN_ROWS = 10_000
RANGE_ROWS = 250_000
# These two cap the keys collected to the driver. Beyond 16 billion captures, ranges grow instead.
MAX_RANGES = 2**16
MAX_SAMPLE = 2**20
SAMPLES_PER_RANGE = 64

_OUTPUT_COLUMNS = ("url_key", "position", "capture_number")


def build_capture_index(
    captures: DataFrame, run_rows: int = RUN_ROWS, range_rows: int = RANGE_ROWS
) -> DataFrame:
    """Sort and index captures: rows with ``url``, ``date``, ``page_id``, ``file`` and ``offset``.

    Adds ``url_key`` (see ``urls.sort_key``), the 0-based ``position`` in key and date order, and
    the 1-based ``capture_number`` within each key. To index several sets of archives together,
    pass the union of their captures.

    Ties are broken by page, file and offset, and duplicate rows get consecutive positions. Null
    URLs get the same key as URLs without a host, and other nulls sort first. URLs are never
    truncated, and empty input produces empty output. Other columns pass through unless they clash
    with an output column. ``run_rows`` and ``range_rows`` affect only partitioning, not the result.
    """
    spark = captures.sparkSession
    distribute_package(spark)
    page = _to_sortable_string("row.page_id")
    offset = _to_sortable_string("row.offset")
    sort_fields = "url_key", "STRING(row.date)", page, "row.file", offset
    sort_key = " || char(0) || ".join(f"coalesce({field}, '')" for field in sort_fields)
    keyed = captures.selectExpr(
        f"struct({', '.join(non_conflicting_columns(captures, _OUTPUT_COLUMNS))}) AS row",
        f"replace({urls.sort_key('url')}, char(0), '%00') AS url_key",
    ).selectExpr("*", f"BINARY({sort_key}) AS key")
    slices_schema = StructType().add("entries", ArrayType(keyed.schema.toNullable()))

    def sort_into_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), run_rows):
                run = batch.slice(start, run_rows).sort_by("key").to_struct_array()
                yield pa.record_batch({"entries": to_list_array(run, [0, len(run)])})

    sorted_runs = staged(keyed.mapInArrow(sort_into_runs, slices_schema))
    keys = sorted_runs.select(explode("entries.key").alias("key"))
    range_bounds = spark.sparkContext.broadcast(_compute_range_bounds(keys, range_rows))

    def partition_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _partition_run(run.values, range_bounds.value)
                for run in batch["entries"]
            )

    stats_schema = StructType.fromDDL(
        "range int, n_rows long, last_key binary, n_last long"
    )
    slices = sorted_runs.mapInArrow(
        partition_runs, StructType([*stats_schema, *slices_schema])
    )
    offsets = spark.sparkContext.broadcast(_compute_range_offsets(slices))

    def merge_range(key: tuple[pa.Scalar], slices: pa.Table) -> pa.Table:
        return _merge_slices(
            slices["entries"].combine_chunks(), *offsets.value[key[0].as_py()]
        )

    index_schema = StructType.fromDDL("position long, capture_number long")
    return (
        slices.repartitionById(
            min(len(range_bounds.value) + 1, shuffle_partitions(spark)), "range"
        )
        .groupBy("range")
        .applyInArrow(
            merge_range,
            StructType([*keyed.drop("key").schema.toNullable(), *index_schema]),
        )
        .select("row.*", *_OUTPUT_COLUMNS)
    )


def _to_sortable_string(int_expr: str) -> str:
    """Build SQL that encodes a signed integer as an order-preserving string."""
    return f"lpad(hex(BIGINT({int_expr}) ^ shiftleft(1L, 63)), 16, '0')"


def _compute_range_bounds(keys: DataFrame, range_rows: int) -> list[bytes]:
    """Sample the lower bound of each range after the first, aiming for at least one per core."""
    n_keys = keys.count()
    n_cores = keys.sparkSession.sparkContext.defaultParallelism
    n_ranges = min(max(math.ceil(n_keys / range_rows), n_cores), MAX_RANGES)
    sample_size = min(n_ranges * SAMPLES_PER_RANGE, MAX_SAMPLE)
    sample = keys.sample(min(1.0, sample_size / max(n_keys, 1)), seed=0).toArrow()[
        "key"
    ]
    step = max(1, len(sample) // n_ranges)
    return sorted(sample.to_pylist())[step::step]


def _partition_run(run: pa.StructArray, range_bounds: list[bytes]) -> pa.RecordBatch:
    """Slice a run by range, counting each slice's rows for the URL at the range's upper bound."""
    keys = run.field("key").to_pylist()
    range_ids, offsets = run_length_encode(
        np.array([bisect_right(range_bounds, key) for key in keys], np.int32)
    )
    last_keys = [
        _extract_url_key(range_bounds[i]) if i < len(range_bounds) else None
        for i in range_ids
    ]
    n_last = [
        end - bisect_right(keys, url_key, start, end) if url_key else 0
        for url_key, start, end in zip(last_keys, offsets[:-1], offsets[1:])
    ]
    return pa.record_batch(
        {
            "range": range_ids,
            "n_rows": np.diff(offsets),
            "last_key": pa.array(last_keys, pa.binary()),
            "n_last": pa.array(n_last, pa.int64()),
            "entries": to_list_array(run, offsets),
        }
    )


def _extract_url_key(key: bytes) -> bytes:
    return key.partition(b"\0")[0]


def _compute_range_offsets(
    slices: DataFrame,
) -> dict[int, tuple[int, bytes | None, int]]:
    """Map each range to its row offset, the URL key that may carry over, and its count so far."""
    totals = (
        slices.groupBy("range", "last_key")
        .agg(F.sum("n_rows"), F.sum("n_last"))
        .collect()
    )
    offsets = {}
    position = 0
    carry_key = None
    carry_count = 0
    for range_id, last_key, n_rows, n_last in sorted(totals):
        offsets[range_id] = position, carry_key, carry_count
        position += n_rows
        carry_key, carry_count = last_key, n_last + (
            carry_count if last_key == carry_key else 0
        )
    return offsets


def _merge_slices(
    slices: pa.ListArray, row_offset: int, carry_key: bytes | None, carry_count: int
) -> pa.Table:
    keys = [map(pa.BinaryScalar.as_py, part.values.field("key")) for part in slices]
    run_ids = np.fromiter((run_id for _, run_id in loser_tree.merge(keys)), np.int64)
    # The n-th occurrence of a run id maps to that run's n-th entry; runs are stored contiguously.
    order = np.empty(len(run_ids), np.int64)
    order[np.argsort(run_ids, kind="stable")] = np.arange(len(run_ids))
    entries = pa.Table.from_struct_array(slices.flatten().take(order))

    _, url_offsets = run_length_encode(
        entries["url_key"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    capture_numbers = expand_indices(np.diff(url_offsets))[1] + 1
    if _extract_url_key(entries["key"][0].as_py()) == carry_key:
        capture_numbers[: url_offsets[1]] += carry_count
    indexed = entries.drop_columns("key").append_column(
        "position", [row_offset + np.arange(len(order))]
    )
    return indexed.append_column("capture_number", [capture_numbers])
