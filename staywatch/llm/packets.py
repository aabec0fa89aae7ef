"""Shuffle small records to hash buckets, batched into Spark rows, and return a response for each.

A packet holds one sender's records for one bucket, and its responses come back in the same order. A
large corpus has more buckets than a sender has records, which would leave one record per packet.
In that case a packet targets a range of buckets and is routed through a relay, which merges packets
from many senders and splits them by bucket. Senders and relays each have a fan-out of the square
root of the bucket count, and a relay holds about as many records as a bucket does.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staywatch.llm.ragged import (
    lengths_to_bounds,
    pack,
    run_length_encode,
    unpack_column,
)
from staywatch.llm.tables import shuffle_partitions
from staywatch.sources.workspace import StagingFn

# Up to this many buckets, small packets are cheaper than an extra shuffle.
MAX_DIRECT_BUCKETS = 8192
MIN_COMPRESSED_BYTES = 512

PACKET_SCHEMA = "sender long, bucket int, n_records long, n_bytes long, content binary, places binary"
_RESPONSE_SCHEMA = "sender long, bucket int, content binary"

RequestHandler = Callable[[np.ndarray], np.ndarray]


def buckets_per_packet(n_buckets: int) -> int:
    """Return the number of buckets that each of a sender's packets covers."""
    return math.isqrt(n_buckets) if n_buckets > MAX_DIRECT_BUCKETS else 1


def build_packets(
    sender: int, buckets: np.ndarray, records: np.ndarray, width: int
) -> pa.RecordBatch:
    """Batch records, sorted by ascending ``buckets``, into one packet per bucket range.

    ``places`` holds each record's bucket offset within the range, or null if ``width`` is 1.
    """
    bucket_ranges, bounds = run_length_encode(buckets // width)
    content = records.tobytes()
    payloads = [
        content[start:end] for start, end in pairwise(bounds * records.itemsize)
    ]
    bucket_offsets = pa.nulls(len(bucket_ranges), pa.binary())
    if width > 1:
        bucket_offsets = pack((buckets % width).astype(np.uint16), bounds)
    return pa.record_batch(
        {
            "sender": np.full(len(bucket_ranges), sender),
            "bucket": bucket_ranges.astype(np.int32),
            "n_records": np.diff(bounds),
            "n_bytes": np.diff(bounds) * records.itemsize,
            "content": pa.array(map(shrunk, payloads), pa.binary()),
            "places": bucket_offsets,
        }
    )


def exchange_packets(
    packets: DataFrame, handler: RequestHandler, width: int, stage: StagingFn
) -> DataFrame:
    """Return each packet's ``sender`` and ``bucket``, with per-record responses as ``content``."""
    if width == 1:
        return _process_buckets(packets, handler)

    def forward_packets(held: pa.Table) -> pa.Table:
        held, bucket_offsets, order = _order_relay_records(held)
        content = _concat_content(held)
        records = content.view(f"V{len(content) // len(bucket_offsets)}")
        buckets = held["bucket"][0].as_py() * width + bucket_offsets.astype(np.int64)
        return pa.table(
            build_packets(held["relay"][0].as_py(), buckets[order], records[order], 1)
        )

    relay_expr = f"INT(bucket * {width} + pmod(xxhash64(sender), {width})) AS relay"
    staged_packets = stage(packets.selectExpr("*", relay_expr))
    n_partitions = shuffle_partitions(packets.sparkSession)
    relays = staged_packets.repartitionById(n_partitions, "relay").groupBy("relay")
    responses = _process_buckets(
        relays.applyInArrow(forward_packets, PACKET_SCHEMA), handler
    )
    routes = staged_packets.selectExpr(
        "BIGINT(relay) AS relay", "sender", "bucket", "n_records", "places"
    )
    cogrouped = routes.groupBy("relay").cogroup(stage(responses).groupBy("sender"))
    return cogrouped.applyInArrow(_route_responses, _RESPONSE_SCHEMA)


def shrunk(content: bytes) -> bytes:
    """Compress with zstd when worthwhile. Spark's own codec is much less effective on text."""
    if len(content) < MIN_COMPRESSED_BYTES:
        return content
    return min(content, pa.compress(content, "zstd", asbytes=True), key=len)


def restored(stored: bytes, size: int) -> bytes:
    """Decompress the output of ``shrunk`` if needed, given its uncompressed size."""
    return (
        stored
        if len(stored) == size
        else pa.decompress(stored, size, "zstd", asbytes=True)
    )


def _process_buckets(packets: DataFrame, handler: RequestHandler) -> DataFrame:
    return (
        packets.drop("places")
        .repartitionById(shuffle_partitions(packets.sparkSession), "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda held: _build_responses(held, handler(_concat_content(held))),
            _RESPONSE_SCHEMA,
        )
    )


def _concat_content(held: pa.Table) -> np.ndarray:
    payloads = map(restored, held["content"].to_pylist(), held["n_bytes"].to_pylist())
    return np.frombuffer(b"".join(payloads), np.uint8)


def _build_responses(held: pa.Table, values: np.ndarray) -> pa.Table:
    content = pack(values, lengths_to_bounds(held["n_records"].to_numpy()))
    return held.select(["sender", "bucket"]).append_column("content", content)


def _order_relay_records(held: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return a relay's packets sorted by sender, their bucket offsets and the forwarding order."""
    held = held.sort_by("sender")
    bucket_offsets = unpack_column(held["places"], np.uint16)[0]
    return held, bucket_offsets, np.argsort(bucket_offsets, kind="stable")


def _route_responses(held: pa.Table, answers: pa.Table) -> pa.Table:
    held, _, order = _order_relay_records(held)
    responses = unpack_column(answers.sort_by("bucket")["content"])[0].reshape(
        len(order), -1
    )
    values = np.empty_like(responses)
    values[order] = responses
    return _build_responses(held, values)
