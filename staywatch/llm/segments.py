"""Corpus-wide lookups for every shingle or phrase, without creating a Spark row for each one.

Documents are packed into segments of a few megabytes. A segment sends each distinct key only
once, so even a hot key that makes up a third of the corpus costs at most one entry per segment.
Keys are shuffled to hash buckets in ``packets`` and responses are returned in request order, so
neither direction needs to include document ids or positions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from staywatch.llm import packets
from staywatch.llm.ragged import (
    lengths_to_bounds,
    split_batches_by_size,
    row_sums,
    run_length_encode,
    unpack_column,
)
from staywatch.llm.tables import shuffle_partitions
from staywatch.operators.joins import disable_broadcast
from staywatch.sources.workspace import StagingFn, distribute_package

SEGMENT_BYTES = 2 * 2**20
# Bytes of text per counting bucket. Counting one bucket's keys takes about 150 MB of memory.
TEXT_PER_COUNT_BUCKET = 12 * 2**20


class Segment(NamedTuple):
    """A batch of documents: their ids, bytes and bounds, and the responses to earlier requests."""

    number: int
    doc_ids: pa.Array
    data: np.ndarray
    bounds: np.ndarray
    answers: list[np.ndarray]


@dataclass(frozen=True)
class Corpus:
    """Segments, materialized so that they are identical across passes and task retries."""

    table: DataFrame
    n_bytes: int
    stage: StagingFn

    @classmethod
    def of(
        cls, docs: DataFrame, stage: StagingFn, segment_bytes: int = SEGMENT_BYTES
    ) -> Corpus:
        """Pack each row's ``doc_id`` and ``text`` into segments. Documents are never split."""

        def pack_segments(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_id = TaskContext.get().partitionId() << 32
            for segment_id, batch in enumerate(
                split_batches_by_size(batches, "text", segment_bytes), first_id
            ):
                data, bounds = unpack_column(batch["text"])
                yield pa.record_batch(
                    {
                        "segment": [segment_id],
                        "n_bytes": [len(data)],
                        "doc_ids": pa.ListArray.from_arrays(
                            [0, len(batch)], batch["doc_id"]
                        ),
                        "lengths": [np.diff(bounds)],
                        "content": [packets.shrunk(data.tobytes())],
                    }
                )

        distribute_package(docs.sparkSession)
        texts = docs.selectExpr(
            "BIGINT(doc_id) AS doc_id", "BINARY(STRING(text)) AS text"
        )
        schema = "segment long, n_bytes long, doc_ids array<long>, lengths array<long>"
        table = stage(texts.mapInArrow(pack_segments, f"{schema}, content binary"))
        return cls(table, table.agg(F.sum("n_bytes")).first()[0] or 0, stage)

    def buckets(self, bytes_per_bucket: int) -> int:
        """Return a bucket count that caps bucket size and is a multiple of the partition count."""
        partitions = shuffle_partitions(self.table.sparkSession)
        return partitions * max(
            1, math.ceil(self.n_bytes / bytes_per_bucket / partitions)
        )

    def map(
        self,
        func: Callable[[Segment], pa.RecordBatch],
        schema: str,
        *responses: DataFrame,
    ) -> DataFrame:
        """Apply ``func`` to each segment, joined with any ``responses`` returned by ``ask``."""
        table = self.table
        response_cols = [f"answers{i}" for i in range(len(responses))]
        for name, response_df in zip(response_cols, responses):
            table = table.join(
                disable_broadcast(response_df.toDF("segment", name)), "segment", "left"
            )

        def map_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_struct_array():
                    yield func(_opened(row, response_cols))

        return table.mapInArrow(map_segments, schema)

    def ask(
        self,
        build_requests: Callable[[Segment], tuple[np.ndarray, np.ndarray]],
        handler: packets.RequestHandler,
        n_buckets: int,
        *prior_responses: DataFrame,
    ) -> DataFrame:
        """Shuffle the segments' requests by bucket and materialize the responses by segment.

        ``build_requests`` returns ascending bucket ids and a fixed-size record for each.
        ``handler`` receives the bytes of a bucket's records and returns a fixed-size value for each.
        """
        buckets_per_packet = packets.buckets_per_packet(n_buckets)

        def build_request_packets(segment: Segment) -> pa.RecordBatch:
            return packets.build_packets(
                segment.number, *build_requests(segment), buckets_per_packet
            )

        requests = self.map(
            build_request_packets, packets.PACKET_SCHEMA, *prior_responses
        )
        return self.stage(
            packets.exchange_packets(requests, handler, buckets_per_packet, self.stage)
            .groupBy("sender")
            .agg(
                expr(
                    "sort_array(collect_list(struct(bucket, content))).content AS answers"
                )
            )
        )

    def frequency_classes(
        self, count_keys: Callable[[Segment], tuple[np.ndarray, np.ndarray]]
    ) -> DataFrame:
        """Use ``ask`` to compute each key's frequency class, ``ceil(log2(count))``, as one byte.

        ``count_keys`` returns a segment's distinct 64-bit hashes, ascending, and their counts.
        Equal keys get the same class in every segment, and class 0 guarantees that a key is unique.
        Higher classes are approximate: keys are truncated and per-segment counts are capped at 255.
        """
        n_buckets = self.buckets(TEXT_PER_COUNT_BUCKET)

        def build_requests(segment: Segment) -> tuple[np.ndarray, np.ndarray]:
            keys, counts = count_keys(segment)
            records = np.empty(len(keys), _COUNTED_KEY)
            records["key"], records["count"] = keys.astype(np.uint32), np.minimum(
                counts, 255
            )
            return hash_to_bucket(keys, n_buckets), records

        return self.ask(build_requests, _frequency_classes, n_buckets)


_COUNTED_KEY = np.dtype([("key", "<u4"), ("count", "u1")])


def hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map each 64-bit hash to a bucket, preserving sort order."""
    return (hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)


def _frequency_classes(content: np.ndarray) -> np.ndarray:
    records = content.view(_COUNTED_KEY)
    # Sorting keys packed with their indices is several times faster than an argsort.
    indexed_keys = records["key"].astype(np.int64) << 31 | np.arange(len(records))
    indexed_keys.sort()
    order = indexed_keys & (2**31 - 1)
    _, bounds = run_length_encode(indexed_keys >> 31)
    totals = row_sums(records["count"][order], bounds)
    classes = np.empty(len(records), np.uint8)
    classes[order] = np.repeat(
        np.frexp(totals - 1)[1].astype(np.uint8), np.diff(bounds)
    )
    return classes


def _opened(row: pa.StructScalar, response_cols: list[str]) -> Segment:
    content = packets.restored(row["content"].as_py(), row["n_bytes"].as_py())
    responses = [
        row[name].values or pa.array([], pa.binary()) for name in response_cols
    ]
    return Segment(
        row["segment"].as_py(),
        row["doc_ids"].values,
        np.frombuffer(content, np.uint8),
        lengths_to_bounds(row["lengths"].values.to_numpy()),
        [unpack_column(parts)[0] for parts in responses],
    )
