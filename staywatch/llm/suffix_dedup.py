"""Exact substring deduplication across documents, using a suffix array over the corpus.

The suffix array is built from a prefix-free parse (see ``prefix_free``), so a passage is sorted
once however often it occurs. Identical substrings share the same first trigger, so the array can
be partitioned by trigger hash into shards that tasks build independently:

1. Count the triggers. A phrase whose trigger is unique in the corpus has no duplicate substring.
2. Shuffle each segment's remaining phrases to their shards, deduplicated and with their minimum
   document id. Substrings around a hot trigger are partitioned individually to avoid skew.
3. Each shard sorts its dictionary and its parse, combines the two orders, and flags the substrings
   that have an identical neighbour from an earlier document.
4. Each segment removes those substrings. Hashes only route the work; equality is checked on bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staywatch.llm.prefix_free import NO_DOCUMENT, PrefixFreeParser, Phrases
from staywatch.llm.ragged import (
    to_list_array,
    lengths_to_bounds,
    distinct_rows,
    pack,
    is_run_start,
)
from staywatch.llm.segments import SEGMENT_BYTES, Corpus, Segment, hash_to_bucket
from staywatch.llm.words import fixed_length_fingerprints
from staywatch.sources.workspace import staged_and_freed

# Bytes of text per shard, sized for the worst case in which all of it is duplicated elsewhere.
TEXT_PER_SHARD = 2 * 2**20
# Periodic text has a phrase at every byte, so serialize and deduplicate in batches of this size.
PHRASES_PER_STEP = 2**17

_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 50,
    crowded_above: int = 4096,
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Remove every ``min_bytes``-byte substring that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes`` of its UTF-8 text, the maximal
    ``removed`` byte ranges (``end`` exclusive), and the ``kept`` bytes, which may contain partial
    characters. Substrings are matched against the original input and never span documents.

    Null text is treated as empty, and long texts are never truncated. Duplicates within one id are
    retained, so rows that share an id, including duplicate rows, do not affect each other. Null ids
    sort last. Other columns are ignored, and empty input gives empty output. ``crowded_above``, the
    frequency threshold for hot triggers, and ``segment_bytes`` only affect partitioning.
    """
    parser = PrefixFreeParser(min_bytes)
    corpus = Corpus.of(docs, staged_and_freed, segment_bytes)
    job = _SpanDeduplicator(
        parser, corpus.buckets(TEXT_PER_SHARD), (crowded_above - 1).bit_length()
    )
    frequencies = corpus.frequency_classes(job.counted_triggers)
    duplicate_flags = corpus.ask(
        job.dictionary, job.seen_before, job.shards, frequencies
    )
    return corpus.map(job.cut, _SCHEMA, frequencies, duplicate_flags)


@dataclass(frozen=True)
class _SpanDeduplicator:
    parser: PrefixFreeParser
    shards: int
    highest_plain_class: int

    @property
    def _record(self) -> np.dtype:
        width = self.parser.depth + self.parser.reach + 2
        return np.dtype([("doc_id", "<i8"), ("spelled", "u1", width)])

    def _parsed(self, segment: Segment) -> tuple[Phrases, np.ndarray]:
        phrases = self.parser.parse(segment.data, segment.bounds)
        return phrases, fixed_length_fingerprints(
            segment.data, phrases.trigger, self.parser.window
        )

    def counted_triggers(self, segment: Segment) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(self._parsed(segment)[1], return_counts=True)

    def _shared(self, segment: Segment) -> tuple[Phrases, np.ndarray]:
        """Return the phrases whose trigger occurs more than once, and their shard ids."""
        phrases, keys = self._parsed(segment)
        frequency_classes = segment.answers[0][np.unique(keys, return_inverse=True)[1]]
        is_hot = frequency_classes > self.highest_plain_class
        is_regular = (frequency_classes > 0) & ~is_hot
        substrings = self.parser.single_strings(phrases.take(is_hot))
        starts = substrings.trigger - substrings.before
        substring_keys = fixed_length_fingerprints(
            segment.data, starts, self.parser.depth
        )
        combined = Phrases(
            *map(np.concatenate, zip(phrases.take(is_regular), substrings))
        )
        return combined, hash_to_bucket(
            np.concatenate([keys[is_regular], substring_keys]), self.shards
        )

    def _entries(
        self, segment: Segment
    ) -> tuple[Phrases, np.ndarray, np.ndarray, np.ndarray]:
        """Return shared phrases, their dictionary indices, and each entry's shard id and record."""
        phrases, shard_ids = self._shared(segment)
        shard_prefix = shard_ids.astype(">u4").view(np.uint8).reshape(-1, 4)
        chunks = []
        entry_indices = np.empty(len(shard_ids), np.int64)
        for start in range(0, len(shard_ids) + 1, PHRASES_PER_STEP):
            batch_slice = slice(start, start + PHRASES_PER_STEP)
            serialized = self.parser.spell(segment.data, phrases.take(batch_slice))
            chunk, ranks = distinct_rows(
                np.hstack([shard_prefix[batch_slice], serialized])
            )
            entry_indices[batch_slice] = ranks + sum(map(len, chunks))
            chunks.append(chunk)
        entries, ranks = distinct_rows(np.vstack(chunks))
        entry_indices = ranks[entry_indices]
        min_doc_ids = np.full(len(entries), NO_DOCUMENT)
        np.minimum.at(min_doc_ids, entry_indices, _ids(segment)[phrases.row])
        records = np.empty(len(entries), self._record)
        records["doc_id"], records["spelled"] = min_doc_ids, entries[:, 4:]
        return (
            phrases,
            entry_indices,
            entries[:, :4].copy().view(">u4").ravel(),
            records,
        )

    def dictionary(self, segment: Segment) -> tuple[np.ndarray, np.ndarray]:
        return self._entries(segment)[2:]

    def seen_before(self, shard_data: np.ndarray) -> np.ndarray:
        records = shard_data.view(self._record)
        first_doc_ids = self.parser.first_documents(
            records["spelled"], records["doc_id"]
        )
        return np.packbits(first_doc_ids < records["doc_id"][:, None], axis=1)

    def cut(self, segment: Segment) -> pa.RecordBatch:
        phrases, entry_indices, _, records = self._entries(segment)
        n_positions = self.parser.reach + 1
        bitmaps = segment.answers[1].reshape(len(records), (n_positions + 7) // 8)
        is_duplicate = np.unpackbits(bitmaps, axis=1, count=n_positions).view(bool)[
            entry_indices
        ]
        is_duplicate[_ids(segment)[phrases.row] > records["doc_id"][entry_indices]] = (
            True
        )
        is_duplicate &= self.parser.string_starts(phrases.before, phrases.after)
        phrase_indices, positions = np.nonzero(is_duplicate)
        starts = np.sort(
            phrases.trigger[phrase_indices] - self.parser.reach + positions
        )
        return _remove_spans(segment, starts, self.parser.depth)


def _ids(segment: Segment) -> np.ndarray:
    return segment.doc_ids.fill_null(NO_DOCUMENT).to_numpy()


def _remove_spans(segment: Segment, starts: np.ndarray, length: int) -> pa.RecordBatch:
    """Build a segment's output rows from the sorted start offsets of the substrings to remove."""
    data, bounds = segment.data, segment.bounds
    rows = np.repeat(
        np.arange(len(bounds) - 1), np.diff(np.searchsorted(starts, bounds))
    )
    is_start = is_run_start(rows)
    is_start[1:] |= np.diff(starts) > length
    begin = starts[is_start]
    end = starts[np.roll(is_start, -1)] + length
    rows = rows[is_start]
    span_bounds = np.searchsorted(rows, np.arange(len(bounds)))
    spans = pa.StructArray.from_arrays(
        [begin - bounds[rows], end - bounds[rows]], ["start", "end"]
    )

    run_lengths = np.diff(
        np.column_stack([begin, end]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    return pa.record_batch(
        {
            "doc_id": segment.doc_ids,
            "n_bytes": np.diff(bounds),
            "removed": to_list_array(spans, span_bounds),
            "kept": pack(
                data[keep_mask], bounds - lengths_to_bounds(end - begin)[span_bounds]
            ),
        }
    )
