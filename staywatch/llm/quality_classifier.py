"""Document quality scoring with k-nearest neighbours in a latent semantic space.

A text's terms are its words, word shapes, and bigram repetition features. They are hashed,
TF-IDF weighted, and projected onto the top singular vectors of the labelled examples.
Every document is then compared with every example in blocks, and the nearest examples
vote, weighted by cosine similarity.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

from staywatch.llm.ragged import (
    split_batches_by_size,
    expand_indices,
    pack,
    is_run_start,
    unpack_column,
)
from staywatch.llm.words import (
    fingerprints,
    lower_ascii,
    split_words,
    window_fingerprints,
)
from staywatch.sources.workspace import distribute_package

MAX_EXAMPLES = 10_000
BATCH_BYTES = 2**20
BATCH_ROWS = 2_048
SIMILARITIES_PER_BLOCK = 2**21

# Byte classes: lowercase, uppercase, digits, sentence terminators, clause separators, exclamation
# marks and symbols. All other bytes, including non-ASCII ones, share one additional class.
_BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".?",
    b",;:",
    b"!",
    b"#*$%&|<>=_~^@/\\{}[]",
)
_BYTE_TO_CLASS = np.array(
    [
        next((i for i, members in enumerate(_BYTE_CLASSES) if byte in members), 7)
        for byte in range(256)
    ]
)
_WORD_TERMS = 512
_SHAPE_TERMS = 64
_REPEAT_TERMS = 3
_NUM_TERMS = _WORD_TERMS + _SHAPE_TERMS + _REPEAT_TERMS


@dataclass(frozen=True)
class NeighbourModel:
    """A k-NN model: the latent space projection, plus the examples' unit vectors and labels."""

    idf: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def embed(self, counts: np.ndarray) -> np.ndarray:
        """Embed ``count_terms`` rows as unit vectors; a text with no words gets a zero vector."""
        return _l2_normalize(_tf_idf(counts, self.idf) @ self.basis)

    def vote(self, vectors: np.ndarray, neighbours: int) -> np.ndarray:
        """Return the similarity-weighted fraction of label 1 among each vector's neighbours."""
        scores = np.zeros(len(vectors))
        if not len(self.labels):
            return scores
        kth = max(len(self.labels) - neighbours, 0)
        block_size = max(1, SIMILARITIES_PER_BLOCK // len(self.labels))
        examples_f32 = np.ascontiguousarray(self.vectors.T, np.float32)
        nonzero_rows = np.flatnonzero(vectors.any(axis=1))
        for start in range(0, len(nonzero_rows), block_size):
            block = nonzero_rows[start : start + block_size]
            # Shortlist candidates in single precision, then recompute their cosines in double
            # precision so that a score does not depend on the row's position within the block.
            cosines = vectors[block].astype(np.float32) @ examples_f32
            threshold = np.partition(cosines, kth, axis=1)[:, kth]
            candidate_masks = cosines >= threshold[:, None] - np.float32(1e-5)
            for row, mask in zip(block, candidate_masks):
                scores[row] = self._share(
                    vectors[row], np.flatnonzero(mask), neighbours
                )
        return scores

    def _share(
        self, vector: np.ndarray, candidates: np.ndarray, neighbours: int
    ) -> float:
        cosines = (self.vectors[candidates] * vector).sum(axis=1).round(9)
        weights = cosines * (cosines >= max(np.sort(cosines)[-neighbours:][0], 0))
        total = weights.sum()
        return (weights * self.labels[candidates]).sum() / total if total else 0.0


def fit_neighbours(
    docs: DataFrame,
    labels: DataFrame,
    dimensions: int = 32,
    max_examples: int = MAX_EXAMPLES,
) -> NeighbourModel:
    """Fit a model on up to ``max_examples`` labelled documents, sampled uniformly by id hash.

    The limit also caps the data collected to the driver and broadcast later. ``labels`` has
    ``doc_id`` and ``quality`` columns. Labels other than 0 and 1, null ids and labels with no
    matching document are ignored. An id with both labels produces two examples, and an id with
    multiple rows uses its lexicographically smallest text.
    """
    texts = docs.selectExpr("BIGINT(doc_id) AS doc_id", "STRING(text) AS text")
    valid_labels = labels.filter("quality IN (0, 1)").selectExpr(
        "BIGINT(doc_id) AS doc_id", "quality"
    )
    sampled = valid_labels.join(texts, "doc_id", "semi").distinct()
    sampled = sampled.orderBy(xxhash64("doc_id"), "doc_id", "quality").limit(
        max_examples
    )
    examples = texts.join(broadcast(sampled), "doc_id").groupBy("doc_id", "quality")
    examples = examples.agg(F.min("text").alias("text"))

    def featurize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            counts = pack(count_terms(batch["text"]), np.arange(len(batch) + 1))
            yield batch.drop_columns("text").append_column("counts", counts)

    distribute_package(docs.sparkSession)
    table = (
        examples.selectExpr("doc_id", "DOUBLE(quality) AS quality", "text")
        .mapInArrow(featurize_batches, "doc_id long, quality double, counts binary")
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("quality", "ascending")])
    )
    counts = unpack_column(table["counts"], np.int32)[0].reshape(-1, _NUM_TERMS)
    idf = 1 + np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0)))
    weighted = _tf_idf(counts, idf)
    basis = np.linalg.eigh(weighted.T @ weighted).eigenvectors[:, -dimensions:].copy()
    return NeighbourModel(
        idf, basis, _l2_normalize(weighted @ basis), table["quality"].to_numpy()
    )


def score_quality(
    docs: DataFrame, model: NeighbourModel, neighbours: int = 25
) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each row, based only on its full text.

    All examples tied with the k-th neighbour vote; examples with negative cosine similarity do not.
    Null texts and texts with no words score 0, as does every text if the model has no examples.
    Null ids and duplicate rows are scored normally, other columns are ignored, and empty input
    produces empty output.
    """
    distribute_package(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            vectors = broadcast_model.value.embed(count_terms(batch["text"]))
            scores = broadcast_model.value.vote(vectors, neighbours)
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    texts = docs.selectExpr("BIGINT(doc_id) AS doc_id", "STRING(text) AS text")
    return texts.mapInArrow(score_batches, "doc_id long, score double")


def count_terms(texts: pa.Array) -> np.ndarray:
    """Build a document-term count matrix with one row per text."""
    data, bounds = unpack_column(texts)
    words = split_words(data, bounds)
    doc_idx, position = expand_indices(np.diff(words.bounds))
    hashes = fingerprints(lower_ascii(data), words.starts, words.lengths)
    shapes = (
        _BYTE_TO_CLASS[data[words.starts]] * 8
        + _BYTE_TO_CLASS[data[words.starts + words.lengths - 1]]
    )

    bigram_ends = np.flatnonzero(position > 0)
    bigrams = (window_fingerprints(hashes, 2)[bigram_ends - 1] >> np.uint64(24)).astype(
        np.int64
    )
    bigrams = np.sort(doc_idx[bigram_ends] << 40 | bigrams)
    adjacent_repeats = bigram_ends[hashes[bigram_ends] == hashes[bigram_ends - 1]]
    repeat_offset = _WORD_TERMS + _SHAPE_TERMS
    flat_indices = [
        doc_idx * _NUM_TERMS + (hashes % np.uint64(_WORD_TERMS)).astype(np.int64),
        doc_idx * _NUM_TERMS + _WORD_TERMS + shapes,
        (bigrams >> 40) * _NUM_TERMS + repeat_offset + is_run_start(bigrams),
        doc_idx[adjacent_repeats] * _NUM_TERMS + repeat_offset + 2,
    ]
    counts = np.bincount(
        np.concatenate(flat_indices), minlength=len(texts) * _NUM_TERMS
    )
    return counts.astype(np.int32).reshape(-1, _NUM_TERMS)


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
        yield from (
            batch.slice(start, BATCH_ROWS) for start in range(0, len(batch), BATCH_ROWS)
        )


def _tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return _l2_normalize(np.sqrt(counts) * idf)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
