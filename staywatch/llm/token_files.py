"""Read and write compressed token id files, ordered by document id.

A file is a sequence of blocks. Each holds whole documents and can be verified and decoded
independently:

====================  =========================================================================
header                ``TOK1``, vocabulary size, document count, token count, body size in
                      bytes, and the CRC-32 of the token ids as 32-bit integers
body                  each document's id, id validity flag and token count; then the token
                      ids, encoded by ``range_coder``
checksum              the CRC-32 of header and body
====================  =========================================================================

All numbers are little-endian. The directory's manifest has one row per block, with the block's
global token offset as ``start``.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, xxhash64

from staywatch.llm import range_coder
from staywatch.llm.file_sets import FileSet, manifest_path, read_manifest_splits
from staywatch.llm.ragged import (
    to_list_array,
    lengths_to_bounds,
    split_batches_by_size,
    pack,
)
from staywatch.llm.tokenization import BatchTokenizer, acquire_tokenizer
from staywatch.operators.running import running
from staywatch.sources.workspace import staged, staged_and_freed

BLOCK_IDS = 2**22
# Bytes of text per tokenization batch.
TEXT_BYTES = 4 * 2**20

_MAGIC = b"TOK1"
_HEADER = struct.Struct("<4sIIQQI")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    end_id: int = 0,
    block_ids: int = BLOCK_IDS,
) -> DataFrame:
    """Write each text's token ids, then ``end_id``, to a new directory and return its manifest.

    ``tokenizer_file`` is a ``tokenizers`` JSON file, needed only on the driver. A block holds about
    ``block_ids`` tokens; a longer text is never split and extends its block.

    Null text is treated as empty and yields only ``end_id``. Invalid UTF-8 is replaced with U+FFFD.
    Rows are sorted by ascending ``doc_id`` with nulls last and ties broken by text hash. Duplicate
    rows are preserved. Other columns are ignored, and empty input gives an empty manifest.
    """
    spark = docs.sparkSession
    files = FileSet.new(spark, output_dir)
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        name, file = files.create(0, ".tokens")
        manifest_rows = []
        with file, acquire_tokenizer(tokenizer_json.value) as tokenizer:
            vocab_size = max(tokenizer.vocabulary, end_id + 1)
            tokenized = _tokenize_batches(
                chain([first_batch], batches), tokenizer, end_id
            )
            for documents, ids in _group_into_blocks(tokenized, block_ids):
                block = encode_block(documents, ids, vocab_size)
                location = {"file": name, "offset": file.tell(), "length": len(block)}
                manifest_rows.append(
                    {**location, "n_documents": len(documents), "n_tokens": len(ids)}
                )
                file.write(block)
        yield pa.RecordBatch.from_pylist(manifest_rows)

    texts = docs.selectExpr("BIGINT(doc_id) AS doc_id", "STRING(text) AS text")
    sort_keys = col("doc_id").asc_nulls_last(), xxhash64("text")
    blocks = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            write_partition,
            "file string, offset long, length long, n_documents long, n_tokens long",
        )
    )
    running_totals = running(
        staged_and_freed(blocks), [], ["file", "offset"], {"start": "n_tokens"}
    )
    return staged(
        running_totals.withColumn("start", expr("start - n_tokens")),
        manifest_path(output_dir),
    )


def read_token_files(
    spark: SparkSession, input_dir: str, as_bytes: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    Token ids are returned as an array or, with ``as_bytes``, as packed little-endian unsigned
    32-bit integers. A corrupt block fails the read.
    """
    files = FileSet.at(spark, input_dir)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in chain.from_iterable(batch.to_pylist() for batch in batches):
            content = files.read(block["file"], block["offset"], block["length"])
            documents, ids = decode_block(content)
            bounds = lengths_to_bounds(documents["n_tokens"].astype(np.int64))
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        documents["doc_id"].copy(), mask=~documents["has_id"]
                    ),
                    "start": block["start"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": (
                        pack(_as_u32(ids), bounds)
                        if as_bytes
                        else to_list_array(ids, bounds)
                    ),
                }
            )

    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<int>'}"
    return read_manifest_splits(spark, input_dir).mapInArrow(read_partition, schema)


def encode_block(documents: np.ndarray, ids: np.ndarray, vocab_size: int) -> bytes:
    """Serialize document metadata and token ids into a checksummed block."""
    body = documents.tobytes() + range_coder.encode(ids, vocab_size)
    checksum = zlib.crc32(_as_u32(ids))
    block = (
        _HEADER.pack(_MAGIC, vocab_size, len(documents), len(ids), len(body), checksum)
        + body
    )
    return block + zlib.crc32(block).to_bytes(4, "little")


def decode_block(block: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Verify a block's checksums and return its document metadata and token ids."""
    content = memoryview(block)[:-4]
    if content[:4] != _MAGIC or zlib.crc32(content) != int.from_bytes(
        block[-4:], "little"
    ):
        raise ValueError("a block of token ids is damaged: its checksum does not fit")
    _, vocab_size, n_documents, n_tokens, _, checksum = _HEADER.unpack_from(content)
    documents = np.frombuffer(content, _DOCUMENT_DTYPE, n_documents, _HEADER.size)
    ids = range_coder.decode(
        content[_HEADER.size + documents.nbytes :], n_tokens, vocab_size
    )
    if zlib.crc32(_as_u32(ids)) != checksum:
        raise ValueError("a block decodes to other ids than were written")
    return documents, ids


def _as_u32(ids: np.ndarray) -> np.ndarray:
    return ids.astype("<i4", copy=False).view("<u4")


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], tokenizer: BatchTokenizer, end_id: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in split_batches_by_size(batches, "text", TEXT_BYTES):
        ids, bounds = tokenizer.encode(batch["text"])
        documents = np.empty(len(batch), _DOCUMENT_DTYPE)
        documents["doc_id"] = batch["doc_id"].fill_null(0).to_numpy()
        documents["has_id"] = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
        documents["n_tokens"] = np.diff(bounds) + 1
        yield documents, np.insert(ids, bounds[1:], end_id)


def _group_into_blocks(
    batches: Iterable[tuple[np.ndarray, np.ndarray]], block_ids: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Regroup batches into blocks, each ending with the document that reaches ``block_ids``."""
    documents = np.empty(0, _DOCUMENT_DTYPE)
    ids = np.empty(0, np.int32)
    for batch_documents, batch_ids in batches:
        documents = np.append(documents, batch_documents)
        ids = np.append(ids, batch_ids)
        while len(ids) >= block_ids:
            bounds = lengths_to_bounds(documents["n_tokens"].astype(np.int64))
            count = np.searchsorted(bounds, block_ids)
            yield documents[:count], ids[: bounds[count]]
            documents = documents[count:]
            ids = ids[bounds[count] :]
    if len(documents):
        yield documents, ids
