import json
import os
import random
import threading
import weakref
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from staywatch.llm import jobs, piece_cache, range_coder, worker_memory
from staywatch.llm.token_files import decode_block, read_token_files, write_token_files
from staywatch.llm.tokenization import BatchTokenizer, acquire_tokenizer
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    generate_prose,
    read_sample_rows,
    to_multiset,
    with_conflicting_columns,
)

FRAGMENTS = [*" \n\t\r.,'!<|1aZs\0\x1c\x85\xa0\u2003\u3000é’語🙂"]
FRAGMENTS += ["  ", "'ll", "the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def vocabulary() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILENAME)


@pytest.fixture(scope="module")
def plain(vocabulary):
    tokenizer = Tokenizer.from_file(str(vocabulary))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def batched(vocabulary):
    return BatchTokenizer(vocabulary.read_text())


def encode_texts(tokenizer, texts):
    ids, bounds = tokenizer.encode(texts)
    return [text_ids.tolist() for text_ids in np.split(ids, bounds[1:-1])]


def round_trip_bits_per_token(ids, vocab_size):
    encoded = range_coder.encode(ids, vocab_size)
    assert np.array_equal(range_coder.decode(encoded, len(ids), vocab_size), ids)
    return 8 * len(encoded) / max(len(ids), 1)


@settings(deadline=None, max_examples=40)
@given(
    st.sampled_from([1, 2, 255, 50_257, 200_000]),
    st.integers(0, 1500),
    st.integers(1, 9),
)
def test_range_coder_round_trips_token_ids(vocab_size, n_tokens, skew):
    rng = np.random.default_rng(n_tokens)
    round_trip_bits_per_token(
        vocab_size - 1 - (rng.random(n_tokens) ** skew * vocab_size).astype(np.int32),
        vocab_size,
    )


def test_each_context_order_compresses_predictable_sequences():
    rng = np.random.default_rng(0)
    assert round_trip_bits_per_token(rng.integers(0, 50_000, 200_000), 50_000) < 19
    assert round_trip_bits_per_token(rng.integers(0, 16, 200_000) * 3000, 50_000) < 4.6
    assert (
        round_trip_bits_per_token(np.resize(rng.permutation(1001), 200_000), 50_000)
        < 0.8
    )
    # Each ID is determined by the previous two, but cannot be predicted from the previous one alone.
    order2_ids = [1, 1]
    while len(order2_ids) < 200_000:
        order2_ids.append((order2_ids[-1] + 3 * order2_ids[-2]) % 31)
    assert round_trip_bits_per_token(np.array(order2_ids), 50_000) < 1


def test_rejects_out_of_vocabulary_ids():
    with pytest.raises(ValueError, match="between 0 and 9"):
        range_coder.encode(np.array([10]), 10)


@pytest.mark.parametrize(
    ("slots", "max_bytes"), [(1, 2**20), (64, 2**20), (2**16, 5000)]
)
def test_cache_collisions_and_overflow_do_not_change_ids(
    monkeypatch, vocabulary, plain, slots, max_bytes
):
    monkeypatch.setattr(piece_cache, "SLOTS", slots)
    monkeypatch.setattr(piece_cache, "MAX_BYTES", max_bytes)
    tokenizer = BatchTokenizer(vocabulary.read_text())
    key = "x" * piece_cache.KEY_BYTES
    similar_texts = [key, key + "y", key, key + "z", key[1:], "\0", "\0\0", ""]
    for text in [
        *similar_texts,
        generate_prose(500, 1),
        generate_prose(500, 2),
        generate_prose(500, 1),
        *similar_texts,
    ]:
        assert encode_texts(tokenizer, pa.array([text])) == [plain(text)]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_piecewise_encoding_matches_full_text_encoding(batched, plain, texts):
    assert encode_texts(batched, pa.array(texts, pa.string())) == list(
        map(plain, texts)
    )


def test_worker_caches_tokenizer_until_idle_timeout(monkeypatch, vocabulary):
    freed = threading.Event()
    monkeypatch.setattr(worker_memory, "IDLE_SECONDS", 60)
    with acquire_tokenizer(vocabulary.read_text()) as first:
        weakref.finalize(first, freed.set)
    monkeypatch.setattr(worker_memory, "IDLE_SECONDS", 0.01)
    with acquire_tokenizer(vocabulary.read_text()) as second:
        assert second is first
        del first, second
    assert freed.wait(30)


def test_only_alphabetic_words_skip_splitting(batched, plain):
    texts = [
        f"the{chr(code)}the in{chr(code)}s {chr(code) * 2}" for code in range(0x530)
    ]
    assert encode_texts(batched, pa.array(texts)) == list(map(plain, texts))


def test_invalid_utf8_is_encoded_as_replacement_characters(batched, plain):
    # Deliberately corrupted text.
    texts = pa.array([b"a \xff b"]).view(pa.string())
    assert encode_texts(batched, texts) == [plain("a \ufffd b")]


def test_tokenizer_fallback_encodes_full_text_without_truncation(vocabulary):
    config = json.loads(vocabulary.read_text()) | {"normalizer": {"type": "Lowercase"}}
    tokenizer = Tokenizer.from_str(json.dumps(config))
    expected = tokenizer.encode("ONE Two three four", add_special_tokens=False).ids
    tokenizer.enable_truncation(2)
    texts = pa.array(["ONE Two three four"])
    assert encode_texts(BatchTokenizer(tokenizer.to_str()), texts) == [expected]


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path, vocabulary, plain):
    rows = [
        (doc_id, generate_prose(doc_id % 90, doc_id))
        for doc_id in random.Random(0).sample(range(-50, 500), 150)
    ]
    rows += edge_case_documents()
    docs = with_conflicting_columns(documents(spark, rows), "start", "ids", "file")
    manifest_df = write_token_files(
        docs, tmp_path, vocabulary, end_id=50_256, block_ids=2000
    )
    stored_rows = read_token_files(spark, tmp_path).orderBy("start").collect()

    expected = Counter((doc_id, (*plain(text), 50_256)) for doc_id, text in rows)
    assert Counter((row.doc_id, tuple(row.ids)) for row in stored_rows) == expected
    non_null_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in stored_rows] == [*non_null_ids, None, None]
    end_offsets = [row.start + row.n_tokens for row in stored_rows]
    assert [row.start for row in stored_rows] == [0, *end_offsets[:-1]]

    blocks = manifest_df.orderBy("file", "offset").collect()
    assert len(blocks) > 5
    decoded_blocks = (
        decode_block((tmp_path / b.file).read_bytes()[b.offset :][: b.length])
        for b in blocks
    )
    assert [n for _, ids in decoded_blocks for n in ids] == [
        n for row in stored_rows for n in row.ids
    ]


def test_rejects_overwrite_and_detects_corruption(spark, tmp_path, vocabulary):
    docs = documents(spark, [(1, generate_prose(100, 0))])
    [block] = write_token_files(docs, tmp_path, vocabulary).collect()
    with pytest.raises(FileExistsError):
        write_token_files(docs, tmp_path, vocabulary)
    content = bytearray((tmp_path / block.file).read_bytes())
    content[100] ^= 1
    (tmp_path / block.file).write_bytes(content)
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, tmp_path).collect()


def test_empty_input_returns_no_rows(spark):
    assert jobs.token_index(documents(spark, [])).count() == 0


def test_tokenized_documents_job_on_sample_data(spark, data_dir, plain):
    sample_dir = data_dir / "sf0.01"
    start = 0
    expected = Counter()
    for doc_id, text in sorted(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ):
        ids = np.array([*plain(text), 0], "<u4")
        expected[doc_id, start, len(ids), zlib.crc32(ids)] += 1
        start += len(ids)
    assert to_multiset(jobs.tokenized_documents(spark, str(sample_dir))) == expected
