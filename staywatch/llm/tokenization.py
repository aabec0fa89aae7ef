"""Batch text tokenization with the ``tokenizers`` library.

A byte-level BPE tokenizer never merges across pre-tokenizer boundaries. Texts are split into pieces
at guaranteed boundaries, and only uncached pieces are tokenized. A piece that is a single plain
word skips pre-tokenization and goes directly to the BPE model. The token ids match those from
encoding each full text, which is the fallback for all other tokenizers.
"""

from __future__ import annotations

import string
from contextlib import AbstractContextManager
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from staywatch.llm.piece_cache import PieceCache
from staywatch.llm.ragged import lengths_to_bounds, pack, unpack_column
from staywatch.llm.worker_memory import IdleTimeoutCache

PIECES_PER_CALL = 256

_LETTER = 1
_VISIBLE = 2
_NOT_BLANK = 4
_ENDS_WORD = 8
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_BYTE_FLAGS = bytes(
    _LETTER * (chr(byte) in string.ascii_letters)
    + _VISIBLE * (0x20 < byte < 0x7F)
    + _NOT_BLANK * (byte > 0x20 and byte not in _UNICODE_SPACE_LEAD_BYTES)
    + _ENDS_WORD * (chr(byte) in string.punctuation + " \n")
    for byte in range(256)
)
# Latin and Cyrillic characters that every Unicode version classifies as letters.
_PLAIN_WORD = r"\A ?[A-Za-zÀ-ÖØ-öø-žЀ-ҁ]+\z"
# A byte-level vocabulary maps unprintable bytes to code points starting at 256.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = np.arange(256, dtype="<u2")
_BYTE_TO_UNICODE[_UNPRINTABLE] = 256 + np.arange(len(_UNPRINTABLE))


class BatchTokenizer:
    """Encodes full texts, with truncation, padding and special token insertion disabled."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocab = tokenizer.get_vocab()
        self.vocabulary = max(vocab.values()) + 1
        self._token_bytes = np.zeros(self.vocabulary, np.int64)
        self._token_bytes[list(vocab.values())] = list(map(len, vocab))
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._added = [token.content.encode() for token in added_tokens]
        self._in_pieces = _is_plain_byte_bpe(tokenizer)
        self._known = PieceCache(self._of_pieces)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each text's bounds. Null texts have no tokens."""
        data, bounds = unpack_column(texts)
        content = data.tobytes()
        if not self._in_pieces or not _is_utf8(texts):
            return self._whole(texts)
        if any(token in content for token in self._added):
            return self._in_halves(texts)
        split_points = _piece_starts(content)
        split_points[bounds] = True
        split_points = np.flatnonzero(split_points)
        pieces = pack(data, split_points).dictionary_encode()
        piece_token_ids = self._known.ids_of(pieces.dictionary)
        ids, id_bounds = unpack_column(piece_token_ids.take(pieces.indices), np.int32)
        return ids, id_bounds[np.searchsorted(split_points, bounds)]

    def _in_halves(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Bisect the batch to isolate texts with an added token, which splitting could break."""
        if len(texts) == 1:
            return self._whole(texts)
        left, left_bounds = self.encode(texts[: len(texts) // 2])
        right, right_bounds = self.encode(texts[len(texts) // 2 :])
        return np.append(left, right), np.append(
            left_bounds, right_bounds[1:] + len(left)
        )

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        contents = texts.cast(pa.large_binary()).to_pylist()
        ids = [
            self._ids((content or b"").decode(errors="replace")) for content in contents
        ]
        return np.concatenate([np.empty(0, np.int32), *ids]), lengths_to_bounds(
            list(map(len, ids))
        )

    def _ids(self, text: str | list[str]) -> np.ndarray:
        [encoded] = self._tokenizer.encode_batch_fast(
            [text], is_pretokenized=isinstance(text, list), add_special_tokens=False
        )
        return np.array(encoded.ids, np.int32)

    def _of_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like ``_whole``, but batches pieces and recovers their bounds from token byte lengths."""
        texts = pieces.cast(pa.string())
        is_word = pc.match_substring_regex(texts, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        sort_order = np.argsort(~is_word, kind="stable")
        n_words = np.count_nonzero(is_word)
        texts = texts.take(sort_order)
        non_word_batches = batched(
            texts[n_words:].to_numpy(zero_copy_only=False), PIECES_PER_CALL
        )
        non_word_ids = (self._ids(list(batch)) for batch in non_word_batches)
        ids = np.concatenate([self._of_words(texts[:n_words]), *non_word_ids])
        bounds = np.searchsorted(
            lengths_to_bounds(self._token_bytes[ids]), unpack_column(texts)[1]
        )
        return unpack_column(pack(ids, bounds).take(np.argsort(sort_order)), np.int32)

    def _of_words(self, words: pa.Array) -> np.ndarray:
        data, bounds = unpack_column(words)
        mapped_text = _BYTE_TO_UNICODE[data].tobytes().decode("utf-16-le")
        mapped_words = (
            mapped_text[start:end] for start, end in pairwise(bounds.tolist())
        )
        tokenized = map(self._tokenizer.model.tokenize, mapped_words)
        return np.array(
            [token.id for tokens in tokenized for token in tokens], np.int32
        )


_tokenizer_cache = IdleTimeoutCache(BatchTokenizer)


def acquire_tokenizer(tokenizer_json: str) -> AbstractContextManager[BatchTokenizer]:
    """Acquire this process's cached tokenizer for a JSON definition.

    Its piece cache is reused across tasks, and the tokenizer is evicted after an idle timeout.
    """
    return _tokenizer_cache.borrowed(tokenizer_json)


def _is_plain_byte_bpe(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            model.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
    )


def _is_utf8(texts: pa.Array) -> bool:
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return False
    return True


def _piece_starts(content: bytes) -> np.ndarray:
    """Return a mask of guaranteed pre-tokenizer boundaries over all offsets, including the end."""
    data = np.frombuffer(content, np.uint8)
    flags = np.frombuffer(content.translate(_BYTE_FLAGS), np.uint8)
    non_blank = flags & _NOT_BLANK > 0
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & non_blank[1:]
    is_boundary[1:-1] |= (flags[:-1] & _LETTER > 0) & (flags[1:] & _ENDS_WORD > 0)
    is_boundary[2:-1] |= (
        (flags[:-2] & _VISIBLE > 0) & (data[1:-1] == ord("\n")) & non_blank[2:]
    )
    return is_boundary
