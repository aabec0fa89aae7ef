"""Word splitting and fingerprinting for batches of UTF-8 texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from staywatch.llm.ragged import lengths_to_bounds, expand_indices, row_sums

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """The byte offset and byte length of each word, and the bounds of each text's words."""

    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (0x20, or 0x09 through 0x0D)."""
    return (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase ASCII letters, leaving other bytes unchanged."""
    return data | ((data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(0x20))


def split_words(data: np.ndarray, bounds: np.ndarray) -> WordSpans:
    """Split texts into runs of ``is_word_byte`` bytes. Words never cross text boundaries."""
    word_mask = np.pad(is_word_byte(data), 1)
    is_start = word_mask[1:] > word_mask[:-1]
    is_end = word_mask[:-1] > word_mask[1:]
    is_start[bounds], is_end[bounds] = word_mask[bounds + 1], word_mask[bounds]
    starts = np.flatnonzero(is_start)
    return WordSpans(
        starts, np.flatnonzero(is_end) - starts, np.searchsorted(starts, bounds)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def sliding_integers(data: np.ndarray, dtype: type) -> np.ndarray:
    """Return the little-endian integer at each byte offset, zero-padded past the end."""
    le_dtype = np.dtype(dtype).newbyteorder("<")
    return np.ndarray(
        len(data), le_dtype, np.pad(data, (0, le_dtype.itemsize)), strides=(1,)
    )


def fingerprints(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. Spans must be non-empty."""
    chunks = sliding_integers(data, np.uint64)

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        masked = chunks[positions] & _PREFIX_MASKS[np.minimum(remaining, 8)]
        return mix64(masked + remaining.astype(np.uint64) * _HASH_MULTIPLIER)

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_spans] - 1) // 8
    span_indices, chunk_indices = expand_indices(n_tail_chunks)
    span_indices = long_spans[span_indices]
    offsets = 8 * (chunk_indices + 1)
    tail_hashes = hash_chunks(
        starts[span_indices] + offsets, lengths[span_indices] - offsets
    )
    hashes[long_spans] += row_sums(
        tail_hashes, lengths_to_bounds(n_tail_chunks), np.uint64
    )
    return hashes


def fixed_length_fingerprints(
    data: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Hash fixed-length spans using less memory than ``fingerprints``. The hash values differ."""
    chunks = sliding_integers(data, np.uint64)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(0, length, 8):
        hashes += chunks[starts + offset] & _PREFIX_MASKS[min(length - offset, 8)]
        hashes = mix64(hashes)
    return hashes


def window_fingerprints(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of ``width`` hashes starting at each position, zero-padded past the end."""
    combined = hashes.copy()
    for offset in range(1, width):
        combined *= _HASH_MULTIPLIER
        combined[:-offset] += hashes[offset:]
    return mix64(combined)
