"""Per-worker cache of token ids for short pieces of text, with batched lookups."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from staywatch.llm.ragged import pack, unpack_column
from staywatch.llm.words import fingerprints

KEY_BYTES = 32
SLOTS = 2**23
MAX_BYTES = 128 * 2**20

# Key padding for each piece length. The padding byte, 0xFF, never occurs in UTF-8.
_PADDING_MASKS = np.triu(np.full((KEY_BYTES + 1, KEY_BYTES), 0xFF, np.uint8)).view(
    np.uint64
)

EncodeFn = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


class PieceCache:
    """A direct-mapped cache (one piece per slot) that is cleared once it exceeds ``MAX_BYTES``.

    ``encode`` returns the token ids and bounds for a batch of pieces. A cache hit requires an exact
    byte match; a piece that is too long for a key, or was evicted by a collision, is re-encoded.
    """

    def __init__(self, encode: EncodeFn):
        self._encode = encode
        self._clear()

    def _clear(self) -> None:
        # Free slots point to entry 0, the empty piece.
        self._slots = np.zeros(SLOTS, np.int32)
        self._keys = bytearray(_PADDING_MASKS[0])
        self._ids, self._bounds = bytearray(), bytearray(np.zeros(2, np.int32))

    def ids_of(self, pieces: pa.Array) -> pa.Array:
        """Return each UTF-8 piece's 32-bit token ids as bytes. Pieces must be non-empty."""
        if len(self._keys) + len(self._ids) > MAX_BYTES:
            self._clear()
        data, bounds = unpack_column(pieces)
        starts, lengths = bounds[:-1], np.diff(bounds)
        keys = sliding_window_view(np.pad(data, (0, KEY_BYTES)), KEY_BYTES)[
            starts
        ].view(np.uint64)
        keys |= _PADDING_MASKS.take(lengths, axis=0, mode="clip")
        slots = (fingerprints(data, starts, lengths) % SLOTS).astype(np.intp)
        entries = self._slots.take(slots)
        is_cacheable = lengths <= KEY_BYTES
        is_miss = ~(is_cacheable & self._have_keys(entries, keys))
        entries[is_miss] = self._added(
            keys[is_miss], *self._encode(pieces.filter(is_miss))
        )
        self._slots[slots[is_miss & is_cacheable]] = entries[is_miss & is_cacheable]
        cached_ids = pack(
            np.frombuffer(self._ids, np.int32), np.frombuffer(self._bounds, np.int32)
        )
        return cached_ids.take(entries)

    def _have_keys(self, entries: np.ndarray, keys: np.ndarray) -> np.ndarray:
        cached_keys = np.frombuffer(self._keys, np.uint64).reshape(-1, keys.shape[1])
        return (cached_keys.take(entries, axis=0) == keys).all(axis=1)

    def _added(
        self, keys: np.ndarray, ids: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Append new entries and return their indices."""
        first_index = len(self._keys) // KEY_BYTES
        self._bounds += (bounds[1:] + len(self._ids) // 4).astype(np.int32).tobytes()
        self._keys += keys.tobytes()
        self._ids += ids.tobytes()
        return first_index + np.arange(len(keys))
