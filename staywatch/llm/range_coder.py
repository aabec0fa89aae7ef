"""An adaptive range coder for token ids that mixes order-0, order-1 and order-2 context models.

Order 0 predicts each id from its frequency so far. Orders 1 and 2 each predict the id that has most
consistently followed the previous one or two ids. The three are mixed linearly, with weights
learned from their hit rates at the same confidence levels. Every call starts with a fresh model.

Range coding is sequential, so the ids are split into contiguous lanes, each with its own coder.
All lanes advance in lockstep as NumPy vectors and update one shared model.
"""

from __future__ import annotations

import numpy as np

from staywatch.llm.ragged import lengths_to_bounds

MAX_VOCABULARY = 2**19 - 1
LANE_LENGTH = 512

_WEIGHT_BITS = 8
_ORDER2_SLOTS = 2**17
# Two confidence bits each for orders 1 and 2, plus one bit for whether their predictions agree.
_NUM_CONTEXTS = 32
_WORD_BITS = np.uint64(32)
_WORD_RADIX = np.uint64(2**32)


class _MixtureModel:
    """The mixture distribution of each lane's next id, as integers that sum to ``2 ** bits``."""

    def __init__(self, vocab_size: int, n_lanes: int):
        if not 0 < vocab_size <= MAX_VOCABULARY:
            raise ValueError(f"a vocabulary must have 1 to {MAX_VOCABULARY} ids")
        self._order0_bits = vocab_size.bit_length() + 3
        self.bits = np.uint64(self._order0_bits + _WEIGHT_BITS)
        self._counts = np.zeros(vocab_size, np.int64)
        self._outcomes = np.zeros((_NUM_CONTEXTS, 4), np.int64)
        # Predicted id per context, with its confidence in the low two bits. Order 1 is stored last.
        self._followers = np.zeros(_ORDER2_SLOTS + vocab_size, np.int32)
        self._contexts = np.zeros((2, n_lanes), np.intp)
        self._contexts[0] = _ORDER2_SLOTS
        self._steps = 0
        self._new_ids = []
        self._new_outcomes = []
        self._adapt()
        self._predict()

    def _adapt(self) -> None:
        """Recompute the order-0 frequencies and mixing weights from all observations so far."""
        for counts, pending in (
            (self._counts, self._new_ids),
            (self._outcomes, self._new_outcomes),
        ):
            if pending:
                counts.ravel()[:] += np.bincount(
                    np.concatenate(pending), minlength=counts.size
                )
                pending.clear()
        total = 2**self._order0_bits
        free_mass = total - len(self._counts)
        self._sizes = (
            1 + self._counts * free_mass // max(self._counts.sum(), 1)
        ).astype(np.int32)
        self._sizes += (total - self._sizes.sum()) // len(self._sizes)
        self._starts = lengths_to_bounds(self._sizes).astype(np.int32)
        self._id_at = None

        _, order1, order2, both = self._outcomes.T
        scaled_hits = np.stack([order1, order2 + both]) << _WEIGHT_BITS
        weights = scaled_hits // (self._outcomes.sum(axis=1) + 2)
        order0_weight = 2**_WEIGHT_BITS - weights.sum(axis=0)
        self._weights = np.vstack([order0_weight, weights << self._order0_bits]).astype(
            np.int32
        )

    def _predict(self) -> None:
        self._entries = self._followers.take(self._contexts)
        self._guesses, self._confidence = self._entries >> 2, self._entries & 3
        agree = self._guesses[0] == self._guesses[1]
        self._situation = self._confidence[0] * 8 + self._confidence[1] * 2 + agree
        weights = self._weights.take(self._situation, axis=1)
        self._order0_weight, self._masses = weights[0], weights[1:]

    def ids_at(self, targets: np.ndarray) -> np.ndarray:
        """Return the id whose interval contains each lane's target cumulative frequency."""
        if self._id_at is None:
            ids = np.arange(
                len(self._sizes), dtype=np.min_scalar_type(len(self._sizes))
            )
            self._id_at = np.repeat(ids, self._sizes)
        # Subtract the mass of the two predictions to map each target into the order-0 distribution.
        offsets = targets - self._order0_weight * self._starts.take(self._guesses)
        swapped = self._guesses[1] < self._guesses[0]
        offsets[0] -= self._masses[1] * swapped
        offsets[1] -= self._masses[0] * ~swapped
        mass_below = np.minimum(offsets & ~(offsets >> 31), self._masses)
        slots = (targets - mass_below[0] - mass_below[1]) // self._order0_weight
        return self._id_at.take(slots).astype(np.int32)

    def advance(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval start and size for each lane's id, then update the model."""
        indices = ids.astype(np.intp)
        hits = (self._guesses == ids).astype(np.int32)
        mass_below = self._masses & ((self._guesses - ids) >> 31)
        hit_mass = self._masses * hits
        starts = (
            self._order0_weight * self._starts.take(indices)
            + mass_below[0]
            + mass_below[1]
        )
        sizes = (
            self._order0_weight * self._sizes.take(indices) + hit_mass[0] + hit_mass[1]
        )

        # A hit raises the confidence and a miss lowers it; a miss at zero replaces the prediction.
        confidence = self._confidence + 2 * hits - 1
        replace_mask = confidence >> 31
        updated = self._entries - self._confidence + confidence - (confidence >> 2)
        self._followers[self._contexts] = (
            updated & ~replace_mask | (ids << 2) & replace_mask
        )
        self._contexts[1] = (self._contexts[0] * 40_503 + indices) & (_ORDER2_SLOTS - 1)
        self._contexts[0] = indices + _ORDER2_SLOTS
        self._new_ids.append(indices)
        self._new_outcomes.append(self._situation * 4 + hits[1] * 2 + hits[0])
        self._steps += 1
        if self._steps.bit_count() == 1 and self._steps < LANE_LENGTH:
            self._adapt()
        self._predict()
        return starts.astype(np.uint64), sizes.astype(np.uint64)


def _lane_shape(count: int) -> tuple[int, int]:
    """Return the number of lanes and the lane length. The last lane is zero-padded."""
    n_lanes = max(1, -(-count // LANE_LENGTH))
    return n_lanes, -(-count // n_lanes)


def encode(ids: np.ndarray, vocab_size: int) -> bytes:
    """Encode ids as a 16-bit word count per lane, then each lane's 32-bit words, little-endian."""
    if len(ids) and not 0 <= ids.min() <= ids.max() < vocab_size:
        raise ValueError(f"ids must lie between 0 and {vocab_size - 1}")
    n_lanes, length = _lane_shape(len(ids))
    lane_tokens = np.pad(ids, (0, n_lanes * length - len(ids))).reshape(n_lanes, length)
    model = _MixtureModel(vocab_size, n_lanes)
    low = np.zeros(n_lanes, np.uint64)
    span = np.full(n_lanes, 2**64 - 1, np.uint64)
    carries = np.zeros(n_lanes, np.uint64)
    # The upper 32 bits of each stored word hold the carry to propagate to the previous word.
    words = np.zeros((length + 2) * n_lanes, np.uint64)
    cursor = np.arange(n_lanes)
    for step_ids in _blocked_transpose(lane_tokens.astype(np.int32, copy=False)):
        starts, sizes = model.advance(step_ids)
        unit = span >> model.bits
        new_low, span = low + unit * starts, unit * sizes
        carries += new_low < low
        words[cursor] = carries << _WORD_BITS | new_low >> _WORD_BITS
        renorm_lanes = np.flatnonzero(span < _WORD_RADIX)
        new_low[renorm_lanes] <<= _WORD_BITS
        span[renorm_lanes] <<= _WORD_BITS
        cursor[renorm_lanes] += n_lanes
        low, carries[renorm_lanes] = new_low, 0
    words[cursor], words[cursor + n_lanes] = (
        carries << _WORD_BITS | low >> _WORD_BITS,
        low % _WORD_RADIX,
    )

    counts = cursor // n_lanes + 2
    used = np.arange(counts.max()) < counts[:, None]
    words = _blocked_transpose(words.reshape(-1, n_lanes)[: counts.max()])[used]
    while len(carry_idx := np.flatnonzero(words >= _WORD_RADIX)):
        carry = words[carry_idx] >> _WORD_BITS
        words[carry_idx] %= _WORD_RADIX
        words[carry_idx - 1] += carry
    return counts.astype("<u2").tobytes() + words.astype("<u4").tobytes()


def decode(content: bytes | memoryview, count: int, vocab_size: int) -> np.ndarray:
    """Decode ``count`` ids from ``content``, the output of ``encode``."""
    n_lanes, length = _lane_shape(count)
    words = np.frombuffer(content, "<u4", offset=2 * n_lanes).astype(np.uint64)
    cursor = (
        lengths_to_bounds(np.frombuffer(content, "<u2", n_lanes).astype(np.int64))[:-1]
        + 2
    )
    model = _MixtureModel(vocab_size, n_lanes)
    code = words[cursor - 2] << _WORD_BITS | words[cursor - 1]
    span = np.full(n_lanes, 2**64 - 1, np.uint64)
    decoded = np.empty((length, n_lanes), np.int32)
    for step_ids in decoded:
        unit = span >> model.bits
        step_ids[:] = model.ids_at((code // unit).astype(np.int32))
        starts, sizes = model.advance(step_ids)
        code, span = code - unit * starts, unit * sizes
        renorm_lanes = np.flatnonzero(span < _WORD_RADIX)
        code[renorm_lanes] = (
            code[renorm_lanes] << _WORD_BITS | words[cursor[renorm_lanes]]
        )
        span[renorm_lanes] <<= _WORD_BITS
        cursor[renorm_lanes] += 1
    return _blocked_transpose(decoded).ravel()[:count]


def _blocked_transpose(matrix: np.ndarray) -> np.ndarray:
    """Return a transposed copy, built in blocks that fit in the CPU cache."""
    result = np.empty(matrix.shape[::-1], matrix.dtype)
    for start in range(0, len(matrix), 32):
        result[:, start : start + 32] = matrix[start : start + 32].T
    return result
