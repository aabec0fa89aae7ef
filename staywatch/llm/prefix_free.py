"""Prefix-free parsing and suffix sorting based on the resulting parse.

Based on Boucher et al., "Prefix-free parsing for building big BWTs" (2019). Whether a text window
is a trigger depends only on its content, and a phrase extends from just after the start of one
trigger to the end of the next. No phrase suffix that contains the closing trigger is a proper
prefix of another. Two text suffixes can therefore be compared by their phrase suffixes in the
dictionary, with ties broken by the remainder of the parse.

Suffixes are sorted only up to the target substring length. A window is a trigger if its minimum
rolling hash is at the first or last position (Edgar, "Syncmers", 2021). Unlike the usual modulo
test, this guarantees a trigger in every substring of that length, which bounds the phrase length.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from staywatch.llm.ragged import (
    lengths_to_bounds,
    distinct_rows,
    expand_indices,
    is_run_start,
)
from staywatch.llm.words import sliding_integers

NO_DOCUMENT = np.iinfo(np.int64).max

_HASHED_BYTES = 4
# Scan for triggers in chunks that fit in the CPU cache.
_CHUNK_SIZE = 2**15


class Phrases(NamedTuple):
    """Phrase occurrences: the text's row index, the offset of the closing trigger, the number of
    phrase bytes before that trigger, and the number of lookahead bytes after it."""

    row: np.ndarray
    trigger: np.ndarray
    before: np.ndarray
    after: np.ndarray

    def take(self, selector: np.ndarray | slice) -> Phrases:
        return Phrases(*(column[selector] for column in self))


@dataclass(frozen=True)
class PrefixFreeParser:
    """Parses texts so that their suffixes can be compared on the first ``depth`` bytes."""

    depth: int

    def __post_init__(self) -> None:
        if not 8 <= self.depth <= 500:
            raise ValueError(f"strings of {self.depth} bytes are not within 8 to 500")

    @property
    def window(self) -> int:
        """The largest window size that guarantees a trigger in every ``depth``-byte substring."""
        return (self.depth + _HASHED_BYTES + 1) // 2

    @property
    def reach(self) -> int:
        """The number of bytes in a substring that fall outside its first trigger."""
        return self.depth - self.window

    def parse(self, data: np.ndarray, bounds: np.ndarray) -> Phrases:
        """Parse a batch of texts into phrases, in text order."""
        chunk_triggers = [
            start + self._triggers(data[start : start + _CHUNK_SIZE + self.window - 1])
            for start in range(0, len(data) - self.window + 1, _CHUNK_SIZE)
        ]
        trigger = np.concatenate([np.empty(0, np.int64), *chunk_triggers])
        row = np.repeat(
            np.arange(len(bounds) - 1), np.diff(np.searchsorted(trigger, bounds))
        )
        phrase_start = np.maximum(np.append(0, trigger + 1)[:-1], bounds[row])
        after = np.minimum(bounds[row + 1] - trigger - self.window, self.reach)
        phrases = Phrases(row, trigger, trigger - phrase_start, after)
        return phrases.take((after >= 0) & (phrases.before + after >= self.reach))

    def _triggers(self, data: np.ndarray) -> np.ndarray:
        hashes = sliding_integers(data, np.uint32)[: 1 - _HASHED_BYTES] * np.uint32(
            0x9E3779B1
        )
        count = self.window - _HASHED_BYTES + 1
        covered = 1
        minima = hashes
        while covered < count:
            step = min(covered, count - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        return np.flatnonzero(
            (minima == hashes[: len(minima)]) | (minima == hashes[count - 1 :])
        )

    def string_starts(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Flag each phrase's valid substring starts, ``reach`` to 0 bytes before its trigger."""
        offset = np.arange(self.reach + 1)
        return (offset >= self.reach - before[:, None]) & (offset <= after[:, None])

    def single_strings(self, phrases: Phrases) -> Phrases:
        """Explode phrases into one entry per substring."""
        phrase_idx, offset = np.nonzero(
            self.string_starts(phrases.before, phrases.after)
        )
        return phrases.take(phrase_idx)._replace(
            before=self.reach - offset, after=offset
        )

    def spell(self, data: np.ndarray, phrases: Phrases) -> np.ndarray:
        """Encode each phrase as a byte row: ``before``, the phrase, its lookahead, and ``after``.

        Rows are aligned on the trigger and zero-padded.
        """
        width = self.depth + self.reach + 2
        padded = np.pad(data, (self.reach + 1, width))
        rows = sliding_window_view(padded, width)[phrases.trigger]
        offset = np.arange(-self.reach - 1, self.depth + 1, dtype=np.int16)
        before = phrases.before.astype(np.int16)
        after = phrases.after.astype(np.int16)
        rows *= (offset >= -before[:, None]) & (offset < self.window + after[:, None])
        rows[:, 0], rows[:, -1] = before, after
        return rows

    def suffix_order(
        self, encoded: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build the suffix array of encoded phrases, comparing the first ``depth`` bytes.

        Returns, in ascending substring order, each substring's row, its offset as defined by
        ``string_starts``, and whether it differs from the previous substring.
        """
        dictionary, entry = distinct_rows(encoded[:, : self.depth + 1])
        tails, tail_rank = distinct_rows(encoded[:, self.depth + 1 : -1])
        row, offset = np.nonzero(
            self.string_starts(encoded[:, 0].astype(int), encoded[:, -1])
        )
        suffix_rank = self._dictionary_ranks(dictionary, entry[row], offset)
        order = np.argsort(suffix_rank * len(tails) + tail_rank[row])
        row, offset = row[order], offset[order]

        # A substring at offset n includes n bytes of the tail (the lookahead after the phrase).
        # For each n, assign an id to each run of sorted tails that share an n-byte prefix.
        prefix_differs = np.zeros((len(tails), self.reach + 1), bool)
        prefix_differs[1:, 1:] = np.logical_or.accumulate(
            tails[1:] != tails[:-1], axis=1
        )
        tail_run = np.cumsum(prefix_differs, axis=0, dtype=np.int32)[
            tail_rank[row], offset
        ]
        return row, offset, is_run_start(suffix_rank[order]) | is_run_start(tail_run)

    def _dictionary_ranks(
        self, dictionary: np.ndarray, entry: np.ndarray, offset: np.ndarray
    ) -> np.ndarray:
        """Sort the dictionary's suffixes and return the ranks of the requested ones."""
        counts = dictionary[:, 0].astype(int) + 1
        phrase, before = expand_indices(counts)
        padded = np.pad(dictionary[:, 1:], ((0, 0), (0, self.reach)))
        suffixes = sliding_window_view(padded, self.depth, axis=1)[
            phrase, self.reach - before
        ]
        return distinct_rows(suffixes)[1][
            lengths_to_bounds(counts)[entry] + self.reach - offset
        ]

    def first_documents(self, encoded: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """For each encoded phrase and offset, return the minimum doc id with the same substring."""
        distinct, rank = distinct_rows(encoded)
        phrase_min_ids = np.full(len(distinct), NO_DOCUMENT)
        np.minimum.at(phrase_min_ids, rank, doc_ids)
        row, offset, differs = self.suffix_order(distinct)
        substring_min_ids = np.minimum.reduceat(
            phrase_min_ids[row], np.flatnonzero(differs)
        )
        first_doc_ids = np.full((len(distinct), self.reach + 1), NO_DOCUMENT)
        first_doc_ids[row, offset] = substring_min_ids[np.cumsum(differs) - 1]
        return first_doc_ids[rank]
