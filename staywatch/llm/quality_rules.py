"""Line-level quality filtering: drop non-prose lines, then documents that lose too much text.

Words are delimited by ASCII whitespace and lines by line feeds. A line fails the rule for

- **punctuation** if its symbol ratio is too high, or if it has at least one word but contains no
  sentence terminator;
- **navigation** if it is a delimited list of links, or a common link such as "back to top";
- **boilerplate** if it is a short legal, licence or cookie notice, or a long enough duplicate line.

Lines with no words are always kept.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from staywatch.llm.ragged import (
    lengths_to_bounds,
    split_batches_by_size,
    expand_indices,
    pack,
    row_sums,
    is_run_start,
    unpack_column,
)
from staywatch.llm.tables import non_conflicting_columns
from staywatch.llm.words import (
    WordSpans,
    fingerprints,
    is_word_byte,
    mix64,
    split_words,
    window_fingerprints,
)
from staywatch.sources.workspace import distribute_package

BATCH_BYTES = 2 * 2**20
REPEAT_WINDOW = 8

# Characters that are rare in prose and frequent in markup, menus and spam.
SYMBOLS = b"#*$%&|<>"
# Sentence and clause terminators in Latin, CJK, Arabic and Indic scripts.
SENTENCE_END = r"[.!?:;…。！？؟।]"
# Link separators in menus and breadcrumbs.
SEPARATOR = r"\s[|»›>·•]\s"
# Link labels that count as navigation when they appear alone on a line.
NAVIGATION_LINKS = (
    "home",
    "menu",
    "log in",
    "sign in",
    "sign up",
    "read more",
    "next page",
    "previous page",
    "back to top",
    "skip to content",
    "share this",
)
# Phrases found in legal, cookie and browser notices.
BOILERPLATE_NOTICES = (
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "terms of use",
    "terms of service",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
)
# Patterns for licence statements. They do not match prose that only mentions a licence.
LICENCE_PATTERNS = (
    r"\b(licen[sc]ed|released|distributed|published|available) under\b[^.!?]*"
    r"(\d\.\d[^.!?]*)?\b(licen[sc]es?|creative commons|cc[ -]by|cc0|[al]?gpl(v\d)?)\b",
    r"\b(licen[sc]ed|released) under (the )?(mit|bsd|apache|mpl)\b",
    r"\bspdx-license-identifier\b",
)

_IS_SYMBOL = bytes(byte in SYMBOLS for byte in range(256))
_RESULT_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, n_punctuation_lines long, n_navigation_lines long,
    n_boilerplate_lines long, lost_chars long, clean_text string"""


@dataclass(frozen=True)
class LineRules:
    """Thresholds for the quality rules. Character counts include only characters within words."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_lost_percent: int = 40
    max_symbol_percent: int = 10
    min_symbols: int = 3
    min_separators: int = 3
    max_link_words: int = 4
    max_notice_words: int = 30
    min_repeated_line_words: int = 4


def apply_line_rules(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Add text statistics, ``clean_text`` and a ``kept`` flag to each row.

    Statistics are computed on the full original text: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (non-blank duplicates of an earlier line) and ``n_repeat_words`` (words in any
    repeated 8-gram, compared by 64-bit hash). ``base_failed`` flags too few words or too many
    repeated words. ``n_<rule>_lines`` count removed lines by the first rule they fail, in the order
    navigation, boilerplate, punctuation, and ``lost_chars`` counts their characters. A document is
    kept unless it is ``base_failed`` or exceeds ``max_lost_percent``.

    Null text is treated as empty: its counts are 0 and it is not kept. Rows are evaluated
    independently, so null ids, ties and duplicates have no effect, and empty input produces empty
    output. Other columns pass through unless their names conflict with a result column.
    """
    evaluated = _with_rule_results(docs, rules)
    result_cols = evaluated.columns[1:]
    return evaluated.select(
        *(f"whole.{name}" for name in non_conflicting_columns(docs, result_cols)),
        *result_cols,
    )


def clean_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Return the rows ``apply_line_rules`` keeps, with the input columns and cleaned ``text``."""
    passed = _with_rule_results(docs, rules).filter("kept")
    cleaned = passed["whole"].withField("text", passed["clean_text"])
    return passed.select(cleaned.alias("row")).select("row.*")


def _with_rule_results(docs: DataFrame, rules: LineRules) -> DataFrame:
    def evaluate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with_text = (
            batch.append_column("text", batch["whole"].field(text_idx))
            for batch in batches
        )
        for batch in split_batches_by_size(with_text, "text", BATCH_BYTES):
            yield pa.record_batch(
                {"whole": batch["whole"], **_evaluate_rules(batch["text"], rules)}
            )

    distribute_package(docs.sparkSession)
    text_idx = [name.lower() for name in docs.columns].index("text")
    rows = docs.selectExpr("struct(*) AS whole")
    return rows.mapInArrow(
        evaluate_batches,
        StructType([*rows.schema, *StructType.fromDDL(_RESULT_SCHEMA)]),
    )


def _evaluate_rules(
    texts: pa.Array, rules: LineRules
) -> dict[str, np.ndarray | pa.Array]:
    data, bounds = unpack_column(texts)
    # Append a line feed to each text so that every line is newline-terminated.
    data = np.insert(data, bounds[1:], ord("\n"))
    bounds = bounds + np.arange(len(bounds))
    line_bounds = np.append(0, np.flatnonzero(data == ord("\n")) + 1)
    doc_line_bounds = np.searchsorted(line_bounds, bounds)
    words = split_words(data, bounds)

    lines = pack(data, line_bounds, pa.string())
    line_words = np.diff(np.searchsorted(words.starts, line_bounds))
    line_chars = row_sums(is_word_byte(data) & (data & 0xC0 != 0x80), line_bounds)
    symbols = np.flatnonzero(np.frombuffer(data.tobytes().translate(_IS_SYMBOL), bool))
    line_symbols = np.diff(np.searchsorted(symbols, line_bounds))
    is_duplicate = _flag_duplicate_lines(lines, doc_line_bounds) & (line_words > 0)

    separators = pc.count_substring_regex(lines, SEPARATOR).to_numpy()
    navigation = separators >= rules.min_separators
    navigation &= line_words - separators <= rules.max_link_words * (separators + 1)
    navigation |= _matches(lines, rf"^\W*({'|'.join(NAVIGATION_LINKS)})\W*$")
    short_idx = np.flatnonzero(line_words <= rules.max_notice_words)
    boilerplate = is_duplicate & (line_words >= rules.min_repeated_line_words)
    boilerplate[short_idx] |= _matches(
        lines.take(short_idx), "|".join(BOILERPLATE_NOTICES + LICENCE_PATTERNS)
    )
    punctuation = line_symbols >= rules.min_symbols
    punctuation &= 100 * line_symbols > rules.max_symbol_percent * line_chars
    punctuation |= (line_words > 0) & ~_matches(lines, SENTENCE_END)
    failed = navigation | boilerplate | punctuation

    n_words = np.diff(words.bounds)
    n_repeat_words = _count_repeated_words(data, words)
    word_chars = row_sums(line_chars, doc_line_bounds)
    lost_chars = row_sums(line_chars * failed, doc_line_bounds)
    base_failed = n_words < rules.min_words
    base_failed |= 100 * n_repeat_words > rules.max_repeat_percent * n_words
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": row_sums(line_symbols, doc_line_bounds),
        "n_dup_lines": row_sums(is_duplicate, doc_line_bounds),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed
        & (100 * lost_chars <= rules.max_lost_percent * word_chars),
        "n_punctuation_lines": row_sums(
            punctuation & ~navigation & ~boilerplate, doc_line_bounds
        ),
        "n_navigation_lines": row_sums(navigation, doc_line_bounds),
        "n_boilerplate_lines": row_sums(boilerplate & ~navigation, doc_line_bounds),
        "lost_chars": lost_chars,
        "clean_text": _join_kept_lines(data, line_bounds, ~failed, doc_line_bounds),
    }


def _matches(lines: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(lines, pattern, ignore_case=True).to_numpy(
        zero_copy_only=False
    )


def _flag_duplicate_lines(lines: pa.Array, doc_line_bounds: np.ndarray) -> np.ndarray:
    keys = (
        expand_indices(np.diff(doc_line_bounds))[0] << 32
        | lines.dictionary_encode().indices.to_numpy()
    )
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    return is_duplicate


def _count_repeated_words(data: np.ndarray, words: WordSpans) -> np.ndarray:
    doc_idx, position = expand_indices(
        np.maximum(np.diff(words.bounds) - REPEAT_WINDOW + 1, 0)
    )
    starts = words.bounds[doc_idx] + position
    hashes = window_fingerprints(
        fingerprints(data, words.starts, words.lengths), REPEAT_WINDOW
    )
    keys = (
        hashes[starts] + mix64(np.arange(len(words.bounds), dtype=np.uint64))[doc_idx]
    )
    order = np.argsort(keys)
    is_start = is_run_start(keys[order])
    repeated = np.sort(order[~(is_start & np.roll(is_start, -1))])
    # Count each repeated window's words only up to the next one, so overlaps are counted once.
    word_counts = np.minimum(
        np.diff(starts[repeated], append=len(hashes)), REPEAT_WINDOW
    )
    return np.bincount(doc_idx[repeated], word_counts, len(words.bounds) - 1).astype(
        np.int64
    )


def _join_kept_lines(
    data: np.ndarray,
    line_bounds: np.ndarray,
    keep_mask: np.ndarray,
    doc_line_bounds: np.ndarray,
) -> pa.Array:
    """Concatenate each text's kept lines, dropping the trailing line feed."""
    lengths = np.diff(line_bounds)
    bounds = lengths_to_bounds(lengths * keep_mask)[doc_line_bounds]
    non_empty = np.diff(bounds) > 0
    content = np.delete(data[np.repeat(keep_mask, lengths)], bounds[1:][non_empty] - 1)
    return pack(content, bounds - lengths_to_bounds(non_empty), pa.string())
