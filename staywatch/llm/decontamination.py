"""Detect and remove benchmark passages in training documents, using only built-in Spark functions.

Texts are tokenized into words: runs of ASCII letters, ASCII digits and non-ASCII characters, with
A to Z lowercased. The benchmark's word windows (n-grams) are broadcast as a hash table. Each
document's windows probe it during the scan, and the words are compared to rule out hash
collisions. Only the matches are shuffled.

Adjacent windows are pruned together. Nine consecutive 13-word windows share five words, their
anchor, and are looked up only if a benchmark window could contain that anchor.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    explode,
    expr,
    lit,
    xxhash64,
)

from staywatch.functions.expressions import text
from staywatch.llm.tables import left_join_null_safe
from staywatch.operators.frames import union_all
from staywatch.sources.workspace import staged

WINDOW_WORDS = 13
MAX_BROADCAST_BYTES = 128 * 2**20

_WORD_CHARACTERS = r"0-9A-Za-z\x{80}-\x{10FFFF}"
_WORD_PATTERN = text(f"[{_WORD_CHARACTERS}]+")
# ``lower`` is fast but would also lowercase non-ASCII letters.
_LOWER_ASCII = f"""IF(char_length(text) = octet_length(text), lower(text),
    translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}'))"""
_WORDS_EXPR = f"regexp_extract_all({_LOWER_ASCII}, {_WORD_PATTERN}, 0)"
# For a given window ``length``: the words per anchor, and how many consecutive windows share one.
_ANCHOR_WORDS = "INT((length + 2) DIV 3)"
_STRIDE = f"(length - {_ANCHOR_WORDS} + 1)"
_JOIN_KEYS = {"id_key": "doc_id", "text_key": "xxhash64(text)"}
_WRAPPED_JOIN_KEYS = {"id_key": "doc.doc_id", "text_key": "xxhash64(doc.text)"}


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    threshold_pct: int = 5,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with a benchmark of ``item_id`` and ``text`` rows.

    An item's windows are its n-grams of ``window_size`` words, or the whole item if it is shorter.
    The added columns are ``n_words``; ``spans``, the merged word ranges of all matching windows,
    with 0-based ``start`` and exclusive ``end``; ``n_hit``, the number of words in those spans;
    ``items``, the sorted ids of the matched items; and ``contaminated``, true if there is a match
    and at least ``threshold_pct`` percent of the words match. If the benchmark's windows exceed
    ``max_broadcast_bytes``, they are matched in multiple passes, with the same result.

    Null and empty texts have no words, and long texts are never truncated. An item with a null id
    still matches but is not listed; a duplicate item is listed once. Each row is evaluated on its
    own text, even with null ids, duplicate ids or duplicate rows. An empty benchmark matches
    nothing, and empty input produces empty output. Other columns pass through unless they clash
    with an output column.
    """
    matches = _find_matches(
        docs, benchmark, window_size, threshold_pct, max_broadcast_bytes
    )
    fill_exprs = {
        "n_words": f"BIGINT(coalesce(n_words, regexp_count(text, {_WORD_PATTERN}), 0))",
        "spans": "coalesce(spans, array())",
        "n_hit": "coalesce(n_hit, 0)",
        "items": "coalesce(items, array())",
        "contaminated": "coalesce(contaminated, false)",
    }
    return left_join_null_safe(docs, matches, _JOIN_KEYS).withColumns(
        {name: expr(sql) for name, sql in fill_exprs.items()}
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    threshold_pct: int = 5,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags, leaving the rest unchanged."""
    matches = _find_matches(
        docs, benchmark, window_size, threshold_pct, MAX_BROADCAST_BYTES
    ).filter("contaminated")
    joined = left_join_null_safe(
        _wrap_in_struct(docs),
        matches.select(*_JOIN_KEYS, "contaminated"),
        _WRAPPED_JOIN_KEYS,
    )
    return joined.filter("contaminated IS NULL").select("doc.*")


def remove_benchmark_spans(
    docs: DataFrame, benchmark: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Remove matched words and their trailing punctuation and whitespace, keeping all rows."""
    matches = _find_matches(docs, benchmark, window_size, 0, MAX_BROADCAST_BYTES)
    joined = left_join_null_safe(
        _wrap_in_struct(docs), matches.select(*_JOIN_KEYS, "spans"), _WRAPPED_JOIN_KEYS
    )
    # Piece 1 is the text before the first word; piece n + 2 is word n plus its trailing separators.
    word_start_pattern = text(f"(?<![{_WORD_CHARACTERS}])(?=[{_WORD_CHARACTERS}])")
    cleaned_text = f"""substr(transform(array(split(' ' || doc.text, {word_start_pattern})), pieces ->
        array_join(flatten(zip_with(
            array(-1) || spans.`end`, spans.start || array(size(pieces) - 1),
            (after, before) -> slice(pieces, after + 2, before - after))), ''))[0], 2)"""
    cleaned = col("doc").withField(
        "text", expr(f"IF(spans IS NULL, doc.text, {cleaned_text})")
    )
    return joined.select(cleaned.alias("doc")).select("doc.*")


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Wrap each row in a struct to avoid name collisions with the match columns."""
    return docs.selectExpr("struct(*) AS doc")


def _build_benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Return the distinct windows, each with its ``hash`` and the ids of items containing it."""
    items = benchmark.selectExpr("item_id", f"{_WORDS_EXPR} AS words").filter(
        "size(words) > 0"
    )
    starts = f"explode(sequence(0, greatest(size(words) - {window_size}, 0))) AS start"
    return (
        items.selectExpr("*", starts)
        .groupBy(expr(f"slice(words, start + 1, {window_size}) AS wanted"))
        .agg(collect_set("item_id").alias("items"))
        .withColumn("hash", xxhash64("wanted"))
    )


def _anchor_hash_expr(words_col: str) -> str:
    return f"xxhash64(length, slice({words_col}, place + 1, {_ANCHOR_WORDS})) AS anchor"


def _find_candidate_windows(
    docs: DataFrame, windows: DataFrame, lengths: list[int]
) -> DataFrame:
    """Return the ``start`` and words (``seen``) of document windows with a benchmark anchor."""
    anchors = (
        windows.selectExpr("wanted", "size(wanted) AS length")
        .selectExpr("*", f"explode(sequence(0, {_STRIDE} - 1)) AS place")
        .selectExpr(_anchor_hash_expr("wanted"))
        .distinct()
    )
    key_exprs = (f"{expression} AS {name}" for name, expression in _JOIN_KEYS.items())
    # Use explode_outer, or Spark would tokenize each text again to filter out empty ones.
    return (
        docs.selectExpr(*key_exprs, f"{_WORDS_EXPR} AS words")
        .withColumn("length", explode(lit(lengths)))
        .selectExpr("*", f"explode_outer(sequence(0, size(words), {_STRIDE})) AS place")
        .selectExpr("*", _anchor_hash_expr("words"))
        .join(broadcast(anchors), "anchor", "semi")
        .selectExpr(
            "*",
            f"explode(sequence(greatest(place - {_STRIDE} + 1, 0), place)) AS start",
        )
        .selectExpr(
            *_JOIN_KEYS,
            "size(words) AS n_words",
            "start",
            "slice(words, start + 1, length) AS seen",
        )
    )


def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int,
    threshold_pct: int,
    max_broadcast_bytes: int,
) -> DataFrame:
    """Aggregate matches by document id and text, materialized so Spark knows the result's size."""
    windows = staged(_build_benchmark_windows(benchmark, window_size))
    # The per-word estimate covers its slot in the window's row and at most one anchor.
    row_bytes = "64 + 64 * size(wanted) + 16 * size(items) + octet_length(array_join(wanted, ''))"
    lengths, n_bytes = windows.selectExpr(
        "collect_set(size(wanted))", f"sum({row_bytes})"
    ).first()
    n_passes = max(1, math.ceil((n_bytes or 0) / max_broadcast_bytes))

    def match_bucket(bucket: int) -> DataFrame:
        bucket_windows = windows.filter(f"pmod(hash, {n_passes}) = {bucket}")
        span = "struct(start, start + size(wanted) AS `end`) AS span"
        matches = (
            _find_candidate_windows(
                docs, bucket_windows, sorted(lengths) or [window_size]
            )
            .join(
                broadcast(bucket_windows),
                expr("xxhash64(seen) = hash AND seen = wanted"),
            )
            .selectExpr(*_JOIN_KEYS, "n_words", span, "items")
        )
        # Materialize each pass so executors hold only one broadcast table in memory at a time.
        return staged(matches) if n_passes > 1 else matches

    # collect_set keeps at most one span per word and window length, even with duplicate rows.
    per_document = (
        union_all(map(match_bucket, range(n_passes)))
        .groupBy(*_JOIN_KEYS, "n_words")
        .agg(collect_set("span").alias("found"), collect_set("items").alias("lists"))
    )
    items = "sort_array(array_distinct(flatten(lists))) AS items"
    n_hit = "aggregate(spans, 0L, (total, span) -> total + span.`end` - span.start) AS n_hit"
    return staged(
        per_document.selectExpr(
            *_JOIN_KEYS, "n_words", f"{_merge_spans('found')} AS spans", items
        )
        .selectExpr("*", n_hit)
        .selectExpr("*", f"100 * n_hit >= {threshold_pct}L * n_words AS contaminated")
    )


def _merge_spans(spans: str) -> str:
    """Merge overlapping or adjacent spans by sorting starts and ends separately to find gaps."""
    return f"""transform(
        array(struct(sort_array({spans}.start) AS starts, sort_array({spans}.`end`) AS ends)),
        s -> zip_with(
            filter(s.starts, (a, i) -> coalesce(a > get(s.ends, i - 1), true)),
            filter(s.ends, (b, i) -> coalesce(b < get(s.starts, i + 1), true)),
            (a, b) -> struct(a AS start, b AS `end`)))[0]"""
