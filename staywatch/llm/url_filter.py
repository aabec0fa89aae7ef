"""Classify URLs against site rules and a blocklist, using only built-in Spark functions.

The blocklist may be too large to broadcast, so a size-limited blocked Bloom filter is broadcast
instead. A URL's hash selects one block of eight 64-bit words, and one bit in each word. URLs with
an unset bit are ruled out during the scan. Only the remaining candidates are shuffled for an exact
hash join with the blocklist, which removes the false positives.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from staywatch.functions.expressions import text
from staywatch.llm import urls
from staywatch.llm.tables import non_conflicting_columns
from staywatch.operators.joins import lookup_join
from staywatch.sources.workspace import staged

BITS_PER_URL = 16
# Caps the broadcast size. A larger blocklist adds false positives but never changes the result.
MAX_FILTER_BYTES = 64 * 2**20

_WORD_INDICES = range(8)
_BLOCK_BYTES = 8 * len(_WORD_INDICES)


class UrlRule(NamedTuple):
    """An allow or block rule for a path prefix on a host and its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


class BloomFilter(NamedTuple):
    """A Bloom filter of ``n_blocks`` blocks, with one row of words per non-empty ``block``."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(cls, keys: DataFrame, max_bytes: int = MAX_FILTER_BYTES) -> BloomFilter:
        """Build a filter from the ``canonical_url`` column of ``keys``."""
        target_blocks = math.ceil(keys.count() * BITS_PER_URL / 8 / _BLOCK_BYTES)
        n_blocks = max(1, min(target_blocks, max_bytes // _BLOCK_BYTES))
        words = (
            expr(f"bit_or({_bit_mask_expr(word)}) AS word{word}")
            for word in _WORD_INDICES
        )
        return cls(
            _with_bloom_hashes(keys, n_blocks).groupBy("block").agg(*words), n_blocks
        )

    def probe(self, df: DataFrame) -> DataFrame:
        """Add ``possible``: true for each inserted ``canonical_url`` and a few false positives."""
        probed = _with_bloom_hashes(df, self.n_blocks).join(
            broadcast(self.blocks), "block", "left"
        )
        all_bits_set = " AND ".join(
            f"word{word} & {_bit_mask_expr(word)} != 0" for word in _WORD_INDICES
        )
        return probed.selectExpr(
            *df.columns, f"coalesce({all_bits_set}, false) AS possible"
        )


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Add a ``verdict`` for each ``url`` from the longest matching rule, or else the blocklist.

    Also adds ``host``, ``path``, ``canonical_url``, the matching ``rule`` name or null, and whether
    a ``url`` in ``blocklist`` has the same canonical form (``listed``). Ties between rules of equal
    length are broken by input order.

    A null URL, or one without ``://``, has an empty host and path and is allowed; such blocklist
    entries are ignored. URLs are never truncated. Duplicate input rows are preserved, and duplicate
    blocklist entries cause no join fan-out. An empty blocklist blocks nothing, and empty input
    gives empty output. Other columns pass through, nulls included, unless an output column has the
    same name.
    """
    key_expr = f"{urls.canonicalize('url')} AS canonical_url"
    blocked_urls = staged(blocklist.selectExpr(key_expr).distinct()).filter(
        "canonical_url != ''"
    )
    url_parts = f"{urls.host('url')} AS host, {urls.path('url')} AS path, {key_expr}"
    # A generator stops Spark from inlining these expressions into every downstream filter and rule.
    parsed = pages.selectExpr(
        "struct(*) AS page", f"inline(array(struct({url_parts})))"
    )
    probed = BloomFilter.of(blocked_urls, max_filter_bytes).probe(parsed)

    lookup_df = blocked_urls.selectExpr("canonical_url", "true AS listed").hint(
        "shuffle_hash"
    )
    verified = lookup_join(probed.filter("possible"), lookup_df, ["canonical_url"])
    with_rules = verified.unionByName(
        probed.filter("NOT possible"), allowMissingColumns=True
    ).selectExpr("*", f"{_longest_match_expr(rules)} AS fitting")
    output_exprs = {
        "host": "host",
        "path": "path",
        "canonical_url": "canonical_url",
        "rule": "fitting.name",
        "listed": "listed IS NOT NULL",
        "verdict": "coalesce(fitting.verdict, IF(listed, 'block', 'allow'))",
    }
    return with_rules.selectExpr(
        *(f"page.{name}" for name in non_conflicting_columns(pages, output_exprs)),
        *(f"{sql} AS {name}" for name, sql in output_exprs.items()),
    )


def _with_bloom_hashes(df: DataFrame, n_blocks: int) -> DataFrame:
    block_expr = f"pmod(xxhash64(canonical_url), {n_blocks}) AS block"
    return df.selectExpr("*", block_expr, "xxhash64(1, canonical_url) AS bits")


def _bit_mask_expr(word_index: int) -> str:
    return f"shiftleft(1L, INT(shiftright(bits, {6 * word_index}) & 63))"


def _longest_match_expr(rules: Sequence[UrlRule]) -> str:
    """Build SQL for the ``name`` and ``verdict`` of the longest rule matching the host and path."""
    cases = (
        f"""WHEN endswith('.' || host, {text("." + rule.host)})
            AND startswith(path, {text(rule.path)})
            THEN struct({text(rule.name)} AS name, {text(rule.verdict)} AS verdict)"""
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    null_struct = "CAST(NULL AS struct<name: string, verdict: string>)"
    return f"CASE {' '.join(cases)} END" if rules else null_struct
