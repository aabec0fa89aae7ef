import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staywatch.llm import jobs, packets
from staywatch.llm.prefix_free import PrefixFreeParser
from staywatch.llm.ragged import lengths_to_bounds
from staywatch.llm.suffix_dedup import remove_repeated_spans
from tests.llm.corpora import (
    documents,
    replace_words,
    edge_case_documents,
    generate_prose,
    read_sample_rows,
    to_multiset,
    with_conflicting_columns,
)


def brute_force(rows, min_bytes=50):
    """Yield the expected ID, size in bytes, removed spans and retained bytes for each row."""
    rows = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_rank = {}
    for _, rank, data in sorted(rows, key=lambda row: row[1]):
        for start in range(len(data) - min_bytes + 1):
            first_rank.setdefault(data[start : start + min_bytes], rank)
    for doc_id, rank, data in rows:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if first_rank[data[start : start + min_bytes]] < rank:
                removal_mask[start : start + min_bytes] = b"\1" * min_bytes
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        yield doc_id, len(data), spans, bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        )


def collect_results(result_df):
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in result_df.collect()
    )


@settings(deadline=None)
@given(
    st.lists(st.text("ab\0", max_size=70), min_size=1, max_size=5), st.integers(8, 21)
)
def test_prefix_free_parse_yields_sorted_suffixes(texts, depth):
    parser = PrefixFreeParser(depth)
    data = "".join(texts).encode()
    phrases = parser.parse(
        np.frombuffer(data, np.uint8), lengths_to_bounds(list(map(len, texts)))
    )
    phrase_indices, offsets, is_group_start = parser.suffix_order(
        parser.spell(np.frombuffer(data, np.uint8), phrases)
    )
    suffixes = [
        data[start : start + depth]
        for start in phrases.trigger[phrase_indices] - parser.reach + offsets
    ]
    expected = [
        text[start : start + depth]
        for text in texts
        for start in range(len(text) - depth + 1)
    ]
    assert suffixes == sorted(suffix.encode() for suffix in expected)
    assert list(is_group_start) == [a != b for a, b in zip(suffixes, [None, *suffixes])]


@pytest.mark.parametrize("division", [{}, {"crowded_above": 4, "segment_bytes": 3000}])
def test_matches_brute_force_regardless_of_partitioning(spark, division):
    passage = generate_prose(55, "passage")
    rows = [
        (n, f"{generate_prose(n % 30, n)} {passage} {generate_prose(n % 7, -n)}")
        for n in range(-20, 60)
    ]
    rows += [
        (100 + n, replace_words(generate_prose(300, "base"), n, n)) for n in range(10)
    ]
    rows += [
        (200, "a" * 400),
        (201, "a" * 50),
        (202, "ab" * 99),
        (203, "x" + "ba" * 40),
    ]
    rows += edge_case_documents()
    docs = with_conflicting_columns(
        documents(spark, rows), "segment", "kept", "n_bytes", "content"
    )
    assert collect_results(remove_repeated_spans(docs, **division)) == Counter(
        brute_force(rows)
    )


def test_matches_brute_force_with_relayed_packets(spark, monkeypatch):
    monkeypatch.setattr(packets, "MAX_DIRECT_BUCKETS", 1)
    rows = [
        (n, replace_words(generate_prose(300, n % 5), n, n)) for n in range(30)
    ] + edge_case_documents()
    result_df = remove_repeated_spans(documents(spark, rows), segment_bytes=3000)
    assert collect_results(result_df) == Counter(brute_force(rows))


def test_long_periodic_texts(spark):
    rows = [
        (1, "a" * 300_000 + generate_prose(30, 1)),
        (2, "b" * 99 + "a" * 200_000 + generate_prose(20, 1)),
    ]
    assert collect_results(remove_repeated_spans(documents(spark, rows))) == Counter(
        brute_force(rows)
    )


def test_removes_only_cross_document_repeats_of_at_least_min_bytes(spark):
    rows = [
        (1, "0123456789"),
        (2, "abcdefghij"),
        (3, "-01234567abcdefgh-2345678-"),
        (4, "6789abcd"),
        (5, "ssssssssssssssssssss"),
    ]
    result_df = remove_repeated_spans(
        documents(spark, rows).coalesce(1).sort("doc_id"), min_bytes=8
    )
    changed_rows = [row for row in collect_results(result_df) if row[2]]
    assert changed_rows == [(3, 26, ((1, 17),), b"--2345678-")]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, generate_prose(50, 1))]])
def test_corpora_without_repeats(spark, rows):
    assert collect_results(remove_repeated_spans(documents(spark, rows))) == Counter(
        brute_force(rows)
    )


def test_repeated_passages_job_on_sample_data(spark, data_dir):
    sample_dir = data_dir / "sf0.01"
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = Counter(
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in brute_force(rows)
    )
    assert to_multiset(jobs.repeated_passages(spark, str(sample_dir))) == expected
