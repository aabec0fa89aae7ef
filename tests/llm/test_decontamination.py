import hashlib
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from staywatch.llm import definitions, jobs
from staywatch.llm.decontamination import (
    remove_benchmark_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpora import (
    ASCII_LOWER,
    documents,
    edge_case_documents,
    generate_prose,
    read_sample_rows,
    query_multiset,
    table,
    to_multiset,
    with_conflicting_columns,
)

# Synthetic benchmark items covering long and short texts, duplicates, null IDs and texts with no words.
BENCHMARK_ITEMS = [
    (2, generate_prose(30, "first")),
    (10, generate_prose(20, "first")),
    (10, generate_prose(20, "first")),
    (3, "What is 6*7, Émile?"),
    (4, "zebra"),
    (None, generate_prose(14, "unnamed")),
    (5, None),
    (6, "?!"),
]


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )


def brute_force(rows, items):
    """Yield (doc ID, word count, matched word count, matched item IDs, contaminated) for each row."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        tokens = tokenize(text)
        for start in range(max(len(tokens) - 12, 1) if tokens else 0):
            item_ids_by_ngram[tuple(tokens[start : start + 13])].add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        tokens = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start in range(len(tokens) - length + 1):
                if (
                    ngram := tuple(tokens[start : start + length])
                ) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram] - {None}
        yield doc_id, len(tokens), len(matched_positions), tuple(
            sorted(matched_ids)
        ), 0 < len(tokens) <= 20 * len(matched_positions)


def benchmark(spark, items=BENCHMARK_ITEMS):
    return table(spark, items, item_id=pa.int64(), text=pa.string())


def make_corpus():
    texts = [
        f"{generate_prose(50, 1)} -- {generate_prose(30, 'first').replace('ka', 'KA').replace(' ', '_')}!",
        f"{generate_prose(13, 'first')} {generate_prose(247, 2)}",
        f"{generate_prose(13, 'first')} {generate_prose(248, 2)}",
        generate_prose(12, "first"),
        "WHAT is 6 7 Émile",
        "what is 6 7 émile",
        "zebra zebra, and a Zebra",
        "zebra " * 20_000,
        generate_prose(14, "unnamed"),
    ]
    return [
        *enumerate(texts),
        (0, texts[0]),
        (1, "zebra"),
        (None, "a zebra"),
        *edge_case_documents(),
    ]


def collect_results(result):
    rows = result.select(
        "doc_id", "n_words", "n_hit", "items", "contaminated"
    ).collect()
    return Counter((*row[:3], tuple(row[3]), row[4]) for row in rows)


@pytest.mark.parametrize("bound", [{}, {"max_broadcast_bytes": 4000}])
def test_matches_brute_force_with_single_or_multiple_passes(spark, bound):
    docs = with_conflicting_columns(
        documents(spark, make_corpus()), "words", "hash", "N_HIT", "id_key", "whole"
    )
    result = find_contamination(docs, benchmark(spark), **bound)
    assert collect_results(result) == Counter(
        brute_force(make_corpus(), BENCHMARK_ITEMS)
    )
    assert set(to_multiset(result, "words", "id_key", "whole")) == {
        ("words", "id_key", "whole")
    }


def test_finds_items_of_any_length_at_any_offset(spark):
    items = [
        (length, generate_prose(length, f"item {length}")) for length in range(1, 16)
    ]
    texts = [
        f"{'pad ' * left_padding}{item}{' pad' * right_padding}"
        for _, item in items
        for left_padding in range(20)
        for right_padding in (0, 1, 13)
    ]
    rows = list(enumerate(texts))
    result = find_contamination(documents(spark, rows), benchmark(spark, items))
    assert collect_results(result) == Counter(brute_force(rows, items))


def test_drops_contaminated_rows_and_preserves_clean_rows(spark):
    docs = with_conflicting_columns(
        documents(spark, make_corpus()), "contaminated", "doc"
    )
    result = drop_contaminated(docs, benchmark(spark))
    clean_rows = [
        row
        for row, overlap in zip(
            make_corpus(), brute_force(make_corpus(), BENCHMARK_ITEMS)
        )
        if not overlap[-1]
    ]
    assert result.columns == docs.columns
    assert to_multiset(result, "doc_id", "text") == Counter(clean_rows)


def test_removes_benchmark_spans_from_text(spark):
    cases = {
        "Q: what is 6*7, Émile? A: 42. (A zebra!) End": "Q: A: 42. (A End",
        "Zebra, zebra crossing zebra": "crossing ",
        "...zebra": "...",
        "No stripes.": "No stripes.",
        "": "",
        None: None,
    }
    docs = with_conflicting_columns(documents(spark, enumerate(cases)), "spans")
    result = remove_benchmark_spans(docs, benchmark(spark))
    assert result.columns == docs.columns
    assert to_multiset(result, "doc_id", "text") == Counter(enumerate(cases.values()))


def test_empty_tables(spark):
    assert find_contamination(documents(spark, []), benchmark(spark)).count() == 0
    result = find_contamination(
        documents(spark, [(1, "a zebra")]), benchmark(spark, [])
    )
    assert collect_results(result) == Counter([(1, 2, 0, (), False)])


def test_job_matches_brute_force_and_sql_on_sample_data(spark, data_dir):
    folder = data_dir / "sf0.01"
    rows = read_sample_rows(folder, "documents", "doc_id", "text")
    items = read_sample_rows(folder, "benchmark", "item_id", "text")
    expected = Counter()
    for *id_and_counts, matched_ids, contaminated in brute_force(rows, items):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, matched_ids))).encode()
        ).hexdigest()
        expected[*id_and_counts, len(matched_ids), digest, contaminated] += 1
    assert to_multiset(jobs.benchmark_overlap(spark, str(folder))) == expected
    assert query_multiset(folder, definitions.BENCHMARK_OVERLAP) == expected
    assert any(row[-1] for row in expected)
