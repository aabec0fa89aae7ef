import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staywatch.llm import definitions, jobs, packets, signature_tree
from staywatch.llm import jaccard_join as join_module
from staywatch.llm.components import connected_components
from staywatch.llm.jaccard_join import drop_near_duplicates, jaccard_join
from staywatch.llm.signature_tree import (
    TreeLevel,
    build_bitmaps,
    leaf_order,
    find_similar_pairs,
)
from staywatch.sources.workspace import staged
from tests.llm.corpora import (
    ASCII_LOWER,
    documents,
    replace_words,
    edge_case_documents,
    generate_prose,
    read_sample_rows,
    query_multiset,
    table,
    to_multiset,
    with_conflicting_columns,
    words,
)


def shingles(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    return {
        " ".join(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    } - {""}


def is_similar(a, b, threshold_pct=80):
    intersection_size = len(a & b)
    return intersection_size > 0 and 100 * intersection_size >= threshold_pct * (
        len(a) + len(b) - intersection_size
    )


def brute_force(rows):
    """Return (doc ID, shingle count, component ID, link count) for each row by comparing all pairs."""
    shingle_sets = [shingles(text) for _, text in rows]
    components = {doc_id: {doc_id} for doc_id, _ in rows}
    link_counts = Counter()
    for a, b in combinations(
        (n for n, (doc_id, _) in enumerate(rows) if doc_id is not None), 2
    ):
        if is_similar(shingle_sets[a], shingle_sets[b]):
            link_counts.update((a, b))
            merged = components[rows[a][0]] | components[rows[b][0]]
            components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_sets[n]), min(components[doc_id]), link_counts[n])
        for n, (doc_id, _) in enumerate(rows)
    ]


def make_corpus():
    texts = [generate_prose(30 + n, n) for n in range(20)]
    texts += [
        replace_words(generate_prose(200, cluster), n % 7, (cluster, n))
        for cluster in "abc"
        for n in range(25)
    ]
    texts += [
        f"{generate_prose(150, 'common')} {generate_prose(n, n)}"
        for n in range(0, 60, 2)
    ]
    # Only adjacent windows meet the similarity threshold, so these texts form one long chain.
    chain_words = words(400, "chain")
    texts += [" ".join(chain_words[start : start + 104]) for start in range(0, 290, 10)]
    texts += ["Two Words", "two\twords", "two words too", "É a b", "é a b"]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts, -30), *edge_case_documents()]


def make_leaf_level(token_sets):
    sizes = np.array(list(map(len, token_sets)))
    bitmaps = build_bitmaps(
        np.array([token for tokens in token_sets for token in tokens]), sizes
    )
    return TreeLevel(bitmaps, np.zeros((len(token_sets), 1), np.uint64), sizes, sizes)


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=2, max_size=40),
    st.integers(1, 100),
)
def test_tree_traversal_finds_exactly_the_similar_pairs(token_sets, threshold_pct):
    leaves = make_leaf_level(token_sets)
    split_index = len(token_sets) // 3 + 1
    pairs = combinations(range(len(token_sets)), 2)
    expected = [
        (a, b)
        for a, b in pairs
        if is_similar(token_sets[a], token_sets[b], threshold_pct)
    ]
    self_join_blocks = find_similar_pairs(leaves, None, threshold_pct)
    assert (
        sorted(pair for block in self_join_blocks for pair in zip(*block)) == expected
    )
    cross_tree_blocks = find_similar_pairs(
        leaves.take(np.s_[:split_index]),
        leaves.take(np.s_[split_index:]),
        threshold_pct,
    )
    actual = sorted(
        (a, split_index + b) for block in cross_tree_blocks for a, b in zip(*block)
    )
    assert actual == [(a, b) for a, b in expected if a < split_index <= b]


def test_empty_tree_yields_no_pairs():
    leaves = make_leaf_level([{1, 2}] * 30)
    for sides in ((leaves, leaves.take(np.s_[:0])), (leaves.take(np.s_[:0]), leaves)):
        assert not any(len(a) for a, _ in find_similar_pairs(*sides, 80))


def test_tree_prunes_most_pairs_from_unrelated_clusters(monkeypatch):
    leaves = make_leaf_level(
        [{100 * (n % 128) + token for token in range(20)} for n in range(512)]
    )
    comparison_counts = []
    original_not_pruned = signature_tree._not_pruned

    def not_pruned_spy(left, right, a, b, threshold_pct):
        comparison_counts.append(len(a))
        return original_not_pruned(left, right, a, b, threshold_pct)

    monkeypatch.setattr(signature_tree, "_not_pruned", not_pruned_spy)
    blocks = find_similar_pairs(leaves.take(leaf_order(leaves)), None, 80)
    assert sum(len(a) for a, _ in blocks) == 128 * 6
    assert sum(comparison_counts) < 512 * 511 / 2 / 50


def test_matches_brute_force_with_relayed_shingles(spark, monkeypatch):
    monkeypatch.setattr(packets, "MAX_DIRECT_BUCKETS", 1)
    result = jaccard_join(documents(spark, make_corpus()), count_links=True)
    assert to_multiset(result) == Counter(brute_force(make_corpus()))


@pytest.mark.parametrize("division", [{}, {"tile_weight": 3000}])
def test_matches_brute_force_regardless_of_tiling(spark, division):
    docs = with_conflicting_columns(
        documents(spark, make_corpus()), "digest", "label", "component_id", "root"
    )
    result = jaccard_join(docs, count_links=True, **division)
    assert to_multiset(result) == Counter(brute_force(make_corpus()))


def test_components_match_brute_force_without_link_counts(spark):
    result = jaccard_join(documents(spark, make_corpus()), tile_weight=1200)
    assert to_multiset(result) == Counter(row[:3] for row in brute_force(make_corpus()))


def test_large_near_duplicate_cluster_avoids_all_pairs_tile_comparison(
    spark, monkeypatch
):
    shuffled_row_counts = []
    original_tile_pairs = join_module._tile_pairs

    def tile_pairs_spy(*args):
        shuffled_row_counts.append(
            max(to_multiset(original_tile_pairs(*args), "label").values(), default=0)
        )
        return original_tile_pairs(*args)

    monkeypatch.setattr(join_module, "_tile_pairs", tile_pairs_spy)
    rows = [(n, replace_words(generate_prose(200, "mass"), 2, n)) for n in range(1500)]
    result = jaccard_join(documents(spark, rows), tile_weight=9000)
    assert to_multiset(result, "component_id") == {(0,): 1500}
    # With 75 tiles, comparing all tile pairs would shuffle each set 75 times.
    assert sum(shuffled_row_counts) < 3 * len(rows)


def test_similarity_threshold_is_inclusive(spark):
    a, b = (words(104, seed) for seed in "ab")
    rows = [
        (1, " ".join(a)),
        (2, " ".join(a[:84])),
        (3, " ".join(b)),
        (4, " ".join(b[:83])),
    ]
    expected = [(1, 100, 1, 1), (2, 80, 1, 1), (3, 100, 3, 0), (4, 79, 4, 0)]
    assert to_multiset(
        jaccard_join(documents(spark, rows), count_links=True)
    ) == Counter(expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_prose(200, 0)
    rows = [
        (5, replace_words(text, 1, 0)),
        (3, text),
        (3, text),
        (None, text),
        (7, None),
        (8, ""),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "whole", "place", "component_id"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert to_multiset(deduplicated, "doc_id", "place") == Counter(
        (doc_id, "place") for doc_id in (3, None, 7, 8)
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).count() == 0


def test_connected_components_on_long_shuffled_path(spark):
    nodes = random.Random(1).sample(range(200), 200)
    edges = table(
        spark, [*zip(nodes, nodes[1:]), (500, 501), (7, 7)], a=pa.int64(), b=pa.int64()
    )
    expected = Counter([*((node, 0) for node in range(1, 200)), (501, 500)])
    assert to_multiset(connected_components(edges, staged)) == expected


def test_jobs_match_brute_force_and_sql_on_sample_data(spark, data_dir):
    folder = data_dir / "sf0.01"
    expected = brute_force(read_sample_rows(folder, "documents", "doc_id", "text"))
    assert to_multiset(jobs.near_duplicate_links(spark, str(folder))) == Counter(
        expected
    )
    groups = jobs.near_duplicate_groups(spark, str(folder))
    assert to_multiset(groups) == Counter(row[:3] for row in expected)
    assert to_multiset(groups) == query_multiset(
        folder, definitions.NEAR_DUPLICATE_GROUPS
    )
