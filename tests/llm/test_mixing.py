import math
from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pytest

from staywatch.llm import jobs, mixing
from staywatch.llm.mixing import (
    OTHERS,
    MixConfig,
    mix_documents,
    build_period_schedule,
    schedule_documents,
    to_integer_quotas,
)
from tests.llm.corpora import (
    edge_case_documents,
    table,
    to_multiset,
    with_conflicting_columns,
)


def documents(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string())


def make_documents_by_source(spark, **counts):
    """Create the given number of ten-character documents for each source."""
    sources = [source for source, count in counts.items() for _ in range(count)]
    return documents(
        spark, [(n, f"{n:010d}", source) for n, source in enumerate(sources)]
    )


def assert_proportional_order(source_order, weights):
    counts = Counter()
    for length, source in enumerate(source_order, 1):
        counts[source] += 1
        for name, weight in weights.items():
            assert (
                abs(counts[name] - Fraction(weight * length, sum(weights.values()))) < 1
            )


@pytest.mark.parametrize(
    "quotas", [[1], [50] + [1] * 50, [7, 0, 11, 13, 2], [2000, 1999, 97]]
)
def test_each_source_stays_within_one_block_of_target_share(spark, quotas):
    phases = build_period_schedule(spark, quotas).orderBy("phase").collect()
    assert [row.phase for row in phases] == list(range(sum(quotas)))
    assert_proportional_order([row.stream for row in phases], dict(enumerate(quotas)))


def test_converts_weights_to_integer_quotas():
    assert to_integer_quotas([0.5, 0.3, 0.2, 0]) == [5, 3, 2, 0]
    assert to_integer_quotas([1, 1e-9]) == [mixing.MAX_PERIOD, 1]
    for weights in ([], [0], [-1, 2], [float("nan")]):
        with pytest.raises(ValueError):
            to_integer_quotas(weights)


def test_mix_follows_weights_until_a_source_is_exhausted(spark):
    weights = {"a": 5, "b": 3, "c": 2}
    docs = make_documents_by_source(spark, a=400, b=30, c=90, unlisted=5)
    rows = schedule_documents(docs, MixConfig(weights, block_chars=10)).collect()
    assert len(rows) == 525
    selected = sorted((row for row in rows if row.selected), key=lambda row: row.slot)
    assert [row.slot for row in selected] == list(range(100))
    assert all(
        row.release <= row.slot < row.deadline for row in rows if row.source in weights
    )
    assert all(row.slot is None for row in rows if row.source == "unlisted")
    assert_proportional_order([row.source for row in selected], weights)

    mixed_df = mix_documents(docs.repartition(7), MixConfig(weights, block_chars=10))
    assert [row.doc_id for row in mixed_df.collect()] == [
        row.doc_id for row in selected
    ]


def test_small_source_is_upsampled_and_unlisted_sources_share_a_weight(spark):
    config = MixConfig(
        {"a": 1, OTHERS: 1}, total_chars=500, max_epochs=3, block_chars=10
    )
    rows = mix_documents(
        make_documents_by_source(spark, a=10, b=50, c=50), config
    ).collect()
    assert_proportional_order([row.source == "a" for row in rows], {True: 1, False: 1})
    assert len(rows) == 50
    assert Counter(Counter(row.doc_id for row in rows).values()) == {1: 25, 2: 5, 3: 5}


def test_default_weights_downsample_only_oversized_sources(spark, tiny_slices):
    docs = make_documents_by_source(spark, hot=1600, **dict.fromkeys("abcd", 100))
    counts = to_multiset(mix_documents(docs, MixConfig(block_chars=10)), "source")
    assert 800 <= counts.pop(("hot",)) <= 805 and set(counts.values()) == {100}


def test_default_weights_fully_retain_sources_smaller_than_a_block(spark):
    small_counts = {f"small{n}": 211 + 37 * n for n in range(8)} | {"tiny": 1}
    counts = to_multiset(
        mix_documents(make_documents_by_source(spark, hot=9001, **small_counts)),
        "source",
    )
    damped_count = math.sqrt(9001 * (9001 + sum(small_counts.values())) / 10)
    assert 0 <= counts.pop(("hot",)) - damped_count < 2 * mixing.BLOCK_CHARS / 10
    assert counts == {(source,): count for source, count in small_counts.items()}


def test_weight_below_period_resolution_gets_target_share(spark):
    config = MixConfig({"a": 0.99995, "b": 0.00005}, total_chars=10**7)
    scheduled_df = schedule_documents(
        make_documents_by_source(spark, a=10, b=1000), config
    )
    selected = scheduled_df.filter("selected AND source = 'b'").collect()
    assert abs(10 * len(selected) - 500) < selected[0].block_chars < 500


@pytest.mark.parametrize("spread", [1, 23])
def test_per_source_shares_and_deadlines_hold_for_1000_sources(
    spark, tiny_slices, spread
):
    counts = {f"site{n}": 4 + n % spread for n in range(998)} | {None: 4}
    counts["hot"] = sum(counts.values()) // 2
    docs = documents(
        spark, [(n, f"{n:010d}", s) for n, s in enumerate(Counter(counts).elements())]
    )
    rows = (
        schedule_documents(docs, MixConfig(block_chars=10))
        .orderBy("slot", "block_offset")
        .collect()
    )
    mean = sum(counts.values()) / len(counts)
    weights = {
        source: min(count, math.sqrt(count * mean)) for source, count in counts.items()
    }
    total_weight = sum(weights.values())

    scheduled_counts = Counter()
    selected_counts = Counter()
    block_by_slot = {}
    for row in rows:
        share = Fraction(row.slot_share).limit_denominator(10**7)
        assert math.isclose(row.target_share, weights[row.source] / total_weight)
        assert (
            row.block * row.block_chars + row.block_offset
            == 10 * scheduled_counts[row.source]
        )
        assert row.release == math.floor(row.block / share) <= row.slot
        assert row.deadline == math.ceil((row.block + 1) / share) > row.slot
        assert block_by_slot.setdefault(row.slot, (row.source, row.block)) == (
            row.source,
            row.block,
        )
        scheduled_counts[row.source] += 1
        selected_counts[row.source] += row.selected
    assert scheduled_counts == counts
    assert math.isclose(sum({row.source: row.slot_share for row in rows}.values()), 1)
    assert all(
        selected_counts[source] == count
        for source, count in counts.items()
        if count <= mean
    )
    # Ten-character blocks are rounded up by at most one character, and the last block is selected in full.
    assert weights["hot"] <= selected_counts["hot"] < 1.1 * weights["hot"] + 2


def test_schedules_all_edge_case_rows(spark):
    rows = [
        (doc_id, text, None if text is None else "a")
        for doc_id, text in edge_case_documents()
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "slot", "size", "doc", "id_key", "selected"
    )
    select_all_config = MixConfig({"a": 1, None: 1}, total_chars=10**7)
    scheduled_df = schedule_documents(docs, select_all_config).filter(
        "selected AND slot >= 0"
    )
    assert to_multiset(scheduled_df, "doc_id", "text", "source") == Counter(rows)
    assert to_multiset(mix_documents(docs, select_all_config)) == to_multiset(docs)


def test_empty_input_returns_no_rows(spark):
    assert schedule_documents(documents(spark, [])).count() == 0


def test_source_schedule_job_assigns_contiguous_offsets_per_source(spark, data_dir):
    scheduled_df = jobs.source_schedule(spark, str(data_dir / "sf0.01")).orderBy(
        "slot", "block_offset"
    )
    source_offsets = Counter()
    for row in scheduled_df.collect():
        assert (
            row.block * row.block_chars + row.block_offset == source_offsets[row.source]
        )
        assert abs(row.block - row.slot * row.slot_share) < 1
        assert (
            abs(
                row.block_chars - mixing.BLOCK_CHARS * row.target_share / row.slot_share
            )
            < 1
        )
        source_offsets[row.source] += max(row.n_chars, 1)
    assert scheduled_df.count() == 1000
