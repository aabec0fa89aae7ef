from collections import Counter

import numpy as np
import pytest

from staywatch.operators import sampling
from staywatch.plans import preparation

KEY = ["id"]


def make_labelled_df(spark, positives, negatives):
    return spark.range(positives + negatives).selectExpr(
        "id", f"id < {positives} AS label"
    )


def ids(df):
    return {row.id for row in df.collect()}


@pytest.mark.parametrize(
    ("positives", "negatives", "expected"),
    [
        (10, 90, (2, 18)),
        (37, 964, (7, 194)),
        (1, 1, (1, 0)),
        (0, 6, (0, 2)),
        (0, 0, (0, 0)),
    ],
)
def test_split_sizes_are_exact(spark, positives, negatives, expected):
    split_df = sampling.stratified_split(
        make_labelled_df(spark, positives, negatives), KEY, "label", 20, 42
    )
    counts = Counter((row.split, row.label) for row in split_df.collect())
    assert (counts["test", True], counts["test", False]) == expected
    assert counts.total() == positives + negatives


def test_split_depends_on_seed_but_not_on_partitioning(spark):
    def get_holdout_ids(df, seed):
        return ids(
            sampling.stratified_split(df, KEY, "label", 20, seed).where(
                "split = 'test'"
            )
        )

    df = make_labelled_df(spark, 200, 4800)
    holdout_ids = get_holdout_ids(df, 42)
    assert (
        get_holdout_ids(
            df.repartition(3).sortWithinPartitions("id", ascending=False), 42
        )
        == holdout_ids
    )
    assert len(holdout_ids & get_holdout_ids(df, 43)) == pytest.approx(200, abs=50)
    assert len(
        holdout_ids & ids(sampling.stratified_sample(df, KEY, "label", 20, 42))
    ) == (pytest.approx(200, abs=50))
    assert np.mean(list(holdout_ids)) == pytest.approx(2500, abs=170)


def test_split_rejects_duplicate_keys_at_cutoff(spark):
    df = spark.range(50).selectExpr("1 AS id", "false AS label")
    with pytest.raises(ValueError, match="same id"):
        sampling.stratified_split(df, KEY, "label", 20, 42)
    indexed_df = sampling.with_duplicate_index(df, KEY)
    split_df = sampling.stratified_split(indexed_df, ["id", "copy"], "label", 20, 42)
    assert split_df.where("split = 'test'").count() == 10


@pytest.mark.parametrize(
    ("positives", "negatives"), [(27, 988), (3, 9), (9, 0), (20, 41)]
)
def test_fold_sizes_differ_by_at_most_one(spark, positives, negatives):
    folds_df = sampling.stratified_folds(
        make_labelled_df(spark, positives, negatives), KEY, "label", 10, 1
    )
    counts = Counter((row.fold, row.label) for row in folds_df.collect())
    for classes in ([True], [False], [True, False]):
        sizes = [sum(counts[fold, label] for label in classes) for fold in range(10)]
        assert max(sizes) - min(sizes) <= 1
    assert sum(sizes) == positives + negatives


def test_downsampling_keeps_every_positive_row(spark):
    for negatives in (12, 20):
        sampled_ids = ids(
            sampling.downsample(
                make_labelled_df(spark, 3, negatives), KEY, "label", 4, 42
            )
        )
        assert len(sampled_ids) == 15 and sampled_ids >= {0, 1, 2}
    assert (
        ids(sampling.downsample(make_labelled_df(spark, 0, 5), KEY, "label", 4, 42))
        == set()
    )


def test_downsampling_with_too_few_negative_rows(spark):
    df = make_labelled_df(spark, 3, 11)
    with pytest.raises(sampling.TooFewRowsError, match="only 11"):
        sampling.downsample(df, KEY, "label", 4, 42)
    assert sampling.downsample(df, KEY, "label", 4, 42, strict=False).count() == 14


def test_sampling_jobs_cover_all_bookings(spark, odd_source):
    split = preparation.stratified_split(spark, odd_source).toPandas()
    row_count = len(split)
    fraud_count = split.is_fraud.sum()
    assert split.booking_ref.is_unique and (split.split == "test").sum() == -(
        -row_count // 5
    )
    folds = preparation.stratified_folds(spark, odd_source).toPandas()
    assert sorted(folds.booking_ref) == sorted(split.booking_ref)
    assert set(folds.fold) == set(range(10))
    samples = preparation.stratified_subsample(spark, odd_source).toPandas()
    for percent in (10, 30):
        sample = samples[samples.keep_percent == percent]
        assert sample.booking_ref.nunique() == len(sample) == row_count * percent // 100
        assert sample.is_fraud.sum() == int(len(sample) * fraud_count / row_count + 0.5)


def test_sorted_and_shuffled_positions(spark, odd_source, tiny_slices):
    bookings = preparation.sorted_and_shuffled_bookings(spark, odd_source).toPandas()
    positions = list(range(1, len(bookings) + 1))
    assert (
        bookings.sort_values(["is_fraud", "booking_ref"]).sorted_position.tolist()
        == positions
    )
    assert sorted(bookings.shuffled_position) == positions
    assert abs(bookings.sorted_position.corr(bookings.shuffled_position)) < 0.2
