from datetime import datetime

from staywatch.operators import encoding
from staywatch.operators.frames import value_counts
from staywatch.plans.preparation import one_hot_fitted_levels
from tests.samples import version, write_sources


def make_category_df(spark, *values):
    return spark.createDataFrame(list(enumerate(values)), "id int, kind string")


def test_one_hot_encodes_unseen_values_as_all_zeros(spark):
    levels = encoding.fit_levels(
        make_category_df(spark, "b", "it's \\ ${x}", "B", None, "b"), "kind"
    )
    assert levels == ["B", "b", "it's \\ ${x}"]
    df = make_category_df(spark, levels[2], "new", None)
    encoded_df = encoding.one_hot(df, "kind", dict(zip(levels, "xyz")))
    assert encoded_df.collect() == [(0, 0, 0, 1), (1, 0, 0, 0), (2, 0, 0, 0)]
    for train_df, expected in (
        (make_category_df(spark, *levels, None), [0, 0, 1]),
        (make_category_df(spark), []),
    ):
        actual = dict(
            encoding.with_indicators(df, "kind", train_df).drop("kind").collect()
        )
        assert actual == {0: expected, 1: [0] * len(expected), 2: [0] * len(expected)}


def test_one_hot_keeps_all_levels_of_high_cardinality_column(spark, tmp_path):
    levels = [f"{n:05d}" for n in range(10_050)]
    assert encoding.fit_levels(make_category_df(spark, *levels), "kind") == levels
    log_rows = [version(level, channel=level) for level in levels]
    log_rows.append(version("late", channel="new", booking_ts=datetime(2025, 1, 1)))
    encoded_df = one_hot_fitted_levels(
        spark, write_sources(tmp_path, booking_log=log_rows)
    )
    indicator_exprs = "size(indicators)", "array_position(indicators, 1)"
    actual_df = encoded_df.selectExpr("level", *indicator_exprs, "unseen")
    expected = [
        (level, len(levels), position, False)
        for position, level in enumerate(levels, 1)
    ]
    assert sorted(actual_df.collect()) == [*expected, ("new", len(levels), 0, True)]


def test_label_encoding_orders_by_code_point_with_nulls_last(spark):
    df = make_category_df(spark, "é", None, "a", "Z", "a")
    assert dict(encoding.label_encode(df, ["kind"]).collect()) == {
        0: 2,
        1: 3,
        2: 1,
        3: 0,
        4: 1,
    }
    codes = encoding.fit_codes(value_counts(df, ["kind"]))
    new_encoded_df = encoding.label_encode(
        make_category_df(spark, "a", "new"), ["kind"], codes
    )
    assert dict(new_encoded_df.collect()) == {0: 1, 1: None}


def test_missing_values_are_imputed_from_training_rows_only(spark):
    train_rows = [(True, 1.0, "b", None), (True, 2.0, "a", None)]
    df = spark.createDataFrame(
        [*train_rows, (False, 90.0, "b", "x"), (False, None, None, None)],
        "train boolean, number double, kind string, unknown string",
    )
    fill_values = encoding.fit_fill_values(
        df.filter("train"), ["number"], ["kind", "unknown"]
    )
    assert fill_values == {"number": 1.5, "kind": "a"}
    assert encoding.fill_missing(df, fill_values).collect()[-1] == (
        False,
        1.5,
        "a",
        None,
        2,
    )
