import itertools
import random
from decimal import Decimal

import pytest
from pyspark.sql.functions import spark_partition_id

from staywatch.operators.ranking import top_n_per_key, rank_by
from staywatch.operators.running import with_row_number, running
from tests.samples import MICROSECOND, NOON
from tests.sessions import configured

pytestmark = pytest.mark.usefixtures("tiny_slices")


@pytest.mark.parametrize("aggregate", [sum, min, max])
def test_running_aggregates_match_python_reference(spark, aggregate):
    rng = random.Random(1)
    keys = ["hot"] * 5 + [None] * 3 + ["a", "b", "it's \\ \U0001f9f3"]
    rows = [
        (rng.choice(keys), NOON + i * MICROSECOND, rng.choice([None, *range(-50, 50)]))
        for i in rng.sample(range(600), 600)
    ]
    expected = {}
    for key, timestamp, _ in rows:
        window_values = [
            v for k, t, v in rows if k == key and t <= timestamp and v is not None
        ]
        expected[timestamp] = aggregate(window_values) if window_values else None
    df = spark.createDataFrame(rows, "key string, at timestamp_ntz, value int")
    result_df = running(df, ["key"], ["at"], {"total": "value"}, aggregate.__name__)
    assert result_df.columns == ["key", "at", "value", "total"]
    assert {row.at: row.total for row in result_df.collect()} == expected


def test_duplicate_rows_are_numbered_without_gaps(spark):
    df = spark.range(500).selectExpr("'same' AS key", "1 AS value")
    row_numbers = [
        row.n for row in with_row_number(df, ["key"], ["value"], "n", start=0).collect()
    ]
    assert sorted(row_numbers) == list(range(500))


@pytest.mark.parametrize(
    ("kind", "ascending"),
    [
        (
            "double",
            [
                None,
                float("-inf"),
                -1e-300,
                0.1,
                0.1 + 2e-17,
                float("inf"),
                float("nan"),
            ],
        ),
        ("string", [None, "", " ", '"', "Z", "a", "￿", "\U0001f9f3"]),
        ("decimal(18,2)", [Decimal(10**17 + cents) / 100 for cents in range(5)]),
    ],
)
def test_edge_case_values_preserve_sort_order_across_slices(spark, kind, ascending):
    rows = list(itertools.chain(*[list(enumerate(ascending))] * 10))
    numbered_df = with_row_number(
        spark.createDataFrame(rows, f"place int, v {kind}"), [], ["v"], "n"
    )
    assert all((row.n - 1) // 10 == row.place for row in numbered_df.collect())


def test_duplicate_rows_of_skewed_key_are_spread_across_partitions(spark):
    df = spark.range(30_000).selectExpr("IF(id < 10000, -1, id) AS key", "0 AS at")
    conf = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    with configured(spark, conf):
        numbered_df = with_row_number(df, ["key"], ["at"], "n").filter("n > 0")
        partition_counts = numbered_df.groupBy(spark_partition_id()).count().collect()
    assert sum(row["count"] for row in partition_counts) == 30_000
    assert max(row["count"] for row in partition_counts) < 3_000


def test_row_number_handles_empty_input(spark):
    assert with_row_number(spark.range(0), [], ["id"], "n").collect() == []


def test_running_rejects_unsupported_aggregate(spark):
    with pytest.raises(ValueError, match="avg"):
        running(spark.range(1), [], ["id"], {"mean": "id"}, "avg")


def test_top_n_per_key_sorts_nulls_last(spark):
    df = spark.createDataFrame(
        [(None, 2), (None, None), (None, 1), (1, None)], "k int, v int"
    )
    assert set(top_n_per_key(df, ["k"], ["v DESC"], 2, rank="r").collect()) == {
        (None, 2, 1),
        (None, 1, 2),
        (1, None, 1),
    }


def test_ranking_breaks_ties_by_name(spark):
    df = spark.createDataFrame(zip("cba0", [0.9, 0.5, 0.5, None]), "m string, x double")
    assert dict(rank_by(df, "x", "m").drop("x").collect()) == {
        "c": 1,
        "a": 2,
        "b": 3,
        "0": 4,
    }
