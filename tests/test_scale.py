"""Test the physical plan properties that jobs rely on to scale to large, skewed tables."""

import re
from collections import Counter

from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import expr, spark_partition_id

from staywatch import Sources
from staywatch.operators import correlation, sketches
from staywatch.operators.joins import lookup_join, salted_lookup_join
from staywatch.operators.ranking import top_n_per_key
from staywatch.operators.sampling import stratified_split
from staywatch.plans import build, documents, tables
from staywatch.plans.labelling import VERSION_COLUMNS, build_labelled_columns
from staywatch.settings import DEFAULT_SETTINGS
from tests.sessions import configured, get_physical_plan

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
FULL_PLAN_CONF = {
    "spark.sql.maxMetadataStringLength": "1000",
    "spark.sql.debug.maxToStringFields": "1000",
}
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


def test_lookup_join_uses_skew_join_with_aggregated_lookup(spark):
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS x"
    )
    lookup_df = spark.range(90_000).groupBy(expr("id DIV 2 AS key")).count()
    with configured(spark, NO_BROADCAST_CONF | LOW_SKEW_THRESHOLD_CONF):
        joined_df = lookup_join(df, lookup_df, ["key"])
        expected_df = df.join(lookup_df, "key", "left")
        assert set(joined_df.collect()) == set(expected_df.collect())
    assert "skew=true" in get_physical_plan(joined_df)


def test_salted_lookup_join_matches_left_join_with_balanced_partitions(spark):
    df = spark.range(150_000).selectExpr(
        "IF(id % 3 = 0, 0, nullif(id, 1)) AS key", "id"
    )
    lookup_df = spark.range(90_000).selectExpr("nullif(id, 1) AS key", "-id AS found")
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_lookup_join(df, lookup_df, ["key"]).withColumn(
            "task", spark_partition_id()
        )
        rows = joined_df.collect()
    assert Counter(row[:3] for row in rows) == Counter(
        df.join(lookup_df, "key", "left").collect()
    )
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 5


def test_top_n_per_key_applies_partial_limit_before_shuffle(spark):
    df = spark.range(900).selectExpr("id % 2 AS key", "id")
    plan = get_physical_plan(top_n_per_key(df, ["key"], ["id"], 21))
    assert re.search(
        r"Exchange hashpartitioning\(key.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_stratified_split_does_not_shuffle(spark):
    df = spark.range(100).selectExpr("id", "id < 10 AS label")
    assert "Exchange" not in get_physical_plan(
        stratified_split(df, ["id"], "label", 20, 42)
    )


def test_json_documents_are_parsed_once_and_pruned_when_unused(spark, odd_source):
    assert (
        get_physical_plan(documents.booking_documents(spark, odd_source)).count(
            "parseJson"
        )
        == 3
    )
    plan = get_physical_plan(documents.user_first_seen(spark, odd_source))
    assert plan.count("parseJson") == 1 and "response" not in plan


def test_log_is_filtered_at_scan_and_shuffled_once_by_booking_ref(spark, odd_source):
    with configured(spark, NO_BROADCAST_CONF | FULL_PLAN_CONF):
        columns = ["booking_ref", "is_fraud", "amount", *VERSION_COLUMNS]
        plan = get_physical_plan(
            build_labelled_columns(
                Sources.at(spark, odd_source), DEFAULT_SETTINGS, columns
            )
        )
    assert (
        "LessThanOrEqual(lead_time_days,302)" in plan
        and "GreaterThanOrEqual(booking_ts" in plan
    )
    assert plan.count("parseJson") == 3 and "partial_min" in plan
    # One shuffle each for the booking log, fraud cases and payments.
    assert plan.count("Exchange hashpartitioning(booking_ref") == 3


def test_labelled_bookings_scans_and_parses_log_once_across_jobs(
    spark, odd_source, monkeypatch
):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    with configured(spark, FULL_PLAN_CONF):
        plans.append(get_physical_plan(build.labelled_bookings(spark, odd_source)))
    assert len(plans) > 2
    assert "".join(plans).count("booking_log.parquet") == 1
    assert "".join(plans).count("parseJson") == 3


def test_match_cases_prefilters_log_with_broadcast_join_before_shuffle(
    spark, odd_source
):
    with configured(spark, NO_BROADCAST_CONF | FULL_PLAN_CONF):
        plan = get_physical_plan(
            tables.match_cases(Sources.at(spark, odd_source), DEFAULT_SETTINGS)
        )
    plan_above_scan, _ = plan.split("booking_log.parquet")
    assert "BroadcastHashJoin" in plan_above_scan.split("Exchange hashpartitioning")[-1]


def test_documents_are_parsed_before_shuffle_for_version_tie_break(spark, odd_source):
    sources = Sources.at(spark, odd_source)
    unshuffled_sources = sources.replacing(booking_log=sources["booking_log"])
    with configured(spark, NO_BROADCAST_CONF | FULL_PLAN_CONF):
        plan = get_physical_plan(
            build_labelled_columns(
                unshuffled_sources,
                DEFAULT_SETTINGS,
                ["booking_ref", "client_reference"],
            )
        )
    plan_above_scan, _ = plan.split("booking_log.parquet")
    assert (
        plan_above_scan.split("Exchange hashpartitioning")[-1].count("parseJson") == 3
    )


def test_payment_columns_after_last_requested_column_are_pruned(spark, odd_source):
    def get_plan(column):
        with configured(spark, FULL_PLAN_CONF):
            return get_physical_plan(
                build_labelled_columns(
                    Sources.at(spark, odd_source), DEFAULT_SETTINGS, [column]
                )
            )

    assert "username" not in get_plan("payment_type") and "payment_type" in get_plan(
        "username"
    )


def test_correlation_shuffle_count_is_independent_of_column_count(spark):
    def get_plans(column_count):
        df = spark.range(50).selectExpr(
            *(f"id % {n + 2} AS c{n}" for n in range(column_count))
        )
        with configured(spark, NO_BROADCAST_CONF):
            methods = correlation.pearson, correlation.spearman
            return [get_physical_plan(method(df, df.columns)) for method in methods]

    narrow_plans = get_plans(2)
    wide_plans = get_plans(9)
    assert [plan.count("Exchange") for plan in wide_plans] == [
        plan.count("Exchange") for plan in narrow_plans
    ]
    _, plan_below_shuffle = wide_plans[0].split("Exchange")
    assert "Generate" not in plan_below_shuffle


def test_sketches_are_merged_in_two_levels(spark):
    df = spark.range(50).selectExpr("CAST(id AS DECIMAL(9, 2)) AS x")
    for estimate_df in (
        sketches.distinct_estimates(df),
        sketches.estimate_frequent_values(df, 0.1),
        sketches.estimate_quantiles(df, "x", [50]),
    ):
        _, _, first_level = get_physical_plan(estimate_df).split("Exchange ")
        assert first_level.startswith("hashpartitioning(_bundle")
