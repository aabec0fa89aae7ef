"""Average daily rate (ADR) per booking and its deviation from hotel price baselines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from staywatch.functions.expressions import safe_divide, text
from staywatch.functions.scalars import relative_difference
from staywatch.operators.joins import lookup_join, salted_lookup_join
from staywatch.settings import DEFAULT_SETTINGS, GROSS_LINE, HOTEL_BEDS_UNIT, Settings
from staywatch.sources.readers import Sources

IS_GROSS = f"gross_flag = {text(GROSS_LINE)}"
IS_HOTEL_SALE = f"{IS_GROSS} AND business_unit = {text(HOTEL_BEDS_UNIT)}"

# Maps each price gap column to its baseline column.
PRICE_GAPS = {
    "price_gap_month": "hotel_cost_avg",
    "price_gap_year": "hotel_cost_avg_year",
    "price_gap_cluster": "cluster_cost_avg",
}


def get_sales_with_booking_ref(sales: DataFrame) -> DataFrame:
    """Return sales lines that have a booking ID, adding ``booking_ref`` in the log's format."""
    booking_sales = sales.filter("booking_id IS NOT NULL")
    return booking_sales.selectExpr("*", "replace(booking_id, '|', '-') AS booking_ref")


def daily_rates(sales: DataFrame, settings: Settings) -> DataFrame:
    """Compute the gross line count, sales, room nights and ``adr`` per booking. Supports streaming.

    A fully cancelled booking has zero net nights, so its nights before cancellation are used.
    """
    return (
        get_sales_with_booking_ref(sales)
        .filter(f"{IS_GROSS} AND reference_date >= DATE '{settings.sales_start}'")
        .groupBy("booking_ref")
        .agg(
            expr("count(*) AS line_count"),
            expr("sum(gross_sales) AS gross_sales"),
            expr(
                "IF(sum(room_nights) = 0, sum(room_nights_all), sum(room_nights)) AS nights"
            ),
        )
        .withColumn("adr", expr(safe_divide("gross_sales", "nights")))
    )


def compute_booking_rates(sources: Sources, settings: Settings) -> DataFrame:
    """Return ``booking_ref`` and ``adr`` for each booking with gross sales lines."""
    return daily_rates(sources["sales_lines"], settings).selectExpr(
        "booking_ref", "adr"
    )


def with_price_gaps(stays: DataFrame, sources: Sources) -> DataFrame:
    """Add ``has_baseline`` and the relative ``adr`` gaps, with one row per stay and distinct baseline.

    A null ``adr`` yields gaps of 0, whereas an actual rate of 0 yields gaps of -1.
    """
    baselines = (
        sources["price_stats"]
        .distinct()
        .selectExpr(
            "hotel_code",
            "arrival_month AS checkin_month",
            "true AS has_baseline",
            *PRICE_GAPS.values(),
        )
    )
    return (
        lookup_join(stays, baselines, ["hotel_code", "checkin_month"])
        .withColumn("has_baseline", expr("has_baseline IS NOT NULL"))
        .withColumns(
            {
                gap: relative_difference("adr", baseline)
                for gap, baseline in PRICE_GAPS.items()
            }
        )
        .drop(*PRICE_GAPS.values())
    )


def _get_stays(sources: Sources) -> DataFrame:
    versions = sources["booking_log"].filter("booking_ref IS NOT NULL")
    return versions.selectExpr(
        "booking_ref", "hotel_code", "month(checkin) AS checkin_month"
    ).distinct()


def booking_daily_rate(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each booking's average daily rate from its gross sales lines."""
    return daily_rates(Sources.at(spark, source)["sales_lines"], settings).drop(
        "line_count"
    )


def price_gaps(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare every stay's daily rate with its hotel's monthly, yearly and peer-group means."""
    sources = Sources.at(spark, source)
    stay_rates = salted_lookup_join(
        _get_stays(sources), compute_booking_rates(sources, settings), ["booking_ref"]
    )
    return with_price_gaps(stay_rates, sources)


def hotel_price_baselines(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Recompute each hotel's monthly and yearly price baselines from the booked daily rates."""
    sources = Sources.at(spark, source)
    rates = compute_booking_rates(sources, settings).filter("adr > 0")
    monthly_stats = (
        salted_lookup_join(
            _get_stays(sources).dropna(), rates, ["booking_ref"], "inner"
        )
        .groupBy("hotel_code", expr("checkin_month AS arrival_month"))
        .agg(
            expr("count(*) AS stays"),
            expr("max(adr) AS hotel_cost_max"),
            expr("avg(adr) AS hotel_cost_avg"),
            expr("var_pop(adr) * count(*) AS squares"),
        )
    )
    # Roll up yearly statistics from each hotel's twelve monthly aggregates instead of its stays.
    hotel_window = "OVER (PARTITION BY hotel_code)"
    between_month_squares = "stays * pow(hotel_cost_avg - hotel_cost_avg_year, 2)"
    pooled_stats = monthly_stats.selectExpr(
        "*",
        f"sum(stays) {hotel_window} AS stays_year",
        f"max(hotel_cost_max) {hotel_window} AS hotel_cost_max_year",
        f"sum(stays * hotel_cost_avg) {hotel_window} / sum(stays) {hotel_window} AS hotel_cost_avg_year",
    ).selectExpr(
        "*", f"sum(squares + {between_month_squares}) {hotel_window} AS squares_year"
    )
    return pooled_stats.select(
        "hotel_code",
        "arrival_month",
        "stays",
        "hotel_cost_max",
        "hotel_cost_avg",
        _sample_stddev("squares", "stays").alias("hotel_cost_dev"),
        "hotel_cost_max_year",
        "hotel_cost_avg_year",
        _sample_stddev("squares_year", "stays_year").alias("hotel_cost_dev_year"),
    )


def _sample_stddev(sum_squares_column: str, count_column: str) -> Column:
    """Compute the sample standard deviation from the sum of squared deviations.

    Results below 1e-6 are treated as floating-point error and set to 0.
    """
    stddev_expr = f"sqrt(try_divide({sum_squares_column}, {count_column} - 1))"
    return expr(f"IF({stddev_expr} < 1e-6, 0D, {stddev_expr})")
