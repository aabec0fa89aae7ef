"""Declared schemas of the eight raw sources. All columns are nullable."""

from __future__ import annotations

from pyspark.sql import DataFrame

SCHEMAS: dict[str, dict[str, str]] = {
    "booking_log": {
        "booking_ref": "string",
        "booking_ts": "timestamp_ntz",
        "checkrate_ts": "timestamp_ntz",
        "credential": "string",
        "channel": "string",
        "client_ip": "string",
        "destination_code": "string",
        "client_reference": "string",
        "checkin": "date",
        "checkout": "date",
        "lead_time_days": "bigint",
        "length_of_stay": "bigint",
        "hotel_code": "bigint",
        "request": "string",
        "response": "string",
        "rate_response": "string",
        "rate_class": "string",
        "product_type": "string",
        "client_ip_country": "string",
        "source_market": "string",
        "search_type": "string",
        "modification_flag": "string",
        "interface": "string",
        "confirmation_state": "string",
    },
    "fraud_cases": {"booking_ref": "string", "created_date": "date"},
    "sales_lines": {
        "booking_id": "string",
        "gross_flag": "string",
        "business_unit": "string",
        "reference_date": "date",
        "gross_sales": "decimal(18,2)",
        "room_nights": "bigint",
        "room_nights_all": "bigint",
    },
    "payment_audit": {
        "booking_ref": "string",
        "operator_id": "string",
        "username": "string",
        "amount": "decimal(18,2)",
        "currency": "string",
        "payment_type": "string",
        "operation": "string",
    },
    "client_master": {
        "credential": "string",
        "main_client_id": "bigint",
        "client_id": "bigint",
    },
    "login_events": {
        "client_key": "string",
        "ip": "string",
        "event_ts": "timestamp_ntz",
        "error": "string",
    },
    "price_stats": {
        "hotel_code": "bigint",
        "arrival_month": "int",
        "hotel_cost_max": "double",
        "hotel_cost_avg": "double",
        "hotel_cost_dev": "double",
        "hotel_cost_max_year": "double",
        "hotel_cost_avg_year": "double",
        "hotel_cost_dev_year": "double",
        "cluster_cost_max": "double",
        "cluster_cost_avg": "double",
        "cluster_cost_dev": "double",
    },
    "destinations": {
        "destination_id": "string",
        "country_code": "string",
        "company": "string",
    },
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from a source or has the wrong data type."""


def schema_ddl(source: str) -> str:
    """Return the declared schema of a source as a DDL string."""
    return ", ".join(f"{column} {dtype}" for column, dtype in SCHEMAS[source].items())


def conform_to_schema(
    df: DataFrame, source: str, file_path: str | None = None
) -> DataFrame:
    """Select the declared columns case-insensitively, or raise an error listing all mismatches."""
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    errors = [
        (
            f"{column} is {actual_types[column]}, not {dtype}"
            if column in actual_types
            else f"{column} is missing"
        )
        for column, dtype in SCHEMAS[source].items()
        if actual_types.get(column) != dtype
    ]
    if errors:
        raise SchemaError(
            f"{source}: {'; '.join(errors)}" + (f" in {file_path}" if file_path else "")
        )
    expected_columns = list(SCHEMAS[source])
    if df.columns == expected_columns:
        return df
    return df.selectExpr(*(f"{column} AS {column}" for column in expected_columns))
