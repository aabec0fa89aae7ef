"""Small source tables for tests. All credentials, addresses, names and malformed JSON are synthetic."""

from __future__ import annotations

import json
import random
import uuid
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from staywatch.sources.readers import source_path
from staywatch.sources.schemas import SCHEMAS

NOON = datetime(2024, 3, 1, 12)
MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}


def write_sources(base_dir: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each source. Omitted tables are empty; omitted columns are null."""
    for name, columns in SCHEMAS.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[dtype]) for column, dtype in columns.items()
        )
        path = Path(source_path(base_dir, name))
        path.mkdir(parents=True, exist_ok=True)
        arrow_table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(arrow_table, path / f"{uuid.uuid4().hex}.parquet")
    return str(base_dir)


def version(booking_ref: str | None, **overrides) -> dict:
    """Build a booking log row whose default values pass every filter."""
    defaults = {
        "booking_ts": NOON,
        "channel": "web",
        "lead_time_days": 5,
        "checkin": date(2024, 3, 6),
    }
    return {"booking_ref": booking_ref, **defaults, **overrides}


def make_fraud_case(
    booking_ref: str | None, created_date: date | None = date(2024, 4, 1)
) -> dict:
    return {"booking_ref": booking_ref, "created_date": created_date}


def make_sale(
    booking_id: str, amount: int | None, nights: int | None, nights_all: int = 0
) -> dict:
    return {
        "booking_id": booking_id,
        "gross_flag": "Gross",
        "business_unit": "B",
        "reference_date": NOON.date(),
        "gross_sales": None if amount is None else Decimal(amount),
        "room_nights": nights,
        "room_nights_all": nights_all,
    }


def make_login(
    client_key: str | None, event_ts: datetime | None, error: str, ip: str = "ip1"
) -> dict:
    return {"client_key": client_key, "ip": ip, "event_ts": event_ts, "error": error}


def edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all eight sources with low cardinality, giving many ties, nulls and near matches.

    To simulate skew, one row of each fact table is duplicated until it makes up a third of the table.
    """
    rng = random.Random(seed)
    refs = [f"{100 + i % 3}-{i}" for i in range(400)]
    sales_refs = [*refs, "900-1", "900-2"]
    boundaries = [datetime(2023, 8, 1), datetime(2024, 8, 1), datetime(2024, 10, 31)]
    # This local time does not exist in time zones that start daylight saving time that night.
    dst_gap_ts = datetime(2024, 3, 10, 2, 30)
    base_timestamps = [
        *boundaries,
        *(dst_gap_ts + day * DAY for day in (*range(-8, 22), *range(160, 168))),
    ]
    timestamps = [
        ts + offset * MICROSECOND for ts in base_timestamps for offset in (-1, 0, 0, 1)
    ]
    timestamps += [datetime.min, datetime.max]
    dates = sorted({ts.date() for ts in timestamps})
    ip_addresses = ["10.0.0.1"] * 5 + ["2001:db8::1"]
    amounts = [Decimal(cents) / 100 for cents in (0, -5000, *range(999, 90000, 1733))]
    hotel_codes = [777, 777, 778, 5_000_000_000, 779]

    def make_json_variants(*payloads: dict) -> list[str]:
        valid_docs = [
            json.dumps(payload, indent=indent)
            for payload in payloads
            for indent in (None, None, 1)
        ]
        return [*valid_docs, "", "null", "[]", valid_docs[0][:-3], valid_docs[0] + " x"]

    def make_rate_response(price, as_list=False) -> dict:
        rate = {"rates": {"paymentType": "PREPAID", "roomPrice": price}}
        return {
            "hotel": {
                "paymentDataRequired": as_list,
                "rooms": [rate] if as_list else rate,
            }
        }

    value_pools = {
        "booking_log": {
            "booking_ref": refs + refs[:5] * 20,
            "booking_ts": timestamps,
            "checkrate_ts": [None, NOON],
            "credential": ["ágora"] * 6
            + ["ÁGORA", *["beta"] * 3, "beta ", "gamma", "none"],
            "channel": ["web"] * 4 + ["Web", "api", ""],
            "client_ip": ip_addresses,
            "destination_code": ["D1", "D2", "D3", "D4", "D5", "D9"],
            "client_reference": [
                "agy1",
                " AGY",
                "Holidays-7",
                "ARASB2",
                "",
                "ñu",
                "12",
                "REF9",
            ],
            "checkin": [
                date(2024, 3, 31),
                date(2024, 4, 1),
                date(2025, 3, 1),
                date(2024, 12, 9),
            ],
            "checkout": [date(2025, 3, 2), date(2025, 3, 3)],
            "lead_time_days": [-3, 0, 1, 2, 6, 9, 11, 12, 21, 36, 90, 302, 303],
            "length_of_stay": [0, 1, 2, 7, 20],
            "hotel_code": hotel_codes,
            "request": make_json_variants(
                *(
                    {"body": {"xapplication": "web", "creationUser": user}}
                    for user in "aAbcd"
                ),
                {"body": {"xapplication": "api", "creationUser": ""}},
                {"body": {"XApplication": "api", "creationUser": None}},
            ),
            "response": make_json_variants(
                {"body": {"holder": {"name": 'A "B"', "surname": "Ü"}, "status": "OK"}},
                {"booking": {"hotel": {"currency": "EUR"}, "totalSellingRate": 120.0}},
                {"body": [], "booking": {"totalSellingRate": "1.50"}},
            ),
            "rate_response": make_json_variants(
                make_rate_response(61.25),
                make_rate_response("7.00"),
                make_rate_response(3, as_list=True),
            ),
        },
        "fraud_cases": {
            "booking_ref": [*refs[:60], "900-1", "900-2", "900-3", "900-4", "100-0 "],
            "created_date": dates,
        },
        "sales_lines": {
            "booking_id": [ref.replace("-", rng.choice("||-")) for ref in sales_refs],
            "gross_flag": ["Gross"] * 6 + ["gross", "Net"],
            "business_unit": ["B", "B", "A"],
            "reference_date": [date(2022, 12, 31), date(2023, 1, 1), *dates[:6]],
            "gross_sales": amounts,
            "room_nights": [-1, 0, 1, 1, 3],
            "room_nights_all": [0, 1, 3],
        },
        "payment_audit": {
            "booking_ref": [*refs, "900-1"],
            "amount": amounts,
            "payment_type": [
                "Credit",
                "BookNowPayLater",
                "PayWithCreditCard",
                "Voucher",
            ],
            "operation": ["Booking"] * 5 + ["BOOKING", "Refund"],
        },
        "login_events": {
            "client_key": ["7"] * 5 + ["07", "7.0", " 7", "5000000000"],
            "ip": ip_addresses,
            "event_ts": timestamps,
            "error": ["0", "0", "1", "1", "2"],
        },
        "price_stats": {
            **dict.fromkeys(
                SCHEMAS["price_stats"], [0.0, 45.5, 80.0, 210.0, float("nan")]
            ),
            "hotel_code": hotel_codes[:4],
            "arrival_month": [3, 4, 5],
            "hotel_cost_avg": [0.0, 100.0, 62.5, float("inf")],
        },
    }
    row_counts = {"booking_log": 900, "fraud_cases": 40, "price_stats": 9}
    tables = {}
    for name, column_values in value_pools.items():
        rows = [
            {
                column: (
                    None
                    if rng.random() < 0.04
                    else rng.choice(column_values.get(column, "xxxxxxy"))
                )
                for column in SCHEMAS[name]
            }
            for _ in range(row_counts.get(name, 700))
        ]
        tables[name] = rows + rows[:1] * (len(rows) // 2)
    # Add booking versions that differ in only one column, so every column is used as a tiebreaker.
    booking_log = tables["booking_log"]
    for row, column in zip(booking_log[:230], list(SCHEMAS["booking_log"])[1:] * 10):
        booking_log.append(
            {**row, column: rng.choice([None, rng.choice(booking_log[:900])[column]])}
        )
    clients = [
        ("Ágora", 7, 1),
        ("ágora", None, 9),
        ("BETA", None, 8),
        ("beta", None, None),
    ]
    clients += [("gamma", 5_000_000_000, 2), ("gamma", 5_000_000_000, 2), (None, 3, 3)]
    destinations = [("D1", "TH", "main"), ("D2", "th", "main"), ("D3", "ES", "main")]
    destinations += [
        ("D3", "AE", "allied"),
        ("D4", None, "main"),
        ("D5", "MY", "outlet"),
    ]
    for name, rows in (("client_master", clients), ("destinations", destinations)):
        tables[name] = [dict(zip(SCHEMAS[name], row)) for row in rows]
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
