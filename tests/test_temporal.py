import random

from staywatch.operators.temporal import (
    with_counts_as_of,
    cumulative_active_days,
    trailing_count,
)
from tests.samples import DAY, HOUR, MICROSECOND, NOON
from tests.sessions import get_physical_plan


def generate_random_events(seed, count):
    rng = random.Random(seed)
    timestamps = [
        NOON + 12 * n * HOUR + offset * MICROSECOND
        for n in range(9)
        for offset in (-1, 0, 1)
    ]
    choices = [[*"aaaabc", None], [*"xxy", None], [*timestamps, None]]
    return [tuple(map(rng.choice, choices)) for _ in range(count)]


ROWS = [*generate_random_events(1, 300), ("no events", "x", NOON)]
EVENTS = generate_random_events(2, 150)


def as_of_counts(spark):
    schema = "key string, place string, at timestamp_ntz"
    events_df = spark.createDataFrame(EVENTS, schema)
    return with_counts_as_of(
        spark.createDataFrame(ROWS, schema),
        "at",
        days=cumulative_active_days(events_df, ["key", "place"], "at"),
        days_with_nulls=cumulative_active_days(
            events_df, ["key", "place"], "at", nulls_match=True
        ),
        recent=trailing_count(events_df, ["key"], "at", DAY),
    )


def test_as_of_counts_match_brute_force_counts(spark, tiny_slices):
    result = as_of_counts(spark).collect()
    assert len(result) == len(ROWS)
    for row in result:
        events_for_key = [
            (place, ts) for key, place, ts in EVENTS if key == row.key and ts
        ]
        events_as_of = [
            (place, ts) for place, ts in events_for_key if row.at and ts <= row.at
        ]
        active_days = len(
            {ts.date() for place, ts in events_as_of if place == row.place}
        )
        assert row.days_with_nulls == active_days
        assert row.days == (active_days if row.key and row.place else 0)
        assert row.recent == sum(
            bool(row.key) and ts >= row.at - DAY for _, ts in events_as_of
        )


def test_as_of_counts_share_one_shuffle(spark):
    assert get_physical_plan(as_of_counts(spark)).count("Exchange") == 1
