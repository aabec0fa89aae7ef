"""Streaming jobs that score feature rows as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staywatch.models.families import Forest
from staywatch.models.fitting import FEATURES, KEY
from staywatch.models.registry import StoredModel
from staywatch.operators.joins import disable_broadcast
from staywatch.plans.examples import is_recent_sql, load_examples, to_stored_model
from staywatch.settings import DEFAULT_SETTINGS, Settings
from staywatch.sources.files import Location
from staywatch.sources.readers import stream_files
from staywatch.sources.store import TableStore
from staywatch.streaming.sinks import (
    append_batch_idempotently,
    process_available_batches,
)

STREAM_MODEL = "stream_model"
INPUT_FOLDER = "arriving_features"
SCORES_TABLE = "stream_scores"

ENCODED_SCHEMA = """
    booking_ref string, booking_ts timestamp_ntz, lead_time_days bigint, length_of_stay bigint,
    risky_agency boolean, failed_logins_24h bigint, risky_destination boolean, adr double,
    price_gap_month double, price_gap_year double, price_gap_cluster double, is_fraud boolean,
    pay_missing int, pay_later int, pay_credit int, pay_card int
"""


def score_feature_stream(
    store: TableStore, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score new encoded feature files in ``folder`` with the stored model, exactly once per row."""
    model = StoredModel.load(store, STREAM_MODEL)
    scores = model.score(stream_files(store.spark, folder, ENCODED_SCHEMA)).selectExpr(
        "booking_ref",
        "booking_ts",
        "is_fraud",
        "score",
        f"score > {settings.alert_threshold!r}D AS alert",
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch_idempotently(store, SCORES_TABLE, batch_df, batch_id)

    process_available_batches(scores, store, SCORES_TABLE, write_batch)
    return store.read(SCORES_TABLE)


def stream_forest_scores(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    forest: Forest = Forest(),
) -> DataFrame:
    """Stream recent feature rows through a random forest trained on earlier rows and flag alerts.

    The model is trained once per target. Each run appends only new rows to the input folder, so
    every row is scored once, using its feature values from when it was first seen.
    """
    store = TableStore.for_run(spark, target)
    examples = load_examples(spark, source, settings)
    if store.manifest(STREAM_MODEL) is None:
        classifier = forest.fit(
            examples.filter(f"NOT {is_recent_sql(settings)}"), settings.seed
        )
        to_stored_model(classifier).save(store, STREAM_MODEL)
    input_path = f"{store.root}/{INPUT_FOLDER}"
    new_examples = examples.filter(is_recent_sql(settings)).drop(FEATURES)
    if Location(spark, input_path).exists():
        new_examples = new_examples.join(
            disable_broadcast(
                spark.read.schema(new_examples.schema).parquet(input_path)
            ),
            KEY,
            "left_anti",
        )
    new_examples.write.mode("append").parquet(input_path)
    return score_feature_stream(store, input_path, settings)
