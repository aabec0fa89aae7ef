"""Incrementally update the stored labelled table without a full rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from staywatch.functions.expressions import listed, text
from staywatch.operators.frames import union_all
from staywatch.operators.joins import (
    disable_broadcast,
    lookup_join,
    with_membership_flag,
    with_approx_membership_flag,
)
from staywatch.plans.bookings import get_client_accounts
from staywatch.plans.documents import (
    get_versions_with_creation_user,
    get_user_first_seen,
)
from staywatch.plans.labelling import LABELLED_COLUMNS, label_log
from staywatch.plans.labels import BOOKING
from staywatch.plans.logins import CLIENT_KEY_EXPR
from staywatch.settings import DEFAULT_SETTINGS, Settings
from staywatch.sources.files import Location
from staywatch.sources.footers import list_files
from staywatch.sources.readers import Sources, source_path
from staywatch.sources.schemas import schema_ddl
from staywatch.sources.store import TableStore
from staywatch.sources.workspace import staged

LABELLED_TABLE = "labelled_bookings"
FILES_TABLE = "merged_files"
# The labelled table's sources, split by whether they have an event-time column.
SOURCE_TIME_COLUMNS = {
    "booking_log": "booking_ts",
    "login_events": "event_ts",
    "fraud_cases": "created_date",
}
UNDATED_SOURCES = ("payment_audit", "client_master")


def upsert_labelled_bookings(
    store: TableStore,
    sources: Sources,
    new_data: Sources,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Upsert the bookings changed by new rows and return their keys, marked 'inserted' or 'updated'.

    ``new_data`` holds the new rows of every source, and ``sources`` holds both old and new rows.
    Potentially affected bookings are recomputed from ``sources``, so the result matches a full
    rebuild and the merge is idempotent.
    """
    existing = store.read(LABELLED_TABLE)
    affected_keys = staged(_find_affected_bookings(existing, new_data))
    recomputed = label_log(sources, settings, only=affected_keys)
    row_struct = f"struct({listed(LABELLED_COLUMNS)})"
    candidates = with_approx_membership_flag(
        existing, affected_keys, BOOKING, "touched"
    ).filter("touched")
    previous = candidates.selectExpr(*BOOKING, f"{row_struct} AS before")
    changes = staged(
        recomputed.join(disable_broadcast(previous), BOOKING, "left")
        .filter(f"NOT before <=> {row_struct}")
        .selectExpr(
            *LABELLED_COLUMNS, "IF(before IS NULL, 'inserted', 'updated') AS change"
        )
    )
    if not changes.isEmpty():
        store.upsert(LABELLED_TABLE, changes.drop("change"), BOOKING)
    return changes.select(*BOOKING, "change")


def _find_affected_bookings(existing: DataFrame, new_data: Sources) -> DataFrame:
    """Find bookings that new rows reference directly or affect via a credential, client or user."""
    first_logins = (
        new_data["login_events"]
        .groupBy("client_key")
        .agg(expr("min(event_ts) AS login_ts"))
    )
    users = get_user_first_seen(get_versions_with_creation_user(new_data)).toDF(
        "creation_user", "user_ts"
    )
    keyed = existing.selectExpr(
        "*", CLIENT_KEY_EXPR, "lower(credential) AS credential_key"
    )
    joined = lookup_join(
        lookup_join(keyed, first_logins, ["client_key"]), users, ["creation_user"]
    )
    affected = with_membership_flag(
        joined, get_client_accounts(new_data), ["credential_key"], "relisted"
    )
    affected = affected.filter(
        "login_ts <= booking_ts OR user_ts < user_first_seen OR relisted"
    )
    direct_references = (
        new_data[name] for name in ("booking_log", "fraud_cases", "payment_audit")
    )
    return union_all(
        df.select(*BOOKING) for df in (affected, *direct_references)
    ).distinct()


def split_at_recent_start(
    sources: Sources, settings: Settings
) -> tuple[Sources, Sources]:
    """Split the sources into history before ``recent_start`` and new data.

    Rows with a null event time count as new. Sources with no event-time column count as history.
    """
    history = {}
    new_data = {name: sources[name].filter("false") for name in UNDATED_SOURCES}
    for name, time_column in SOURCE_TIME_COLUMNS.items():
        is_historical = f"{time_column} < DATE '{settings.recent_start}'"
        history[name] = sources[name].filter(is_historical)
        new_data[name] = sources[name].filter(
            f"{time_column} IS NULL OR NOT {is_historical}"
        )
    return sources.replacing(**history), sources.replacing(**new_data)


def _list_source_files(spark: SparkSession, source: str) -> DataFrame:
    return union_all(
        list_files(spark, source_path(source, name)).selectExpr(
            f"{text(name)} AS source", "*"
        )
        for name in (*SOURCE_TIME_COLUMNS, *UNDATED_SOURCES)
    )


def _read_selected_files(spark: SparkSession, source: str, files: DataFrame) -> Sources:
    """Return sources that read only the given files."""
    selected_files = files.select("source", "path").collect()

    def read_table(name: str) -> DataFrame:
        reader = spark.read.schema(schema_ddl(name))
        paths = [file.path for file in selected_files if file.source == name]
        if Location(spark, source_path(source, name)).is_folder():
            reader = reader.option("basePath", source_path(source, name))
        return reader.parquet(*paths)

    return Sources(read_table)


def labelled_bookings_merge(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Merge recent bookings, logins and late-arriving fraud cases into the stored labelled table.

    If the table does not exist, it is bootstrapped from the rows before ``recent_start``. Later
    runs merge all unprocessed source files, regardless of their event dates. Returns every stored
    booking, with its merge outcome in ``change``.
    """
    store = TableStore.for_run(spark, target)
    # List files first and record them last for at-least-once processing; the merge is idempotent.
    files = staged(_list_source_files(spark, source))
    new_data = sources = Sources.at(spark, source)
    sources.verify([*SOURCE_TIME_COLUMNS, *UNDATED_SOURCES])
    if store.manifest(LABELLED_TABLE) is None:
        history, new_data = split_at_recent_start(sources, settings)
        store.replace(LABELLED_TABLE, label_log(history, settings))
    elif store.manifest(FILES_TABLE):
        new_data = _read_selected_files(
            spark, source, files.subtract(store.read(FILES_TABLE))
        )
    changes = upsert_labelled_bookings(store, sources, new_data, settings)
    store.replace(FILES_TABLE, files)
    return (
        store.read(LABELLED_TABLE)
        .join(changes, BOOKING, "left")
        .selectExpr(
            *BOOKING,
            "booking_ts",
            "client_id",
            "is_fraud",
            "failed_logins_24h",
            "active_days",
            "coalesce(change, 'unchanged') AS change",
        )
    )
