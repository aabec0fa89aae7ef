"""Write the derived tables, either individually or all five in a resumable build."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from staywatch.functions.expressions import text
from staywatch.operators.encoding import fit_levels
from staywatch.operators.frames import union_all
from staywatch.plans import tables
from staywatch.plans.labelling import label_log
from staywatch.settings import DEFAULT_SETTINGS, Settings
from staywatch.sources.readers import Sources, compute_source_fingerprint
from staywatch.sources.store import TableStore
from staywatch.sources.workspace import staged

FEATURE_MEANS_BY_CLASS = """
SELECT is_fraud, payment_type,
    count(*) AS row_count,
    count(DISTINCT booking_ref) AS bookings,
    avg(lead_time_days) AS mean_lead_time,
    avg(failed_logins_24h) AS mean_failed_logins,
    avg(adr) AS mean_adr
FROM booking_features
GROUP BY is_fraud, payment_type
"""


class Stage(NamedTuple):
    """An output table, its upstream dependencies, and the transformation that produces it."""

    name: str
    needs: tuple[str, ...]
    # Called with the sources, the settings and then the upstream tables in ``needs`` order.
    derive: Callable[..., DataFrame]


class BuildError(RuntimeError):
    """Raised when stages fail. Existing tables of failed and skipped stages are left unchanged."""

    def __init__(self, failures: dict[str, Exception], skipped: list[str]):
        causes = "; ".join(
            f"{name} failed: {error}" for name, error in failures.items()
        )
        super().__init__(f"{causes}; skipped: {', '.join(skipped) or 'nothing'}")
        self.failures = failures
        self.skipped = skipped


def _encode_all_payment_types(
    sources: Sources, settings: Settings, features: DataFrame
) -> DataFrame:
    return tables.encode_features(features, fit_levels(features, "payment_type"))


def _balance_with_channel(
    sources: Sources, settings: Settings, features: DataFrame, labelled: DataFrame
) -> DataFrame:
    return tables.balance_classes(
        tables.with_labelled_columns(features, labelled, ["channel"]), settings
    )


STAGES = (
    Stage("matched_cases", (), tables.match_cases),
    Stage("labelled_bookings", ("matched_cases",), label_log),
    Stage("booking_features", ("labelled_bookings",), tables.derive_features),
    Stage("encoded_features", ("booking_features",), _encode_all_payment_types),
    Stage(
        "balanced_sample",
        ("booking_features", "labelled_bookings"),
        _balance_with_channel,
    ),
)


def build_tables(
    sources: Sources,
    store: TableStore,
    settings: Settings = DEFAULT_SETTINGS,
    edition: str = "",
    resume: bool = False,
    stages: Sequence[Stage] = STAGES,
) -> dict[str, str]:
    """Write the tables in order, and return whether each was 'built' or 'reused'.

    ``edition`` is a source fingerprint: any string that changes when the sources do. With
    ``resume``, a table is reused if it was completed with the same edition, settings and upstream
    tables. Nothing is written unless all sources pass schema validation. When a stage fails, only
    its downstream stages are skipped, and ``BuildError`` is raised at the end.
    """
    sources.verify()
    actions, failures, skipped = {}, {}, []
    for name, dependencies, derive in stages:
        if not actions.keys() >= set(dependencies):
            skipped.append(name)
            continue
        upstream_parts = [
            store.require(dependency).parts for dependency in dependencies
        ]
        input_hash = hashlib.sha256(
            repr((edition, settings, upstream_parts)).encode()
        ).hexdigest()
        manifest = store.manifest(name)
        if resume and manifest and manifest.notes.get("inputs") == input_hash:
            actions[name] = "reused"
            continue
        try:
            df = derive(sources, settings, *map(store.read, dependencies))
            store.replace(name, df, inputs=input_hash, rules=settings.feature_rules())
            actions[name] = "built"
        except Exception as error:
            failures[name] = error
    if failures:
        raise BuildError(failures, skipped) from next(iter(failures.values()))
    return actions


def feature_tables_rebuild(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rebuild all five derived tables from the sources, and return their total and fraud row counts."""
    store = TableStore.for_source(spark, source, target)
    actions = build_tables(
        Sources.at(spark, source),
        store,
        settings,
        compute_source_fingerprint(spark, source),
    )
    return union_all(
        store.read(name).selectExpr(
            f"{text(name)} AS table_name",
            "count(*) AS row_count",
            f"count_if({'true' if name == 'matched_cases' else 'is_fraud'}) AS fraud_rows",
        )
        for name in actions
    )


def feature_tables_resume(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Resume an interrupted build, reusing completed tables that are still up to date."""
    store = TableStore.for_source(spark, source, target)
    fingerprint = compute_source_fingerprint(spark, source)
    actions = build_tables(
        Sources.at(spark, source), store, settings, fingerprint, resume=True
    )
    return union_all(
        store.read(name).selectExpr(
            f"{text(name)} AS table_name",
            f"{text(action)} AS action",
            "count(*) AS row_count",
        )
        for name, action in actions.items()
    )


def matched_cases(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the confirmed fraud cases, each joined to the first version of its booking."""
    cases_df = tables.match_cases(Sources.at(spark, source), settings)
    return TableStore.for_source(spark, source, target).replace(
        "matched_cases", cases_df
    )


def labelled_bookings(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write one labelled row per booking, enriched with document, payment, client and login data."""
    labelled_df = label_log(Sources.at(spark, source), settings)
    return TableStore.for_source(spark, source, target).replace(
        "labelled_bookings", labelled_df
    )


def booking_features(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the risk flags, daily rate and price gaps for untrusted bookings."""
    features_df = tables.build_features_from_sources(
        Sources.at(spark, source), settings
    )
    store = TableStore.for_source(spark, source, target)
    return store.replace(
        "booking_features", features_df, rules=settings.feature_rules()
    )


def encoded_features(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the numeric feature table, one-hot encoding every observed payment type.

    The returned DataFrame has only the four indicator columns that the models use.
    """
    sources = Sources.at(spark, source)
    features_df = staged(tables.build_features_from_sources(sources, settings))
    encoded_df = _encode_all_payment_types(sources, settings, features_df)
    stored_df = TableStore.for_source(spark, source, target).replace(
        "encoded_features", encoded_df
    )
    return stored_df.selectExpr(*tables.encode_features(features_df).columns)


def balanced_sample(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write a shuffled, label-encoded sample of all fraud rows and four times as many non-fraud rows."""
    features_df = tables.build_features_from_sources(
        Sources.at(spark, source), settings, keep=["channel"]
    )
    balanced_df = tables.balance_classes(features_df, settings)
    return TableStore.for_source(spark, source, target).replace(
        "balanced_sample", balanced_df
    )


def stored_features_query(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    sql: str = FEATURE_MEANS_BY_CLASS,
) -> DataFrame:
    """Run a SQL query against the stored feature table, exposed as ``booking_features``.

    The table is built and written first, unless ``source`` is itself a build output directory.
    """
    store = TableStore(spark, source)
    if store.manifest("booking_features") is None:
        store = TableStore.for_source(spark, source, target)
        booking_features(spark, source, store.root, settings)
    return store.sql(sql, ["booking_features"])
