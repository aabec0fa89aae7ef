"""DataFrame transformations for the tables upstream and downstream of the labelled table.

``plans.build`` persists them in dependency order; analyses chain them without persisting.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from staywatch.functions.expressions import text
from staywatch.operators.encoding import fit_codes, label_encode, one_hot
from staywatch.operators.frames import value_counts
from staywatch.operators.joins import (
    disable_broadcast,
    lookup_join,
    with_approx_membership_flag,
)
from staywatch.operators.ranking import top_n_per_key
from staywatch.operators.sampling import (
    downsample,
    with_duplicate_index,
    with_random_order,
)
from staywatch.plans.documents import with_document_fields
from staywatch.plans.labelling import build_labelled_columns
from staywatch.plans.labels import BOOKING, in_period, get_cases_in_period
from staywatch.plans.prices import (
    IS_HOTEL_SALE,
    PRICE_GAPS,
    compute_booking_rates,
    get_sales_with_booking_ref,
    with_price_gaps,
)
from staywatch.plans.risk import with_risk_flags
from staywatch.settings import CARD_PAYMENT, MISSING_CATEGORY, Settings
from staywatch.sources.readers import Sources
from staywatch.sources.workspace import staged

# Prior bookings are counted per origin, i.e. per client and IP address.
ORIGIN_KEY = ["client_id", "client_ip"]
BOOKING_ORDER = ["booking_ts", "booking_ref"]

# Columns of the labelled table required to derive the features.
FEATURE_INPUTS = [
    *BOOKING_ORDER,
    *ORIGIN_KEY,
    "active_days",
    "lead_time_days",
    "length_of_stay",
    "payment_type",
    "client_reference",
    "failed_logins_24h",
    "destination_code",
    "hotel_code",
    "checkin_month",
    "is_fraud",
]

# Payment types used by the models, mapped to their one-hot indicator columns.
PAYMENT_INDICATORS = {
    MISSING_CATEGORY: "pay_missing",
    "BookNowPayLater": "pay_later",
    "Credit": "pay_credit",
    CARD_PAYMENT: "pay_card",
}
NON_PAYMENT_FEATURES = [
    "lead_time_days",
    "length_of_stay",
    "risky_agency",
    "failed_logins_24h",
    "risky_destination",
    "adr",
    *PRICE_GAPS,
]
MODEL_FEATURES = [*NON_PAYMENT_FEATURES, *PAYMENT_INDICATORS.values()]


def match_cases(
    sources: Sources, settings: Settings, offline: bool = False
) -> DataFrame:
    """Inner-join the period's fraud cases to the first version of their booking in the period.

    With ``offline``, also keep cases that only match a hotel sale and have no booking log data.
    """
    cases = get_cases_in_period(sources, settings)
    case_keys = cases.select(*BOOKING).distinct()
    log = sources["booking_log"].filter(in_period("booking_ts", settings))
    log = (
        with_approx_membership_flag(log, cases, BOOKING, "named")
        .filter("named")
        .drop("named")
    )
    first_versions = top_n_per_key(
        lookup_join(log, case_keys, BOOKING, "left_semi"), BOOKING, log.columns[1:]
    )
    sales = get_sales_with_booking_ref(sources["sales_lines"]).filter(IS_HOTEL_SALE)
    sales_keys = (
        lookup_join(sales, case_keys, BOOKING, "left_semi").select(*BOOKING).distinct()
    )
    bookings = first_versions.join(
        sales_keys.selectExpr("*", "booking_ref AS sales_booking_id"),
        BOOKING,
        "full" if offline else "left",
    )
    enriched_df = with_document_fields(bookings, ["application"])
    enriched_df = enriched_df.fillna({"application": settings.web_application})
    return lookup_join(cases, enriched_df, BOOKING, "inner")


def derive_features(
    sources: Sources,
    settings: Settings,
    labelled: DataFrame,
    keep: Sequence[str] = (),
    history: DataFrame | None = None,
) -> DataFrame:
    """Compute model features for untrusted bookings, passing through the ``keep`` columns.

    Each booking gets one row per distinct price baseline for its hotel and month. If ``labelled``
    is a subset, ``history`` supplies the origin key and sort columns of all bookings so that prior
    bookings can be counted.
    """
    rates = disable_broadcast(compute_booking_rates(sources, settings))
    untrusted_df = _filter_untrusted_bookings(
        labelled, labelled if history is None else history, settings
    )
    bookings_with_rates = untrusted_df.join(rates, BOOKING, "left")
    return with_price_gaps(
        with_risk_flags(bookings_with_rates, sources, settings), sources
    ).selectExpr(
        "booking_ref",
        "booking_ts",
        "coalesce(lead_time_days, 0) AS lead_time_days",
        "coalesce(length_of_stay, 0) AS length_of_stay",
        f"coalesce(payment_type, {text(MISSING_CATEGORY)}) AS payment_type",
        "risky_agency",
        "coalesce(failed_logins_24h, 0) AS failed_logins_24h",
        "risky_destination",
        "coalesce(adr, 0D) AS adr",
        *PRICE_GAPS,
        "is_fraud",
        *keep,
    )


def _filter_untrusted_bookings(
    labelled: DataFrame, history: DataFrame, settings: Settings
) -> DataFrame:
    """Keep bookings whose prior booking count or login days do not exceed the trust thresholds.

    Without login history, only the prior booking count applies. That check selects the earliest
    N bookings per origin, which avoids sorting all bookings of a high-volume client.
    """
    earliest_df = top_n_per_key(
        history, ORIGIN_KEY, BOOKING_ORDER, settings.trusted_after_bookings + 1
    )
    flagged_df = labelled.join(
        disable_broadcast(earliest_df.selectExpr(*BOOKING, "true AS is_early")),
        BOOKING,
        "left",
    )
    return flagged_df.filter(
        f"is_early OR active_days <= {settings.trusted_after_days}"
    )


def build_features_from_sources(
    sources: Sources, settings: Settings, keep: Sequence[str] = ()
) -> DataFrame:
    """Build the feature table directly from the raw sources, for analyses that persist nothing."""
    labelled = build_labelled_columns(sources, settings, [*FEATURE_INPUTS, *keep])
    return derive_features(sources, settings, labelled, keep)


def build_features_after_period(sources: Sources, settings: Settings) -> DataFrame:
    """Build features for bookings after ``period_end``, with no end date and no fraud labels.

    Earlier bookings only contribute to prior booking counts, so only their origin key and sort
    columns are computed.
    """
    unlabelled_sources = sources.replacing(
        fraud_cases=sources["fraud_cases"].filter("false")
    )
    open_ended_settings = replace(settings, period_end=None)
    history = staged(
        build_labelled_columns(
            unlabelled_sources, open_ended_settings, [*BOOKING_ORDER, *ORIGIN_KEY]
        )
    )
    new_keys = history.filter(
        f"DATE(booking_ts) > DATE '{settings.period_end}'"
    ).select(*BOOKING)
    recent_settings = replace(
        open_ended_settings,
        period_start=max(settings.period_start, settings.period_end),
    )
    # Older bookings with recent updates look new here; the semi-join below filters them out.
    recent_bookings = build_labelled_columns(
        unlabelled_sources, recent_settings, FEATURE_INPUTS
    )
    labelled = recent_bookings.join(disable_broadcast(new_keys), BOOKING, "left_semi")
    return derive_features(
        unlabelled_sources, open_ended_settings, labelled, history=history
    )


def with_labelled_columns(
    features: DataFrame, labelled: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add columns of the labelled table to a feature table that was stored without them."""
    return lookup_join(
        features, disable_broadcast(labelled.select(*BOOKING, *columns)), BOOKING
    )


def encode_features(
    features: DataFrame, payment_types: Iterable[str] = ()
) -> DataFrame:
    """One-hot encode ``payment_type`` for the models' four types and any in ``payment_types``."""
    return one_hot(
        features, "payment_type", PAYMENT_INDICATORS | indicator_names(payment_types)
    )


def indicator_names(payment_types: Iterable[str]) -> dict[str, str]:
    """Map each payment type to its indicator column name."""
    return {
        name: PAYMENT_INDICATORS.get(name) or _indicator_name(name)
        for name in payment_types
    }


def _indicator_name(payment_type: str) -> str:
    """Return a sanitised indicator column name.

    The hash suffix avoids collisions between types that differ only in case or punctuation.
    """
    slug = re.sub(r"[^a-z0-9]+", "_", payment_type.lower())
    return f"pay_{slug}_{hashlib.sha256(payment_type.encode()).hexdigest()[:8]}"


def balance_classes(features: DataFrame, settings: Settings) -> DataFrame:
    """Downsample non-fraud rows, label-encode the categories and number rows in random order.

    All fraud rows are kept. ``features`` must include the booking's ``channel`` column.
    """
    key = [*BOOKING, "copy"]
    indexed_df = with_duplicate_index(features, BOOKING)
    categorical_cols = ["payment_type", "channel"]
    sampled_df = downsample(
        indexed_df, key, "is_fraud", settings.downsampling_ratio, settings.seed
    )
    encoded_df = label_encode(
        sampled_df,
        categorical_cols,
        fit_codes(value_counts(indexed_df, categorical_cols)),
    )
    ordered_df = with_random_order(encoded_df, key, settings.seed, "position")
    return ordered_df.selectExpr("position", "* EXCEPT (position, copy)")
