"""Build the labelled table: one row per web or fraud booking, with payment, client and history."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from staywatch.functions.expressions import listed, text
from staywatch.functions.ordering import nulls_last_struct
from staywatch.operators.joins import (
    disable_broadcast,
    lookup_join,
    with_approx_membership_flag,
)
from staywatch.plans.bookings import get_booking_payments, with_client_id
from staywatch.plans.documents import (
    DOCUMENT_FIELDS,
    get_versions_with_creation_user,
    get_user_first_seen,
    with_document_fields,
)
from staywatch.plans.labels import (
    BOOKING,
    get_booking_versions,
    in_period,
    label_bookings,
    get_cases_in_period,
)
from staywatch.plans.logins import LOGIN_FEATURES, with_login_history
from staywatch.plans.risk import NO_CHECK_RATE_EXPR
from staywatch.settings import Settings
from staywatch.sources.readers import Sources
from staywatch.sources.workspace import staged

# Columns selected from a booking's first version and from its payment. The order matters: these
# columns also break ties between versions or payments.
VERSION_COLUMNS = [
    "booking_ts",
    "rate_class",
    "product_type",
    "channel",
    "credential",
    "application",
    "creation_user",
    "client_ip",
    "no_check_rate",
    "client_ip_country",
    "source_market",
    "destination_code",
    "checkin",
    "checkin_month",
    "checkout",
    "lead_time_days",
    "length_of_stay",
    "hotel_code",
    "search_type",
    "holder_name",
    "holder_surname",
    "status",
    "hotel_currency",
    "total_price",
    "payment_data_required",
    "rate_payment_type",
    "room_price",
    "client_reference",
    "modification_flag",
    "interface",
    "confirmation_state",
]
LABELLED_PAYMENT_COLUMNS = ["amount", "currency", "payment_type", "username"]
HISTORY_COLUMNS = [
    "client_id",
    "is_fraud",
    "failed_logins_24h",
    "user_first_seen",
    "active_days",
]
LABELLED_COLUMNS = [
    *BOOKING,
    *VERSION_COLUMNS,
    *LABELLED_PAYMENT_COLUMNS,
    *HISTORY_COLUMNS,
]

# Version columns required to look up the history columns.
_HISTORY_INPUTS = ["booking_ts", "credential", "client_ip"]
_RESPONSE_COLUMNS = ["response", "rate_response"]
_RESPONSE_FIELDS = {
    name
    for name, field in DOCUMENT_FIELDS.items()
    if field.document in _RESPONSE_COLUMNS
}
# Maps each derived version column to the log columns it depends on.
_COLUMN_DEPENDENCIES = {
    name: [field.document] for name, field in DOCUMENT_FIELDS.items()
} | {
    "application": ["request", "channel"],
    "checkin_month": ["checkin"],
    "no_check_rate": ["checkrate_ts"],
}


def label_log(
    sources: Sources,
    settings: Settings,
    cases: DataFrame | None = None,
    only: DataFrame | None = None,
) -> DataFrame:
    """Build the full labelled table in a single log scan, parsing each document once.

    ``cases`` identifies the fraud bookings and defaults to the cases in the labelled period.
    ``only`` restricts the output to a DataFrame of distinct bookings.

    The history columns require several shuffles, so they are computed from a narrow projection of
    the staged, parsed rows. The wide rows are shuffled only once, by booking, then joined to them.
    """
    if cases is None:
        cases = get_cases_in_period(sources, settings)
    # Keep unusable versions, as they still contribute to user_first_seen.
    log = get_booking_versions(sources.spread("booking_log")).withColumn(
        "usable", _is_usable(settings)
    )
    if only is not None:
        log = with_approx_membership_flag(log, only, BOOKING, "wanted")
        log = log.withColumn("usable", expr("usable AND wanted"))
    parsed = _parsed(_null_responses_unless(log, "usable"), VERSION_COLUMNS)
    parsed = staged(parsed.select(*BOOKING, "usable", *VERSION_COLUMNS))
    usable = parsed.filter("usable")
    details, history = (
        _build_labelled_from_versions(
            usable, parsed, cases, sources, settings, [*BOOKING, *columns], only
        )
        for columns in ([*VERSION_COLUMNS, *LABELLED_PAYMENT_COLUMNS], HISTORY_COLUMNS)
    )
    return details.join(disable_broadcast(history), BOOKING, "left")


def build_labelled_columns(
    sources: Sources, settings: Settings, columns: Sequence[str]
) -> DataFrame:
    """Build the requested columns of the labelled table without computing the rest."""
    version_columns = _required_version_columns(columns)
    versions = get_booking_versions(sources.spread("booking_log")).filter(
        _is_usable(settings)
    )
    if _RESPONSE_FIELDS <= set(_version_sort_columns(version_columns)) - set(
        version_columns
    ):
        log = get_booking_versions(sources["booking_log"]).filter(_is_usable(settings))
        versions = _null_unused_responses(versions, log, version_columns)
    parsed = _parsed(versions, _version_sort_columns(version_columns))
    cases = get_cases_in_period(sources, settings)
    user_versions = (
        get_versions_with_creation_user(sources)
        if "user_first_seen" in columns
        else None
    )
    return _build_labelled_from_versions(
        parsed, user_versions, cases, sources, settings, columns
    )


def _build_labelled_from_versions(
    versions: DataFrame,
    user_versions: DataFrame | None,
    cases: DataFrame,
    sources: Sources,
    settings: Settings,
    columns: Sequence[str],
    only: DataFrame | None = None,
) -> DataFrame:
    """Build the requested labelled columns from parsed, usable versions.

    ``user_versions`` provides the creation user of every version, including unusable ones.
    """
    bookings = _get_first_versions(
        versions, cases, settings, _required_version_columns(columns)
    )
    if only is not None:
        bookings = bookings.join(
            disable_broadcast(only.select(*BOOKING)), BOOKING, "left_semi"
        )
    if payment_columns := [
        name for name in LABELLED_PAYMENT_COLUMNS if name in columns
    ]:
        bookings = bookings.join(
            disable_broadcast(_get_first_payments(sources, payment_columns)),
            BOOKING,
            "left",
        )
    login_features = [name for name in LOGIN_FEATURES if name in columns]
    if login_features or "client_id" in columns:
        bookings = with_client_id(bookings, sources)
    if "user_first_seen" in columns:
        bookings = lookup_join(
            bookings, get_user_first_seen(user_versions), ["creation_user"]
        )
    if login_features:
        required_columns = {*columns, "booking_ts", "client_id", "client_ip"}
        projected = bookings.drop(*set(bookings.columns) - required_columns)
        bookings = with_login_history(
            projected, sources["login_events"], login_features
        )
    return bookings.selectExpr(*columns)


def _is_usable(settings: Settings) -> Column:
    within_max_lead_time = expr(f"lead_time_days <= {settings.max_lead_time_days}")
    return in_period("booking_ts", settings) & within_max_lead_time


def _required_version_columns(columns: Collection[str]) -> list[str]:
    """Return the version columns required to build the given labelled columns."""
    user_columns = ["creation_user"] if "user_first_seen" in columns else []
    return [
        name
        for name in VERSION_COLUMNS
        if name in {*columns, *_HISTORY_INPUTS, *user_columns}
    ]


def _parsed(log: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse the requested document fields and add the derived version columns to the log."""
    fields = (name for name in columns if name in DOCUMENT_FIELDS)
    return with_document_fields(log, fields).selectExpr(
        "* EXCEPT (application)",
        "coalesce(application, channel) AS application",
        "month(checkin) AS checkin_month",
        NO_CHECK_RATE_EXPR,
    )


def _null_responses_unless(log: DataFrame, condition: str) -> DataFrame:
    return log.withColumns(
        {name: expr(f"IF({condition}, {name}, NULL)") for name in _RESPONSE_COLUMNS}
    )


def _get_first_payments(sources: Sources, payment_columns: Sequence[str]) -> DataFrame:
    """Return the requested columns of each booking's first payment.

    ``payment_columns`` must follow ``LABELLED_PAYMENT_COLUMNS`` order. The sort key ends at the
    last requested column, since later columns cannot affect the result.
    """
    sort_columns = LABELLED_PAYMENT_COLUMNS[
        : LABELLED_PAYMENT_COLUMNS.index(payment_columns[-1]) + 1
    ]
    return (
        get_booking_payments(sources)
        .groupBy(*BOOKING)
        .agg(expr(f"min({nulls_last_struct(sort_columns)}) AS first"))
        .selectExpr(*BOOKING, *(f"first.{name}" for name in payment_columns))
    )


def _version_sort_columns(version_columns: Collection[str]) -> list[str]:
    """Return ``VERSION_COLUMNS`` through the last one requested; the rest cannot affect the result."""
    return VERSION_COLUMNS[: max(map(VERSION_COLUMNS.index, version_columns)) + 1]


def _get_first_versions(
    versions: DataFrame,
    cases: DataFrame,
    settings: Settings,
    version_columns: Sequence[str],
) -> DataFrame:
    """Return each booking's label and the ``version_columns`` of its earliest eligible version.

    Non-web versions are eligible only for fraud bookings. The earliest web and non-web versions are
    both computed before labelling, so the log is reduced before it is shuffled or joined.
    If ``versions`` has a ``tied`` flag, only flagged rows carry the tie-breaker columns.
    """
    version_expr = nulls_last_struct(_version_sort_columns(version_columns))
    if "tied" in versions.columns:
        time_column, *other_columns = version_columns
        version_expr = f"struct({time_column}, IF(tied, {version_expr}, NULL) AS _order, {listed(other_columns)})"
    is_web = f"application <=> {text(settings.web_application)}"
    earliest_versions = (
        versions.selectExpr(
            *BOOKING, f"{is_web} AS is_web", f"{version_expr} AS version"
        )
        .groupBy(*BOOKING)
        .agg(
            expr("min(version) FILTER (WHERE is_web) AS web"),
            expr("min(version) FILTER (WHERE NOT is_web) AS other"),
        )
    )
    return (
        label_bookings(earliest_versions, cases)
        .filter("is_fraud OR web IS NOT NULL")
        .selectExpr(
            *BOOKING, "is_fraud", "IF(is_fraud, least(web, other), web) AS first"
        )
        .selectExpr(
            *BOOKING, "is_fraud", *(f"first.{name}" for name in version_columns)
        )
    )


def _null_unused_responses(
    versions: DataFrame, log: DataFrame, version_columns: Sequence[str]
) -> DataFrame:
    """Null out responses that cannot affect the result, as they are the most expensive to parse.

    When no response field is selected, responses only break ties between versions of a booking that
    share a timestamp but differ in a selected column. A column-pruned scan finds these few versions
    and flags them as ``tied``.
    """
    input_columns = {
        column
        for name in version_columns
        for column in _COLUMN_DEPENDENCIES.get(name, [name])
    }
    content_hash = f"xxhash64({nulls_last_struct(sorted(input_columns))})"
    tie_keys = [*BOOKING, "booking_ts"]
    ties = log.groupBy(*tie_keys).agg(
        expr(f"min({content_hash}) != max({content_hash}) AS tied")
    )
    # Approximate membership avoids shuffling the documents; false positives do not affect the result.
    flagged = with_approx_membership_flag(
        versions, staged(ties.filter("tied")), tie_keys, "tied"
    )
    return _null_responses_unless(flagged, "tied")
