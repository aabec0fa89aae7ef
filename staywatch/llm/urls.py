"""SQL expression builders for parsing and canonicalizing URLs. Each takes a SQL expression."""

from __future__ import annotations

import string

from staywatch.functions.expressions import text

# Query parameters that track the visitor and do not change the page.
TRACKING_PARAM_PATTERN = (
    r"(?i)^(utm_[a-z]+|fbclid|gclid|msclkid|phpsessid|jsessionid)(=|$)"
)

_URL_PATTERN = text(r"://([^/?#]*)([^?#]*)\??([^#]*)")


def _extract_part(url: str, group: int) -> str:
    return f"regexp_extract(coalesce({url}, ''), {_URL_PATTERN}, {group})"


def _remove_pattern(value: str, pattern: str) -> str:
    return f"regexp_replace({value}, {text(pattern)}, '')"


def host(url: str) -> str:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return f"translate({_extract_part(url, 1)}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def path(url: str) -> str:
    """Extract the path, up to ``?`` or ``#``. Host and path are empty for null or no ``://``."""
    return _extract_part(url, 2)


def _normalize_host(url: str) -> str:
    return _remove_pattern(
        f"substring_index({host(url)}, '@', -1)", r"^www\d*\.|\.?(:80|:443)?\z"
    )


def _normalize_path_and_query(url: str) -> str:
    param_filter = f"p -> p != '' AND NOT p RLIKE {text(TRACKING_PARAM_PATTERN)}"
    query = f"array_join(sort_array(filter(split({_extract_part(url, 3)}, '&'), {param_filter})), '&')"
    return f"{_remove_pattern(path(url), r'/\.?(?=/|\z)')} || trim(TRAILING '?' FROM '?' || {query})"


def canonicalize(url: str) -> str:
    """Normalize a URL to its canonical form, which is empty if the URL is null or lacks ``://``.

    Strips the scheme, credentials, ``www.``, default port, empty or ``.`` path segments, tracking
    parameters and fragment, and sorts the remaining query parameters.
    """
    return f"({_normalize_host(url)} || {_normalize_path_and_query(url)})"


def sort_key(url: str) -> str:
    """Like ``canonicalize``, but reverses the host (``org,example)/a``) so URLs sort by site."""
    return f"(array_join(reverse(split({_normalize_host(url)}, '[.]')), ',') || ')' || {_normalize_path_and_query(url)})"
