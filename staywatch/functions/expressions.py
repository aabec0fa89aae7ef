"""SQL expression builders for ``selectExpr``, ``where`` and ``expr``."""

from __future__ import annotations

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def listed(names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quoted, names))


def text(value: str) -> str:
    """Build a SQL string literal. Dollar signs are escaped so Spark won't expand ``${name}``."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def all_present(names: Iterable[str]) -> str:
    """Build a predicate that checks that all the columns are non-null."""
    return " AND ".join(f"{quoted(name)} IS NOT NULL" for name in names)


def finite_or_null(name: str) -> str:
    """Cast a numeric or boolean column to double, replacing NaN and infinite values with null."""
    as_double = f"CAST({quoted(name)} AS DOUBLE)"
    return f"IF(abs({as_double}) < DOUBLE('Infinity'), {as_double}, NULL)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide two expressions as doubles, returning 0 if the denominator is 0 or null."""
    return (
        f"IF(({denominator}) != 0, CAST({numerator} AS DOUBLE) / ({denominator}), 0D)"
    )
