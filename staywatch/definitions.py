"""Reference SQL queries that define each job's expected output, in the DuckDB dialect.

They are written for clarity, not speed, and share no code with the jobs. A ``${name}`` placeholder
includes another query as a subquery.
"""

from __future__ import annotations

import re
from importlib import resources

_SQL_FILES = {
    file.name.removesuffix(".sql"): file
    for package in ("plans", "streaming")
    for file in resources.files(f"staywatch.{package}").joinpath("sql").iterdir()
}


def list_definitions() -> list[str]:
    """Return the sorted names of the reference queries."""
    return sorted(_SQL_FILES)


def load_definition(name: str) -> str:
    """Load and expand a query so it depends only on the sources, registered as tables by name."""
    return expand_references(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_references(sql: str) -> str:
    """Replace each ``${name}`` placeholder with the named query as a subquery."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_definition(match[1])})", sql)
