"""Reference implementations of the queries in DuckDB SQL, used by tests to verify results.

Each statement is a ``.sql`` file next to its query. A ``{{name}}`` placeholder inlines another statement as a subquery.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_sql(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _files()


def sql(name: str) -> str:
    """Return the named statement with placeholders expanded. It expects views named after the input tables."""
    template = _files()[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{sql(match[1])})", template)
