"""Reference SQL definitions of job results.

Each job with an exact result has an equivalent query in ``sql/NAME.sql`` next to its code, written
for clarity rather than scale. Queries use the DuckDB dialect and refer to the tables in a data
directory by name. ``{{other}}`` expands to the query in ``other.sql`` as a subquery.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def list_sql_definitions() -> set[str]:
    """Return the names of all SQL definitions."""
    return set(_find_sql_files())


def load_sql_definition(name: str) -> str:
    """Load the query for ``name``, recursively expanding subquery placeholders."""
    template = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql_definition(match[1])})", template
    )
