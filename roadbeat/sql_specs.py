"""Reference SQL queries, in DuckDB's dialect, that specify what the jobs compute.

Each `sql/NAME.sql` file next to a job's code expresses the same logic as directly as possible,
ignoring scalability. The tests compare job output against these queries. `{{other}}` expands to
the query in `other.sql`, as a subquery.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def has_spec(name: str) -> bool:
    """Return whether a reference query exists for `name`."""
    return name in _files()


def load_spec(name: str) -> str:
    """Load the query `name`, inlining subqueries. It expects views named after the input tables."""
    template = _files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_spec(match[1])})", template
    )
