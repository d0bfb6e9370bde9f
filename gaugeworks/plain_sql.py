"""Reference DuckDB SQL implementations of the queries, used by tests to verify the Spark jobs.

Each statement is stored in its package's ``sql`` directory under the query's name. It may reference
other statements as tables by listing them in a ``-- uses:`` line. Timestamps are timezone-naive UTC.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_statement(name: str) -> bool:
    """Return whether the query has a reference SQL statement."""
    return name in _SQL_FILES


def build_statement(name: str) -> str:
    """Build a self-contained statement with its dependencies as common table expressions."""
    ctes: dict[str, str] = {}
    _collect_dependencies(name, ctes)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _collect_dependencies(name: str, ctes: dict[str, str]) -> None:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            _collect_dependencies(dependency, ctes)
    ctes.setdefault(name, sql)
