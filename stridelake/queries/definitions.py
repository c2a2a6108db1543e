"""Reference definitions of the queries, written in plain DuckDB SQL over a data directory's tables.

The statements in ``sql/`` favor clarity over performance, and the tests compare query results
against them. A statement declares its dependencies in a line of the form
``-- uses: one, another``.
"""

from __future__ import annotations

import re
from importlib.resources import files


def get_definition_sql(name: str) -> str:
    """Return the named SQL statement with its dependencies as common table expressions."""
    statements = _with_dependencies(name)
    main_sql = statements.pop(name)
    if not statements:
        return main_sql
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{main_sql})"


def _with_dependencies(name: str) -> dict[str, str]:
    sql = (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    uses_match = re.search(r"^-- uses: (.+)$", sql, re.MULTILINE)
    statements: dict[str, str] = {}
    for dependency in uses_match[1].split(", ") if uses_match else []:
        statements |= _with_dependencies(dependency)
    return statements | {name: sql}
