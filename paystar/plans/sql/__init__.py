"""DuckDB SQL reference implementations of the plans, used to cross-check the Spark jobs.

Each file contains one query over the input tables, in a directory named after the module it checks.
A ``-- uses: a, b`` header declares the other queries whose results it reads as tables. The SQL is
written for readability rather than scalability.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_query(name: str, *extra_dirs: Path) -> str:
    """Return the query in ``<name>.sql`` with its transitive dependencies prepended as CTEs."""
    search_dirs = (Path(__file__).parent, *extra_dirs)
    query_paths = {
        path.stem: path for sql_dir in search_dirs for path in sql_dir.rglob("*.sql")
    }
    queries: dict[str, str] = {}

    def add_query(query_name: str) -> None:
        if query_name not in queries:
            sql = query_paths[query_name].read_text(encoding="utf-8")
            for dependencies in _USES_PATTERN.findall(sql):
                for dependency in dependencies.split(", "):
                    add_query(dependency)
            queries[query_name] = sql

    add_query(name)
    ctes = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in queries.items())
    return f"WITH {ctes}\nSELECT * FROM {name}"
