"""Reference implementations of the jobs in plain SQL for DuckDB.

Each `.sql` file next to a job's code contains one SELECT that references the extracts and other SQL files by name. The
queries are not optimised for speed. Tests compare job output against them, and they are the quickest way to verify a
metric manually. Ascending sorts put nulls last, which is DuckDB's default.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def definitions() -> dict[str, str]:
    """Return the contents of every SQL file, keyed by file stem."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.rglob("*.sql"))
    }


def build_standalone_sql(query: str) -> str:
    """Prepend the dependencies of `query` as CTEs, so that it runs directly against the extracts."""
    ctes: dict[str, str] = {}

    def add_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if name in definitions() and name not in ctes:
                add_dependencies(definitions()[name])
                ctes[name] = f"{name} AS (\n{definitions()[name]})"

    add_dependencies(query)
    return "WITH " + ",\n".join(ctes.values()) + f"\n{query}" if ctes else query


def get_query_sql(name: str) -> str:
    """Return a standalone SQL statement that computes the named result from the extracts."""
    return build_standalone_sql(f"SELECT * FROM {name}")
