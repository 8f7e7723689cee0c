"""Reference SQL definitions of the queries, used as documentation and to validate results.

They live in the ``sql`` folder next to each query's code, target DuckDB, and are not optimized for
speed. Each reads the tables of a data folder or references other definitions by file name.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def definitions() -> dict[str, str]:
    """Return all SQL definitions, keyed by name."""
    paths = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def with_dependencies(statement: str, overrides: dict[str, str] | None = None) -> str:
    """Make a statement self-contained by prepending its dependencies as CTEs.

    ``overrides`` supplies additional named statements, which may also replace input tables.
    """
    sql_by_name = {**definitions(), **(overrides or {})}
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in sql_by_name and name not in dependencies:
                collect_dependencies(sql_by_name[name])
                dependencies[name] = sql_by_name[name]

    collect_dependencies(statement)
    if not dependencies:
        return statement
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def standalone_sql(name: str) -> str:
    """Return the named definition as a self-contained statement over a data folder's tables."""
    return with_dependencies(definitions()[name])
