"""Reference implementations of the jobs in plain DuckDB SQL, over the same input tables.

The statements live in the ``sql`` directories next to the jobs. They share no code with the jobs
and favour clarity over speed, so they serve as both a specification and a test oracle. A
``-- uses: a, b`` line declares a statement's dependencies on other statements.
"""

from __future__ import annotations

import re
from pathlib import Path


def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/**/*.sql")}


def has_sql_statement(name: str) -> bool:
    """Return whether the named job has a reference SQL statement."""
    return name in _files()


def statement(name: str) -> str:
    """Return the named statement with its dependencies prepended as common table expressions."""
    sql_paths, sql_by_name = _files(), {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in sql_by_name:
            sql = sql_paths[cte_name].read_text(encoding="utf-8")
            for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
                for dependency in dependencies.split(", "):
                    add_cte(dependency)
            sql_by_name[cte_name] = sql

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
