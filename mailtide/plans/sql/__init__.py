"""DuckDB reference queries for testing the jobs whose results can be expressed in SQL.

A ``<job>.sql`` file may reference the CTEs in ``shared/`` as tables. Shared CTEs may in turn
reference CTEs that the job defines, such as ``corpus`` (the input texts). In every file, the job's
CTEs and its final ``select`` must start at the beginning of a line.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from importlib.resources import files

_SQL_DIR = files(__name__)
_CTE_PATTERN = re.compile(
    r"^(?:with )?(\w+) as \((.*?)\),?\n(?=\w+ as \(|select )", re.M | re.S
)


def list_job_names() -> list[str]:
    return sorted(
        f.name.removesuffix(".sql")
        for f in _SQL_DIR.iterdir()
        if f.name.endswith(".sql")
    )


def load_job_sql(job_name: str) -> str:
    """Load the job's SQL as a single statement over the input tables."""
    return with_shared_ctes((_SQL_DIR / f"{job_name}.sql").read_text())


def with_shared_ctes(sql: str) -> str:
    """Add the shared CTEs that ``sql`` references to its ``with`` clause, in dependency order."""
    shared_ctes = {
        f.name.removesuffix(".sql"): f.read_text()
        for f in (_SQL_DIR / "shared").iterdir()
    }
    ctes = shared_ctes | dict(_CTE_PATTERN.findall(sql))
    main_query = _CTE_PATTERN.sub("", sql)

    def find_referenced_ctes(query: str) -> list[str]:
        return sorted(ctes.keys() & set(re.findall(r"\b(?:from|join) (\w+)", query)))

    dependencies = {}
    pending = find_referenced_ctes(main_query)
    while pending:
        name = pending.pop()
        dependencies[name] = find_referenced_ctes(ctes[name])
        pending += [dep for dep in dependencies[name] if dep not in dependencies]
    ordered_names = TopologicalSorter(dependencies).static_order()
    clauses = [f"{name} as materialized (\n{ctes[name]})" for name in ordered_names]
    return "with " + ",\n".join(clauses) + f"\n{main_query}" if clauses else main_query
