"""DuckDB reference implementations for testing the corpus queries that SQL can express."""

from __future__ import annotations

from importlib.resources import files


def load_sql(query_name: str) -> str:
    return (files(__name__) / f"{query_name}.sql").read_text()
