"""SQL statements (DuckDB dialect) of what several queries return, written independently of the jobs.

Each ``<query>.sql`` file reads the input tables as views named after them and returns the same
columns as the Spark job of that name. The test suite compares the two.
"""

from __future__ import annotations

from importlib import resources


def sql_statement(name: str) -> str | None:
    path = resources.files(__package__).joinpath(f"{name}.sql")
    return path.read_text() if path.is_file() else None


def names_with_sql() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
