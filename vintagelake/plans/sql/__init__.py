"""Reference SQL (DuckDB dialect) stating what the catalogue queries return.

Each ``<query>.sql`` file is a query body that may use the common table
expressions of ``star_tables.sql``: the current and accepted wines, list
elements, food keys, the five star tables and the de-duplicated ratings, all
derived from the four feeds registered as views under their feed names. Tests
run a query body with :func:`reference_sql` in DuckDB and compare its rows with
the Spark job's.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and p.name != "star_tables.sql")


def shared_ctes() -> str:
    """The common table expressions every query body may use."""
    return _text("star_tables")


def reference_sql(name: str) -> str:
    """The full DuckDB query for ``name``: the shared CTEs followed by its body."""
    return shared_ctes() + "\n" + _text(name)
