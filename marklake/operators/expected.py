"""Expected-result SQL (DuckDB dialect) stating what the SQL-expressible queries return.

Each ``sql/<query>.sql`` file reads the register's tables by name and returns the rows
the query of the same name must produce; the test suite compares the two.
"""

from __future__ import annotations

from importlib import resources


def expected_sql() -> dict[str, str]:
    """Query name -> expected-result SQL text."""
    folder = resources.files("marklake.operators") / "sql"
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
