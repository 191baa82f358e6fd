"""Independent SQL statements of the reports, kept beside them in ``sql/``.

Each file states one report's result in plain SQL over the twelve tables
(registered as views under their own names), with the report's standard
parameters.  The test suite runs them with DuckDB and compares the results
with the DataFrame reports.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def statement_names() -> list[str]:
    """Names of the reports that have a SQL statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def statement(name: str) -> str:
    """The SQL text of one report."""
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def all_statements() -> dict[str, str]:
    return {name: statement(name) for name in statement_names()}
