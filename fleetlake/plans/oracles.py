"""Reference SQL stating the expected rows of queries, for DuckDB.

Each ``<query>.sql`` file in the ``sql`` folder beside this module computes
what the query of that name returns, over the tables registered as views
under their own names. The test suite runs both and compares them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def sql_for(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
