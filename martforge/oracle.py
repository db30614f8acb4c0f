"""DuckDB SQL stating what some queries return, kept as one .sql file per
query beside the jobs (martforge/jobs/sql/<query>.sql).

Each statement reads the source tables registered as views under their own
names and yields the query's columns.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "jobs" / "sql"


def load_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


ORACLE_SQL: dict[str, str] = load_sql()
