"""DuckDB reference SQL for the queries whose result can be stated exactly.

Each `sql/<query>.sql` file states, over the tables registered as views
under their own names, what the query of the same name returns. The
tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load() -> dict[str, str]:
    """Query name to reference SQL, one entry per file in `sql/`."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


ORACLE_SQL: dict[str, str] = load()
