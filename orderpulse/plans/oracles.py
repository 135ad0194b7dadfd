"""Plain SQL (DuckDB dialect) stating what several queries return.

Each ``sql/<query>.sql`` file computes the same rows as the Spark query of
that name at its default parameters, written the plain way: straight over
the raw tables with no incremental tricks.  The tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def plain_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text()


def all_plain_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_SQL_DIR.glob("*.sql"))}
