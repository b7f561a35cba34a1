"""Portable SQL statements of what the batch jobs return.

Each ``sql/<job>.sql`` file states one job's answer in plain SQL (DuckDB
dialect) over the raw tables registered under their own names; all of them
share the parse, clean and star definitions of ``sql/star_schema_base.sql``.
They serve as an independent statement of the expected results.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
BASE = "star_schema_base"


def sql_statements() -> dict[str, str]:
    """Job name -> complete SQL statement."""
    base = (SQL_DIR / f"{BASE}.sql").read_text()
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        if path.stem == BASE:
            continue
        out[path.stem] = f"WITH\n{base}\n{path.read_text()}"
    return out
