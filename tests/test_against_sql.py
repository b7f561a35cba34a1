"""Every batch job that has a portable SQL statement gives the same rows as
that statement run in DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from racelake.plans import jobs
from racelake.plans.statements import sql_statements

TABLES = ("race_results", "late_results", "country_codes", "landing_lines")

# Which copy of a repeated result survives cleaning is open; on data whose
# repeats differ in non-key columns these jobs may differ in those columns.
DEPENDS_ON_SURVIVOR = {"audit_null_columns", "view_distance_age_performance", "event_edition_summary"}


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if hasattr(a, "tzinfo") and getattr(a, "tzinfo", None) is not None:
        a = a.replace(tzinfo=None)
    if hasattr(b, "tzinfo") and getattr(b, "tzinfo", None) is not None:
        b = b.replace(tzinfo=None)
    return a == b


def _sort_key(row):
    return tuple((v is None, round(v, 6) if isinstance(v, float) else v) for v in row)


def _same_rows(expected, got) -> bool:
    if len(expected) != len(got):
        return False
    for e, g in zip(sorted(expected, key=_sort_key), sorted(got, key=_sort_key)):
        if len(e) != len(g) or not all(_close(x, y) for x, y in zip(e, g)):
            return False
    return True


def _connect(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="module")
def duck(sf001):
    return _connect(sf001)


@pytest.mark.parametrize("name", sorted(sql_statements()))
def test_job_matches_sql(spark, duck, sf001, name):
    expected = duck.execute(sql_statements()[name]).fetchall()
    got = [tuple(r) for r in getattr(jobs, name)(spark, sf001).collect()]
    assert _same_rows(expected, got), name


@pytest.mark.parametrize(
    "name", sorted(n for n in sql_statements() if n not in DEPENDS_ON_SURVIVOR)
)
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name):
    if not os.path.isdir(odd_dir):
        pytest.skip("no odd-row tables")
    con = _connect(odd_dir)
    expected = con.execute(sql_statements()[name]).fetchall()
    got = [tuple(r) for r in getattr(jobs, name)(spark, odd_dir).collect()]
    assert _same_rows(expected, got), name
