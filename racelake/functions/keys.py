"""Surrogate keys computed from row content.

A stream cannot number rows globally, so every key is a pure function of the
row: equal inputs give equal keys on any executor, in any batch or run.
``xxhash64`` is Spark's chained XXH64 with seed 42 that skips NULL inputs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def athlete_key(
    source_id: str | Column = "source_athlete_id",
    birth_year: str | Column = "athlete_year_of_birth",
    gender: str | Column = "athlete_gender",
    country: str | Column = "athlete_country",
) -> Column:
    """Rebuilt athlete id: one source id can belong to several people, so the
    id is split by birth year, gender and (upper-cased) country.

    ``country`` must already be upper-cased. Birth year is hashed as its
    double text (``1978.0``); NULL attributes hash as ``''``.
    """
    return F.xxhash64(
        _col(source_id).cast("string"),
        F.coalesce(_col(birth_year).cast("string"), F.lit("")),
        F.coalesce(_col(gender), F.lit("")),
        F.coalesce(_col(country), F.lit("")),
    )


def event_key(name: str | Column = "event_name") -> Column:
    """First 15 hex digits of the name's SHA-256 as a non-negative 60-bit
    integer; NULL for a NULL name. Portable: any engine with SHA-256 can
    recompute it."""
    return F.conv(F.substring(F.sha2(_col(name), 256), 1, 15), 16, 10).cast("bigint")


def result_key(
    name: str | Column = "event_name",
    athlete_id: str | Column = "athlete_id",
    performance: str | Column = "athlete_performance",
    dates: str | Column = "event_dates",
) -> Column:
    """Result id: hash of the event name, rebuilt athlete id, raw performance
    text and raw date text, in that order."""
    return F.xxhash64(_col(name), _col(athlete_id), _col(performance), _col(dates))


def country_key(code: str | Column = "country_code") -> Column:
    """Country id: hash of the code exactly as written; NULL for NULL."""
    c = _col(code)
    return F.when(c.isNotNull(), F.xxhash64(c))
