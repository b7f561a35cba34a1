"""Column expressions that turn free-text race fields into typed measures.

Every expression is a native Spark expression (no Python UDF) and never
raises on bad text: parsing goes through ``try_cast`` / ``try_to_date`` and
array access through ``get``, so malformed input yields NULL whether or not
ANSI mode is on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from racelake.settings import DEFAULT_RULES, KM_PER_MILE, CleaningRules


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_double(c: str | Column) -> Column:
    """String to double, NULL when the text is not a number."""
    return _col(c).try_cast("double")


def event_value(length: str | Column = "event_distancelength") -> Column:
    """Leading run of digits and dots of the length text, as a double."""
    return try_double(F.regexp_extract(_col(length), r"^([0-9.]+)", 1))


def event_unit(length: str | Column = "event_distancelength") -> Column:
    """Trailing run of lower-case letters of the length text ('' if none).

    Matching is case-sensitive, so ``50KM`` has no unit and is later dropped.
    """
    return F.regexp_extract(_col(length), r"([a-z]+)$", 1)


def performance_token(perf: str | Column = "athlete_performance") -> Column:
    """Leading run of digits, colons and dots: ``2:58:03 h`` -> ``2:58:03``."""
    return F.regexp_extract(_col(perf), r"^([0-9:.]+)", 1)


def clock_parts(token: str | Column) -> Column:
    """The ``:``-separated parts of a performance token."""
    return F.split(_col(token), ":")


def clock_seconds(token: str | Column, parts: str | Column | None = None) -> Column:
    """``H:MM:SS`` to whole seconds; hours may exceed 24.

    The first three ``:``-parts are summed as doubles and truncated; a
    missing or non-numeric part gives NULL. Pass precomputed ``parts`` to
    split the token once.
    """
    parts = clock_parts(token) if parts is None else _col(parts)
    h = F.get(parts, 0).try_cast("double")
    m = F.get(parts, 1).try_cast("double")
    s = F.get(parts, 2).try_cast("double")
    return (h * 3600 + m * 60 + s).try_cast("bigint")


def performance_seconds(
    token: str | Column,
    unit: str | Column,
    rules: CleaningRules = DEFAULT_RULES,
    parts: str | Column | None = None,
) -> Column:
    """Finish time in seconds, for distance events only."""
    return F.when(_col(unit).isin(*rules.distance_units), clock_seconds(token, parts))


def performance_km(
    token: str | Column, unit: str | Column, rules: CleaningRules = DEFAULT_RULES
) -> Column:
    """Distance covered in km, for time-limited events only."""
    return F.when(_col(unit).isin(*rules.duration_units), _col(token).try_cast("double"))


def event_type(unit: str | Column, rules: CleaningRules = DEFAULT_RULES) -> Column:
    """``distance`` for km and mi events, anything else ``duration``."""
    return F.when(_col(unit).isin(*rules.distance_units), F.lit("distance")).otherwise(
        F.lit("duration")
    )


def average_speed_kmh(
    unit: str | Column,
    value: str | Column,
    seconds: str | Column,
    km: str | Column,
    rules: CleaningRules = DEFAULT_RULES,
) -> Column:
    """Speed recomputed from length and performance.

    Distance events: length / hours taken. Time-limited events: km / hours
    allowed. Miles are not converted, as published, unless
    ``rules.convert_miles`` is set.
    """
    unit, value, seconds, km = map(_col, (unit, value, seconds, km))
    length = value
    if rules.convert_miles:
        length = F.when(unit == "mi", value * F.lit(KM_PER_MILE)).otherwise(value)
    return F.when(
        unit.isin(*rules.distance_units) & (seconds > 0), length / (seconds / F.lit(3600.0))
    ).when(unit.isin(*rules.duration_units) & (value > 0), km / value)


def athlete_age(
    year: str | Column = "year_of_event", birth_year: str | Column = "athlete_year_of_birth"
) -> Column:
    """Event year minus birth year, truncated to an integer."""
    return (_col(year) - _col(birth_year)).try_cast("int")


def start_date(dates: str | Column = "event_dates", rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Text before the first ``-`` read as ``dd.MM.yyyy``; NULL if no such day.

    Full ranges (``dd.MM.yyyy-dd.MM.yyyy``) give their first day; short
    ranges (``05.-06.01.2018``, ``05.01.-06.01.2018``) give NULL unless
    ``rules.complete_date_ranges`` is set, in which case the missing month
    and year come from the end date.
    """
    text = _col(dates)
    parsed = F.try_to_date(F.substring_index(text, "-", 1), "dd.MM.yyyy")
    if not rules.complete_date_ranges:
        return parsed
    day_only = r"^([0-9]{2})\.-[0-9]{2}\.([0-9]{2})\.([0-9]{4})$"
    day_month = r"^([0-9]{2})\.([0-9]{2})\.-[0-9]{2}\.[0-9]{2}\.([0-9]{4})$"
    completed = F.coalesce(
        *[
            F.try_to_date(
                F.concat_ws(".", *[F.regexp_extract(text, p, i) for i in (1, 2, 3)]),
                "dd.MM.yyyy",
            )
            for p in (day_only, day_month)
        ]
    )
    return F.coalesce(parsed, completed)


def date_key(date: str | Column) -> Column:
    """Date as an integer ``yyyyMMdd``; NULL stays NULL."""
    d = _col(date)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")
