"""Named cleaning rules.

Each rule is a boolean column that is TRUE for a row that passes. A rule that
evaluates to NULL has failed (three-valued logic drops the row in a filter,
and ``passes`` turns it into FALSE for audits and quarantine reasons). The
same predicates serve the cleaning filters, the rejection reasons and the
violation audits, so they cannot drift apart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from racelake.settings import (
    CLOCK_TIME_PATTERN,
    DEFAULT_RULES,
    DISTANCE_COVERED_PATTERN,
    STAGE_RACE_PATTERN,
    CleaningRules,
)


def passes(rule: Column) -> Column:
    """TRUE only when the rule is TRUE; NULL counts as failing."""
    return F.coalesce(rule, F.lit(False))


def valid_performance(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Distance events need a clock time, time-limited events a km distance;
    rows of any other unit fail."""
    unit, perf = F.col("event_unit"), F.col("athlete_performance")
    return (unit.isin(*rules.distance_units) & perf.rlike(CLOCK_TIME_PATTERN)) | (
        unit.isin(*rules.duration_units) & perf.rlike(DISTANCE_COVERED_PATTERN)
    )


def recent_year(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Event year at or after the first year kept (no upper bound)."""
    return F.col("year_of_event") >= rules.min_year


def is_stage_race(name: str | Column = "event_name") -> Column:
    """TRUE when the lower-cased name marks a sub-stage of a multi-day race."""
    c = F.lower(F.col(name) if isinstance(name, str) else name)
    # Every match holds one of these words; few names do, and the pattern is slow.
    return (c.contains("tap") | c.contains("stage")) & c.rlike(STAGE_RACE_PATTERN)


def not_stage_race() -> Column:
    """Passes for whole races; a NULL name fails."""
    return ~is_stage_race()


def plausible_speed(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Recomputed speed in (0, max]; NULL fails."""
    s = F.col("athlete_avg_speed_kmh")
    return (s > 0) & (s <= rules.max_speed_kmh)


def identified_athlete(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Known country (not the placeholder; NULL fails) and a birth year."""
    return (F.col("athlete_country") != rules.placeholder_country) & F.col(
        "athlete_year_of_birth"
    ).isNotNull()


def ordered_rules(rules: CleaningRules = DEFAULT_RULES) -> list[tuple[str, Column]]:
    """The row-level rules in the order cleaning applies them, with the
    reason name a failing row is quarantined under."""
    return [
        ("format", valid_performance(rules)),
        ("before_2000", recent_year(rules)),
        ("stage_race", not_stage_race()),
        ("speed", plausible_speed(rules)),
        ("unidentified", identified_athlete(rules)),
    ]
