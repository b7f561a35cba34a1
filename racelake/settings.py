"""Thresholds, names and constants shared by every layer of the pipeline."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class CleaningRules:
    """Parameters of the cleaning flow.

    The defaults are the published rules: results from 2000 on, speeds in
    (0, 30] km/h, and the unknown-country placeholder ``XXX``.
    """

    min_year: int = 2000
    max_speed_kmh: float = 30.0
    placeholder_country: str = "XXX"
    distance_units: tuple[str, ...] = ("km", "mi")
    duration_units: tuple[str, ...] = ("h",)
    # Corrections that change published answers; off by default.
    # convert_miles: speeds of mile races in km/h (published speeds are mph).
    convert_miles: bool = False
    # complete_date_ranges: read short ranges (05.-06.01.2018,
    # 05.01.-06.01.2018) with the month and year of their end date.
    complete_date_ranges: bool = False


KM_PER_MILE = 1.609344


DEFAULT_RULES = CleaningRules()

# Calendar bounds of the date dimension (inclusive).
CALENDAR_START = dt.date(2000, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)

# Stage races: sub-stages of multi-day tours. Matched against the lower-cased
# event name; "Stage Race" and "Backstage 1" are not stage races.
STAGE_RACE_PATTERN = r"etappe|etape|étape|\bstage\s+[0-9]"

# Performance formats accepted per event kind: a clock time for distance
# events, a distance in km for time-limited events.
CLOCK_TIME_PATTERN = r"^[0-9]+:[0-9]{2}:[0-9]{2}"
DISTANCE_COVERED_PATTERN = r"^[0-9.]+ km"

# Headers of a results CSV file, in the standard column order.
RESULT_CSV_HEADERS = (
    "Year of event",
    "Event dates",
    "Event name",
    "Event distance/length",
    "Event number of finishers",
    "Athlete performance",
    "Athlete club",
    "Athlete country",
    "Athlete year of birth",
    "Athlete gender",
    "Athlete age category",
    "Athlete average speed",
    "Athlete ID",
)

# Column names of the raw results table, in the same order as the headers.
# "Athlete ID" is stored as source_athlete_id, because the cleaned table
# replaces it with a rebuilt athlete key.
RAW_RESULT_COLUMNS = (
    "year_of_event",
    "event_dates",
    "event_name",
    "event_distancelength",
    "event_number_of_finishers",
    "athlete_performance",
    "athlete_club",
    "athlete_country",
    "athlete_year_of_birth",
    "athlete_gender",
    "athlete_age_category",
    "athlete_average_speed",
    "source_athlete_id",
)

# Declared types of the raw results columns (DDL), in standard order.
RAW_RESULT_DDL = (
    "year_of_event INT, event_dates STRING, event_name STRING, "
    "event_distancelength STRING, event_number_of_finishers INT, "
    "athlete_performance STRING, athlete_club STRING, athlete_country STRING, "
    "athlete_year_of_birth DOUBLE, athlete_gender STRING, "
    "athlete_age_category STRING, athlete_average_speed STRING, "
    "source_athlete_id BIGINT"
)

COUNTRY_COLUMNS = ("country_code", "country_name", "continent")
COUNTRY_DDL = "country_code STRING, country_name STRING, continent STRING"

# Columns of the cleaned wide table, in published order.
CLEAN_COLUMNS = (
    "year_of_event",
    "event_dates",
    "event_name",
    "event_number_of_finishers",
    "athlete_country",
    "athlete_year_of_birth",
    "athlete_gender",
    "athlete_age_category",
    "athlete_id",
    "event_value",
    "event_unit",
    "performance_seconds",
    "performance_km",
    "event_type",
    "athlete_avg_speed_kmh",
    "athlete_age",
    "event_start_date",
    "event_id",
    "date_id",
    "result_id",
)

# One cleaned row per distinct result: these columns identify it.
RESULT_IDENTITY = (
    "athlete_id",
    "event_name",
    "event_dates",
    "performance_seconds",
    "performance_km",
)

FACT_COLUMNS = (
    "result_id",
    "event_id",
    "athlete_id",
    "date_id",
    "country_id",
    "performance_seconds",
    "performance_km",
    "athlete_avg_speed_kmh",
    "athlete_age",
)
