"""Parsing: landed result rows to typed columns and surrogate keys.

One projection over the raw rows; no shuffle. The same operator serves batch
and streaming input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racelake.functions import keys, measures
from racelake.settings import DEFAULT_RULES, CleaningRules

# Output order of parse_results: raw columns that cleaning later drops, the
# source id, the carried-over columns, then the derived ones.
PARSED_COLUMNS = (
    "event_distancelength",
    "athlete_performance",
    "athlete_club",
    "athlete_average_speed",
    "source_athlete_id",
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


def parse_results(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Derive typed measures and keys for every raw row; repeats are kept.

    Extra input columns (e.g. ``source_file``) are carried after the parsed
    columns. The country is upper-cased (not trimmed) before it is hashed or
    compared; the athlete id is rebuilt before the result id hashes it.
    """
    extra = [c for c in raw.columns if c not in PARSED_COLUMNS]
    step1 = raw.withColumns(
        {
            "athlete_country": F.upper("athlete_country"),
            "event_value": measures.event_value("event_distancelength"),
            "event_unit": measures.event_unit("event_distancelength"),
            "_perf_token": measures.performance_token("athlete_performance"),
            "event_start_date": measures.start_date("event_dates", rules),
        }
    )
    # The token's parts get their own column so the split runs once per row
    # (a split repeated inside a conditional branch is not shared).
    step1 = step1.withColumn("_perf_parts", measures.clock_parts("_perf_token"))
    step2 = step1.withColumns(
        {
            "performance_seconds": measures.performance_seconds(
                "_perf_token", "event_unit", rules, parts="_perf_parts"
            ),
            "performance_km": measures.performance_km("_perf_token", "event_unit", rules),
            "event_type": measures.event_type("event_unit", rules),
            "athlete_age": measures.athlete_age(),
            "athlete_id": keys.athlete_key(),
            "event_id": keys.event_key(),
            "date_id": measures.date_key("event_start_date"),
        }
    )
    step3 = step2.withColumns(
        {
            "athlete_avg_speed_kmh": measures.average_speed_kmh(
                "event_unit", "event_value", "performance_seconds", "performance_km", rules
            ),
            "result_id": keys.result_key(),
        }
    )
    return step3.select(*PARSED_COLUMNS, *extra)


def evaluated_once(df: DataFrame) -> DataFrame:
    """Pin the columns of ``df`` so that later filters read them instead of
    recomputing them.

    Filters on derived columns are normally pushed below the projection
    that derives them, inlining the whole parse (several regular
    expressions, splits and casts per rule) into each predicate. Emitting
    the row through a one-element generator keeps the parse in a single
    projection: predicates on generated columns cannot move below it, and
    the generator itself is code-generated with no extra exchange.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def surrogate_keys(raw: DataFrame) -> DataFrame:
    """Only the source columns the keys read, and the four keys."""
    country = F.upper("athlete_country")
    athlete_id = keys.athlete_key(country=country)
    return raw.select(
        "source_athlete_id",
        "event_name",
        "event_dates",
        "athlete_performance",
        athlete_id.alias("athlete_id"),
        keys.event_key().alias("event_id"),
        keys.result_key(athlete_id=athlete_id).alias("result_id"),
        measures.date_key(measures.start_date()).alias("date_id"),
    )
