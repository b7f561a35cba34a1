"""Star schema: four dimensions and one fact over the cleaned results.

Join strategy
-------------
* ``dim_country`` is the hand-made country lookup and ``dim_date`` a
  generated calendar; both have a size fixed by their definition, and
  the planner broadcasts the lookup where its size allows.
* ``dim_event`` and ``dim_athlete`` grow with the data. They are built by a
  hash-partitioned reduction with map-side partial aggregation, so a race
  series holding a large share of all rows is combined on each mapper before
  any exchange.
* "Latest" attributes are the ``max`` of a struct led by the start date: one
  pass, no window, no join back; NULL-date rows are nulled out first so they
  never count.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racelake.functions import keys
from racelake.functions.measures import date_key
from racelake.settings import CALENDAR_END, CALENDAR_START, FACT_COLUMNS


def dim_country(countries: DataFrame, unique_codes: bool = False) -> DataFrame:
    """One row per lookup row (no dedup, trimming or case change), keyed by a
    hash of the code, so a repeated code repeats its id.

    With ``unique_codes`` (a correction, off by default) a repeated code
    keeps one row, the least (name, continent), so it no longer multiplies
    fact rows and country counts.
    """
    if unique_codes:
        pick = F.min(F.struct("country_name", "continent")).alias("_row")
        countries = countries.groupBy("country_code").agg(pick).select(
            "country_code", "_row.country_name", "_row.continent"
        )
    return countries.select(
        keys.country_key("country_code").alias("country_id"),
        "country_code",
        "country_name",
        "continent",
    )


def dim_date(
    spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """Inclusive daily calendar; ``weekday`` is the full English day name."""
    days = spark.range(1).select(
        F.explode(
            F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))
        ).alias("date")
    )
    d = F.col("date")
    return days.select(
        date_key(d).alias("date_id"),
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.date_format(d, "EEEE").alias("weekday"),
        F.quarter(d).alias("quarter"),
    )


def _latest(group_key: str, attrs: list[str], df: DataFrame) -> DataFrame:
    """Per group, the attributes of the row with the greatest start date;
    ties go to the greatest attribute tuple (NULL lowest). Rows without a
    date never count; a group without any date gets NULL attributes."""
    ordered = F.struct(F.col("event_start_date").alias("_d"), *[F.col(a) for a in attrs])
    pick = F.max(F.when(F.col("event_start_date").isNotNull(), ordered)).alias("_latest")
    reduced = df.groupBy(group_key).agg(pick)
    return reduced.select(group_key, *[F.col(f"_latest.{a}").alias(a) for a in attrs])


def dim_event(silver: DataFrame) -> DataFrame:
    """One row per event id with its latest name, type, unit, length and
    finisher count. A race that changed length reports its latest length."""
    attrs = ["event_name", "event_type", "event_unit", "event_value", "event_number_of_finishers"]
    latest = _latest("event_id", attrs, silver.select("event_id", "event_start_date", *attrs))
    return latest.withColumnRenamed("event_number_of_finishers", "number_of_finishers")


def country_code_ids(dim_country_df: DataFrame) -> DataFrame:
    """Distinct (code, id) pairs, so a repeated lookup code cannot add rows
    to a join that must keep one row per key."""
    return dim_country_df.select("country_code", "country_id").dropDuplicates(["country_code"])


def dim_athlete(silver: DataFrame, dim_country_df: DataFrame) -> DataFrame:
    """One row per rebuilt athlete id with the latest gender, age category,
    birth year and country, and the country id of that code (NULL if the
    code is not in the lookup)."""
    attrs = ["athlete_gender", "athlete_age_category", "athlete_year_of_birth", "athlete_country"]
    latest = _latest("athlete_id", attrs, silver.select("athlete_id", "event_start_date", *attrs))
    codes = country_code_ids(dim_country_df)
    return latest.join(codes, latest.athlete_country == codes.country_code, "left").select(
        "athlete_id", *attrs, "country_id"
    )


def fct_results(silver: DataFrame, dim_country_df: DataFrame) -> DataFrame:
    """Five keys and four measures per cleaned result. Every lookup row whose
    code equals the athlete country matches (a code listed k times gives k
    rows); a result with no such code stays once with a NULL country id."""
    lookup = dim_country_df.select("country_code", "country_id")
    joined = silver.join(lookup, silver.athlete_country == lookup.country_code, "left")
    return joined.select(*FACT_COLUMNS)


@dataclass(frozen=True)
class Star:
    """The five published star tables."""

    fct_results: DataFrame
    dim_event: DataFrame
    dim_athlete: DataFrame
    dim_country: DataFrame
    dim_date: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_country": self.dim_country,
            "dim_date": self.dim_date,
            "dim_event": self.dim_event,
            "dim_athlete": self.dim_athlete,
            "fct_results": self.fct_results,
        }


def build_star(
    spark: SparkSession, silver: DataFrame, countries: DataFrame, unique_codes: bool = False
) -> Star:
    """All five tables from the cleaned results and the raw country lookup."""
    country = dim_country(countries, unique_codes)
    return Star(
        fct_results=fct_results(silver, country),
        dim_event=dim_event(silver),
        dim_athlete=dim_athlete(silver, country),
        dim_country=country,
        dim_date=dim_date(spark),
    )
