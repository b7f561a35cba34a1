"""Current results and what follows from them: rankings, course difficulty,
returning athletes and spelling variants of race names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from racelake.functions.keys import event_key
from racelake.settings import CALENDAR_END, CALENDAR_START

EDITION = ("event_name", "event_dates", "event_value", "event_unit")
CURRENT_COLUMNS = ("athlete_id", *EDITION, "performance_seconds", "performance_km", "landed_at", "revised")


def current_results(valid: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """One result per athlete and race edition, the one landed last.

    ``valid`` holds parsed rows that pass the cleaning rules, repeats included,
    with ``landed_at``; rows without a source athlete id must be left out
    before. Of rows landed at the same time the best performance counts.
    ``revised`` tells whether different performances have landed.

    ``stored`` is an earlier outcome to merge the rows into. The order of
    merges does not matter, and merging rows again changes nothing. The
    athlete's gender is carried along as the last column.
    """
    columns = [*CURRENT_COLUMNS, "athlete_gender"]
    rows = valid.withColumn("revised", F.lit(False)).select(*columns)
    if stored is not None:
        rows = rows.unionByName(stored.select(*columns))
    # Fewer seconds or more kilometres are better; a row has one of the two.
    latest = F.max(F.struct("landed_at", (-F.col("performance_seconds")).alias("fast"), F.col("performance_km").alias("far")))
    differs = [~F.min(c).eqNullSafe(F.max(c)) for c in ("performance_seconds", "performance_km")]
    # Few rows share an edition and athlete, so they are exchanged before they are
    # sorted, not sorted on both sides. The length, a decimal number, would be
    # compared in a normal form and need another exchange.
    return (
        rows.repartition("athlete_id", "event_name", "event_dates", "event_unit")
        .groupBy("athlete_id", *EDITION)
        .agg(latest.alias("latest"), (F.bool_or("revised") | differs[0] | differs[1]).alias("revised"), F.max("athlete_gender").alias("athlete_gender"))
        .select(
            "athlete_id",
            *EDITION,
            (-F.col("latest.fast")).alias("performance_seconds"),
            F.col("latest.far").alias("performance_km"),
            "latest.landed_at",
            "revised",
            "athlete_gender",
        )
    )


def race_rankings(current: DataFrame) -> DataFrame:
    """Every athlete's place in each race edition, overall and within the
    gender group, and the gap to the best in seconds or kilometres.

    Equal performances share a place, and the places after them are skipped.
    All windows share one exchange by edition; an edition has no more rows
    than the race had starters.
    """
    gender = F.when(F.col("athlete_gender").isin("F", "W"), "W").when(F.col("athlete_gender") == "M", "M").otherwise("other")
    edition = Window.partitionBy(*EDITION)
    score = F.coalesce(F.col("performance_seconds").cast("double"), -F.col("performance_km"))
    return (
        current.withColumns({"gender_group": gender, "score": score})
        .withColumns(
            {
                "place": F.rank().over(edition.orderBy("score")).cast("long"),
                "gender_place": F.rank().over(Window.partitionBy(*EDITION, "gender_group").orderBy("score")).cast("long"),
                "finishers": F.count(F.lit(1)).over(edition),
                "gap": F.col("score") - F.min("score").over(edition),
            }
        )
        .select("athlete_id", *EDITION, "gender_group", "place", "gender_place", "finishers", "gap")
    )


def course_difficulty(current: DataFrame) -> DataFrame:
    """How fast each race runs: the mean of its athletes' speed there over
    their mean speed in other races of that length. Below 1 is slower.

    Athletes without another race of the length are left out. Results are
    summed per athlete and race first, so only these sums are compared.
    """
    distance = F.col("event_value") / (F.col("performance_seconds") / 3600)
    speed = F.when(F.col("event_unit") == "h", F.col("performance_km") / F.col("event_value")).otherwise(distance)
    own = current.groupBy("athlete_id", "event_name", "event_value", "event_unit").agg(F.sum(speed).alias("speeds"), F.count(F.lit(1)).alias("n"))
    same_length = Window.partitionBy("athlete_id", "event_value", "event_unit")
    others = own.withColumns(
        {"other_speeds": F.sum("speeds").over(same_length) - F.col("speeds"), "other_n": F.sum("n").over(same_length) - F.col("n")}
    ).where("other_n > 0")
    ratios = F.col("speeds") / (F.col("other_speeds") / F.col("other_n"))
    return others.groupBy("event_name", "event_value", "event_unit").agg(
        F.sum("n").alias("results"), F.count(F.lit(1)).alias("athletes"), (F.sum(ratios) / F.sum("n")).alias("speed_ratio")
    )


def athlete_retention(valid: DataFrame) -> DataFrame:
    """How many athletes of each debut year race again in each later year.

    ``valid`` holds parsed rows that pass the cleaning rules; those without a
    source athlete id or a start date in the calendar do not count. Women are
    coded F or W, which does not make two athletes of one.
    """
    gender = F.when(F.col("athlete_gender") == "F", "W").otherwise(F.col("athlete_gender"))
    athletes = (
        valid.where(F.col("source_athlete_id").isNotNull() & F.col("event_start_date").between(F.lit(CALENDAR_START), F.lit(CALENDAR_END)))
        .groupBy("source_athlete_id", "athlete_year_of_birth", "athlete_country", gender.alias("gender"))
        .agg(F.collect_set(F.year("event_start_date")).alias("years"))
    )
    active = athletes.select(F.array_min("years").alias("debut_year"), F.explode("years").alias("year"))
    counts = active.groupBy("debut_year", (F.col("year") - F.col("debut_year")).alias("years_since")).agg(F.count(F.lit(1)).alias("athletes"))
    cohort = F.max("athletes").over(Window.partitionBy("debut_year"))  # all of them are active in their first year
    return counts.withColumn("cohort", cohort).select("debut_year", "years_since", "cohort", "athletes", (F.col("athletes") / F.col("cohort")).alias("share"))


def _plain_name(name: str) -> Column:
    return F.trim(F.regexp_replace(F.lower(name), r"[ \t\n\r\u00A0]+", " "))


def event_name_variants(clean: DataFrame) -> DataFrame:
    """Race names that differ only in case or white space, each with its main
    spelling: the one with the most results, then the first by code points."""
    names = clean.where("event_name is not null").groupBy("event_name").agg(F.count(F.lit(1)).alias("results")).withColumn("plain", _plain_name("event_name"))
    alike = Window.partitionBy("plain")
    return (
        names.withColumns(
            {
                "spellings": F.count(F.lit(1)).over(alike),
                "main_name": F.first("event_name").over(alike.orderBy(F.desc("results"), "event_name")),
            }
        )
        .where("spellings > 1")
        .select("event_name", event_key("event_name").alias("event_id"), "results", "main_name", event_key("main_name").alias("main_event_id"))
    )
