"""Who ran: traits that a result lacks, and athletes in two places at once.

The source's athlete ids are not unique: several people can share one. So an
athlete is an id together with birth year, gender and country.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racelake.settings import DEFAULT_RULES, CleaningRules

TRAITS = ("birth_year", "gender", "athlete_country")
ATHLETE = ("source_athlete_id", *TRAITS)

#: A day, or the first and last of several. The first may lack month or year.
_DAYS = r"^(?:([0-9]{2})\.(?:([0-9]{2})\.([0-9]{4})?)?-)?([0-9]{2})\.([0-9]{2})\.([0-9]{4})\z"


def _gender() -> Column:
    """Women are coded F or W, which does not make two athletes of one."""
    return F.when(F.col("athlete_gender") == "F", "W").otherwise(F.col("athlete_gender")).alias("gender")


def complete_athletes(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Results that lack a birth year, gender or country, filled in from other
    results of the same athlete where only one person can be meant.

    ``matches`` counts the people with the result's athlete id who agree with
    all traits that it has. Traits are filled in if there is exactly one, and a
    known trait never changes. Results without an athlete id are left out.

    People are counted under each combination of known traits beforehand, so
    every result looks up one count and is never compared with all people who
    share its id.
    """
    country = F.upper("athlete_country")
    results = raw.where("source_athlete_id is not null").select(
        *("source_athlete_id", "event_name", "event_dates", "event_distancelength", "athlete_performance", "source_file"),
        F.col("athlete_year_of_birth").alias("birth_year"),
        _gender(),
        F.when(country != rules.placeholder_country, country).alias("athlete_country"),
    )
    complete = reduce(Column.__and__, (F.col(t).isNotNull() for t in TRAITS))
    # The cube's NULLs stand for traits that a result may lack, as people have all.
    people = (
        results.where(complete)
        .select(*ATHLETE)
        .distinct()
        .cube(*ATHLETE)
        .agg(F.count(F.lit(1)).alias("people"), F.struct(*(F.min(t).alias(t) for t in TRAITS)).alias("person"))
        .where("source_athlete_id is not null")
    )
    lacking = results.where(~complete)
    agree = reduce(Column.__and__, (lacking[c].eqNullSafe(people[c]) for c in ATHLETE))
    filled = [F.when(F.col("people") == 1, F.col(f"person.{t}")).otherwise(lacking[t]).alias(t) for t in TRAITS]
    return lacking.join(people, agree, "left").select(
        *(lacking[c] for c in lacking.columns if c not in TRAITS), *filled, F.coalesce("people", F.lit(0)).cast("long").alias("matches")
    )


def schedule_conflicts(valid: DataFrame, variants: DataFrame) -> DataFrame:
    """Athletes with results in two different races that share a day.

    ``valid`` holds parsed rows that pass the cleaning rules, ``variants`` the
    main spelling of race names that have several. Rows without an athlete id,
    a race name or readable days are left out. There is one row for each
    athlete and pair of races with their dates.

    Two races first meet on the day when the later one starts. So only starts
    are looked up among the days of other races, which finds every pair once.
    """
    part = [F.regexp_extract("event_dates", _DAYS, i) for i in range(1, 7)]
    first = [F.when(own != "", own).otherwise(end) for own, end in zip(part[:3], part[3:], strict=True)]
    spelling = variants.select(F.col("event_name").alias("spelling"), "main_name")
    editions = (
        valid.where("source_athlete_id is not null and event_name is not null")
        .select("source_athlete_id", F.col("athlete_year_of_birth").alias("birth_year"), "athlete_country", _gender(), "event_name", "event_dates")
        .distinct()
        .join(spelling, F.col("event_name") == F.col("spelling"), "left")
        .select(
            *ATHLETE,
            F.coalesce("main_name", "event_name").alias("name"),
            F.col("event_dates").alias("dates"),
            F.try_to_date(F.concat_ws(".", *first), "dd.MM.yyyy").alias("first"),
            F.try_to_date(F.concat_ws(".", *part[3:]), "dd.MM.yyyy").alias("last"),
        )
        .where("first <= last")
        .distinct()
    )
    a, b = editions.alias("a"), editions.withColumn("day", F.explode(F.sequence("first", "last"))).alias("b")
    same_athlete = reduce(Column.__and__, (F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in ATHLETE))
    later = F.expr("a.name <> b.name and (a.first > b.first or a.name > b.name)")
    in_order = F.expr("a.name < b.name")
    pair = [F.struct(f"{side}.name", f"{side}.dates") for side in "ab"]
    return (
        a.join(b, same_athlete & (F.col("a.first") == F.col("b.day")) & later)
        .select(
            *(F.col(f"a.{c}") for c in ("source_athlete_id", "birth_year", "athlete_country", "gender")),
            F.when(in_order, pair[0]).otherwise(pair[1]).alias("one"),
            F.when(in_order, pair[1]).otherwise(pair[0]).alias("two"),
            (F.datediff(F.least("a.last", "b.last"), F.col("a.first")) + 1).alias("shared_days"),
        )
        .select(
            *("source_athlete_id", "birth_year", "athlete_country", "gender"),
            *(F.col(f"{race}.{c}").alias(f"event_{c}_{n}") for n, race in ((1, "one"), (2, "two")) for c in ("name", "dates")),
            "shared_days",
        )
    )
