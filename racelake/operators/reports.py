"""Business views and questions over the star schema.

Plan shape: the fact is first reduced by its join keys (count, sums, minima
and maxima are decomposable), and only then joined to the dimensions and
rolled up. The fact never crosses the network whole: each mapper combines
its rows per key, so a race series with a large share of all results turns
into a few partial rows before the exchange. The calendar, whose size is fixed,
is broadcast; other dimensions are joined by key, and adaptive execution may
turn those joins into broadcasts once their real sizes are known.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racelake.operators.star import Star


def _hours(c: Column) -> Column:
    return c / F.lit(3600.0)


def _mean(total: Column, count: Column) -> Column:
    return F.try_divide(total, count.cast("double"))


def _round2(c: Column) -> Column:
    """Two decimal places, halves away from zero."""
    return F.round(c, 2)


def _events(star: Star, event_type: str) -> DataFrame:
    return star.dim_event.filter(F.col("event_type") == event_type)


def _fact_partials(fact: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Decomposable partial aggregates of the fact per key tuple."""
    s, km, v = F.col("performance_seconds"), F.col("performance_km"), F.col("athlete_avg_speed_kmh")
    return fact.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(s).alias("_s_sum"),
        F.count(s).alias("_s_cnt"),
        F.min(s).alias("_s_min"),
        F.sum(km).alias("_km_sum"),
        F.count(km).alias("_km_cnt"),
        F.max(km).alias("_km_max"),
        F.sum(v).alias("_v_sum"),
        F.count(v).alias("_v_cnt"),
    )


def _countries(star: Star) -> DataFrame:
    return star.dim_country


def view_distance_top_countries(star: Star) -> DataFrame:
    """Finishers, mean and fastest hours of distance races by country and
    race length, most finishers first. A repeated lookup code counts again."""
    parts = _fact_partials(star.fct_results, ["event_id", "country_id"])
    events = _events(star, "distance").select("event_id", "event_value", "event_unit")
    joined = parts.join(events, "event_id").join(_countries(star), "country_id")
    out = joined.groupBy(
        "country_code",
        "country_name",
        "continent",
        F.col("event_value").alias("distance_value"),
        "event_unit",
    ).agg(
        F.sum("_n").alias("finishers"),
        _hours(_mean(F.sum("_s_sum"), F.sum("_s_cnt"))).alias("avg_hours"),
        _hours(F.min("_s_min")).alias("fastest_hours"),
    )
    return out.orderBy(F.desc("finishers"), "country_code", "distance_value", "event_unit")


def view_distance_age_performance(
    star: Star, min_age: int = 18, max_age: int = 90
) -> DataFrame:
    """Runners, mean hours and mean speed of distance races by athlete age
    and race length; the speed is the mean of per-result speeds."""
    fact = star.fct_results.filter(F.col("athlete_age").between(min_age, max_age))
    parts = _fact_partials(fact, ["event_id", "athlete_age"])
    events = _events(star, "distance").select("event_id", "event_value", "event_unit")
    out = (
        parts.join(events, "event_id")
        .groupBy("athlete_age", F.col("event_value").alias("distance_value"), "event_unit")
        .agg(
            F.sum("_n").alias("runners"),
            _hours(_mean(F.sum("_s_sum"), F.sum("_s_cnt"))).alias("avg_hours"),
            _mean(F.sum("_v_sum"), F.sum("_v_cnt")).alias("avg_speed_kmh"),
        )
    )
    return out.orderBy("athlete_age", "distance_value", "event_unit")


def view_duration_country_avg(star: Star) -> DataFrame:
    """Runners, mean and best distance of time-limited races by country and
    time limit, most runners first."""
    parts = _fact_partials(star.fct_results, ["event_id", "country_id"])
    events = _events(star, "duration").select("event_id", "event_value")
    joined = parts.join(events, "event_id").join(_countries(star), "country_id")
    out = joined.groupBy(
        "country_code", "country_name", "continent", F.col("event_value").alias("hours")
    ).agg(
        F.sum("_n").alias("runners"),
        _mean(F.sum("_km_sum"), F.sum("_km_cnt")).alias("avg_km"),
        F.max("_km_max").alias("best_km"),
    )
    return out.orderBy(F.desc("runners"), "country_code", "hours")


def _duration_results(star: Star, hours: float | None = None) -> DataFrame:
    """Fact rows of time-limited events with their event, day and country;
    the country comes from the fact's own country id."""
    events = _events(star, "duration")
    if hours is not None:
        events = events.filter(F.col("event_value") == hours)
    events = events.select("event_id", "event_name", F.col("event_value").alias("hours"))
    fact = star.fct_results.select(
        "athlete_id", "event_id", "country_id", "date_id", "performance_km"
    )
    countries = _countries(star).select("country_id", "country_code", "country_name")
    calendar = F.broadcast(star.dim_date.select("date_id", "year"))
    return fact.join(events, "event_id").join(calendar, "date_id").join(countries, "country_id")


def _longest(df: DataFrame, k: int) -> DataFrame:
    """The k rows with the greatest distance (NULL last); ties are broken by
    readable columns, then the athlete key, so the answer is repeatable."""
    return df.orderBy(
        F.col("performance_km").desc_nulls_last(),
        F.col("year").asc_nulls_last(),
        F.col("event_name").asc_nulls_last(),
        F.col("country_code").asc_nulls_last(),
        F.col("athlete_id"),
    ).limit(k)


def _longest_with_athletes(star: Star, k: int, hours: float | None = None) -> DataFrame:
    """The k longest time-limited results with their athletes. Each result has
    its athlete, so only the k rows are joined to the athlete dimension."""
    top = _longest(_duration_results(star, hours), k)
    return _longest(top.join(star.dim_athlete.select("athlete_id", "athlete_gender"), "athlete_id"), k)


def view_duration_top_distance(star: Star, k: int = 200) -> DataFrame:
    """The k longest distances covered in time-limited races, with athlete,
    country, race and year; an athlete may appear many times."""
    top = _longest_with_athletes(star, k)
    return top.select(
        "athlete_id",
        "athlete_gender",
        "country_code",
        "country_name",
        "event_name",
        "hours",
        "performance_km",
        "year",
    )


def top_24h_athletes(star: Star, hours: float = 24, k: int = 10) -> DataFrame:
    """The k longest distances covered in races of the given time limit."""
    top = _longest_with_athletes(star, k, hours)
    return top.select(
        "athlete_id", "athlete_gender", "country_code", "event_name", "performance_km", "year"
    )


def headline_kpis(star: Star) -> DataFrame:
    """Results, athletes, events and countries represented, as one row.

    One aggregate over a union of narrow projections: no join, one pass.
    """
    src = F.col("_src")
    union = (
        star.fct_results.select(F.lit("f").alias("_src"), "country_id")
        .unionByName(star.dim_athlete.select(F.lit("a").alias("_src"), F.lit(None).cast("bigint").alias("country_id")))
        .unionByName(star.dim_event.select(F.lit("e").alias("_src"), F.lit(None).cast("bigint").alias("country_id")))
    )
    return union.agg(
        F.count_if(src == "f").alias("total_results"),
        F.count_if(src == "a").alias("unique_athletes"),
        F.count_if(src == "e").alias("unique_events"),
        F.count_distinct(F.col("country_id")).alias("countries_represented"),
    )


def finishers_per_year(star: Star) -> DataFrame:
    """Results per calendar year; undated results and dates outside the
    calendar vanish."""
    per_day = star.fct_results.groupBy("date_id").agg(F.count(F.lit(1)).alias("_n"))
    calendar = F.broadcast(star.dim_date.select("date_id", "year"))
    return (
        per_day.join(calendar, "date_id")
        .groupBy("year")
        .agg(F.sum("_n").alias("finishers"))
        .orderBy("year")
    )


def finish_time_for_distance(star: Star, length: float = 100, unit: str = "km") -> DataFrame:
    """One row: finishers, mean and fastest hours for one race length; with
    no matching result 0, NULL, NULL."""
    events = _events(star, "distance").filter(
        (F.col("event_value") == length) & (F.col("event_unit") == unit)
    )
    parts = _fact_partials(star.fct_results, ["event_id"]).join(
        events.select("event_id"), "event_id"
    )
    return parts.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("finishers"),
        _round2(_hours(_mean(F.sum("_s_sum"), F.sum("_s_cnt")))).alias("avg_hours"),
        _round2(_hours(F.min("_s_min"))).alias("fastest_hours"),
    )


def finish_time_by_distance(star: Star, lengths: Sequence[float] = (50, 100)) -> DataFrame:
    """Mean and fastest finish hours per length in the list, by unit."""
    events = _events(star, "distance").filter(F.col("event_value").isin(*lengths))
    parts = _fact_partials(star.fct_results, ["event_id"])
    out = (
        parts.join(events.select("event_id", "event_value", "event_unit"), "event_id")
        .groupBy(F.col("event_value").alias("distance"), "event_unit")
        .agg(
            F.sum("_n").alias("finishers"),
            _round2(_hours(_mean(F.sum("_s_sum"), F.sum("_s_cnt")))).alias("avg_hours"),
            _round2(_hours(F.min("_s_min"))).alias("fastest_hours"),
        )
    )
    return out.orderBy("distance", "event_unit")


def gender_comparison(
    star: Star, length: float = 50, unit: str = "km", genders: Sequence[str] = ("M", "W")
) -> DataFrame:
    """Finishers, mean hours and mean speed per gender (as the athlete
    dimension records it) over one race length."""
    events = _events(star, "distance").filter(
        (F.col("event_value") == length) & (F.col("event_unit") == unit)
    )
    fact = star.fct_results.join(events.select("event_id"), "event_id")
    per_athlete = _fact_partials(fact, ["athlete_id"])
    athletes = star.dim_athlete.filter(F.col("athlete_gender").isin(*genders)).select(
        "athlete_id", "athlete_gender"
    )
    out = (
        per_athlete.join(athletes, "athlete_id")
        .groupBy("athlete_gender")
        .agg(
            F.sum("_n").alias("finishers"),
            _round2(_hours(_mean(F.sum("_s_sum"), F.sum("_s_cnt")))).alias("avg_hours"),
            _round2(_mean(F.sum("_v_sum"), F.sum("_v_cnt"))).alias("avg_speed_kmh"),
        )
    )
    return out.orderBy("athlete_gender")


def top_countries(star: Star, k: int = 10) -> DataFrame:
    """The k (country name, continent) pairs with the most results."""
    per_country = star.fct_results.groupBy("country_id").agg(F.count(F.lit(1)).alias("_n"))
    out = (
        per_country.join(_countries(star), "country_id")
        .groupBy("country_name", "continent")
        .agg(F.sum("_n").alias("finishers"))
    )
    return out.orderBy(
        F.desc("finishers"), F.col("country_name").asc_nulls_last(), F.col("continent").asc_nulls_last()
    ).limit(k)


def event_result_count(star: Star, name: str) -> DataFrame:
    """Number of fact rows of the event with exactly this name (0 if none)."""
    events = star.dim_event.filter(F.col("event_name") == F.lit(name)).select("event_id")
    per_event = star.fct_results.groupBy("event_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_event.join(events, "event_id").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("results")
    )


def orphan_countries(star: Star) -> DataFrame:
    """Fact rows whose country id matches no lookup row, NULL ids included."""
    per_country = star.fct_results.groupBy("country_id").agg(F.count(F.lit(1)).alias("_n"))
    ids = star.dim_country.select("country_id").dropDuplicates()
    return per_country.join(ids, "country_id", "left_anti").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphans")
    )


def approx_finish_time_quantiles(star: Star, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile finish hours per race
    length and unit of distance races (rank error about 1/accuracy)."""
    events = _events(star, "distance").select("event_id", "event_value", "event_unit")
    fact = star.fct_results.filter(F.col("performance_seconds").isNotNull()).select(
        "event_id", "performance_seconds"
    )
    hours = _hours(F.col("performance_seconds"))
    q = F.percentile_approx(hours, [0.1, 0.5, 0.9], accuracy)
    out = (
        fact.join(events, "event_id")
        .groupBy(F.col("event_value").alias("distance_value"), "event_unit")
        .agg(F.count(F.lit(1)).alias("finishers"), q.alias("_q"))
    )
    return out.select(
        "distance_value",
        "event_unit",
        "finishers",
        F.col("_q")[0].alias("p10_hours"),
        F.col("_q")[1].alias("p50_hours"),
        F.col("_q")[2].alias("p90_hours"),
    )


def athlete_results_history(clean: DataFrame) -> DataFrame:
    """Per rebuilt athlete, event year and race length: results, distinct
    events, best and mean finish hours (distance races), longest and mean
    distance (time-limited races) and mean speed, for athlete pages.

    Reads cleaned rows rather than the star so that each result keeps the
    year and length of the edition it was run in; a race that later changed
    length would otherwise file an old best time under the new distance.
    The grouped aggregate combines each mapper's rows first, and the
    distinct event count is spread by (athlete, event) before the final
    exchange, so an athlete with a large share of all results never lands
    whole in one task. Gender, country and birth year are constant per
    rebuilt athlete and live in the athlete dimension; leaving them out
    keeps every aggregate buffer fixed-width, so the plan hash-aggregates."""
    s, km = F.col("performance_seconds"), F.col("performance_km")
    return clean.groupBy(
        "athlete_id", "year_of_event", "event_type", "event_value", "event_unit"
    ).agg(
        F.count(F.lit(1)).alias("results"),
        F.count_distinct("event_id").alias("events"),
        _hours(F.min(s)).alias("best_hours"),
        _hours(F.avg(s)).alias("avg_hours"),
        F.max(km).alias("best_km"),
        F.avg(km).alias("avg_km"),
        F.avg("athlete_avg_speed_kmh").alias("avg_speed_kmh"),
    )


def event_course_records(clean: DataFrame) -> DataFrame:
    """Per event and race length: the record performance (fastest finish of
    a distance race, longest distance of a time-limited race), the number of
    results run at that length, and every result that set the record, with
    its athlete and year. Tied holders each get a row.

    The records come from a grouped ``min``/``max`` with map-side partial
    aggregation; the holders are found by joining the cleaned rows to the
    records (one row per event and length), broadcast when its row count is
    within bound and joined by key otherwise. No window sorts a race's
    results in one task, so a race with a large share of all rows stays
    spread."""
    keys = ["event_id", "event_type", "event_value", "event_unit"]
    s, km = F.col("performance_seconds"), F.col("performance_km")
    records = clean.groupBy(*keys).agg(
        F.min(s).alias("_best_s"),
        F.max(km).alias("_best_km"),
        F.count(F.lit(1)).alias("results"),
    )
    holders = clean.join(records, keys).filter(
        (s == F.col("_best_s")) | (km == F.col("_best_km"))
    )
    return holders.select(
        *keys,
        "event_name",
        "athlete_id",
        "year_of_event",
        _hours(F.col("_best_s")).alias("record_hours"),
        F.col("_best_km").alias("record_km"),
        "results",
    )
