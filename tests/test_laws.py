"""Laws of the jobs that have no SQL statement, checked on the sf0.01
tables against brute-force computations in pandas or exact Spark
aggregates."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from racelake.operators.star import build_star
from racelake.plans import jobs
from racelake.settings import RESULT_IDENTITY
from racelake.sources.tables import read_countries


@pytest.fixture(scope="module")
def clean(spark, sf001):
    return jobs.clean_results(spark, sf001)


@pytest.fixture(scope="module")
def star(spark, sf001, clean):
    return build_star(spark, clean, read_countries(spark, sf001))


def test_clean_rows_are_parsed_rows_with_unique_keys(spark, sf001, clean):
    parsed = jobs.parse_results(spark, sf001).select(*clean.columns).distinct()
    n = clean.count()
    assert clean.select(*RESULT_IDENTITY).distinct().count() == n
    matched = clean.join(parsed, [clean[c].eqNullSafe(parsed[c]) for c in clean.columns], "left_semi")
    assert matched.count() == n
    one_measure = F.col("performance_seconds").isNull() != F.col("performance_km").isNull()
    assert clean.filter(~one_measure).count() == 0


def test_fact_rows_follow_the_lookup_multiplicity(spark, sf001, clean, star):
    per_code = read_countries(spark, sf001).groupBy("country_code").count()
    expected = (
        clean.join(per_code, clean.athlete_country == per_code.country_code, "left")
        .select(F.sum(F.coalesce(F.col("count"), F.lit(1))))
        .collect()[0][0]
    )
    assert star.fct_results.count() == expected
    assert star.dim_athlete.select("athlete_id").distinct().count() == star.dim_athlete.count()
    assert star.dim_event.select("event_id").distinct().count() == star.dim_event.count()


def _pandas_star(star):
    return {name: df.toPandas() for name, df in star.tables().items()}


def test_top_distances_match_brute_force(star):
    from racelake.operators import reports

    t = _pandas_star(star)
    joined = (
        t["fct_results"]
        .merge(t["dim_event"][t["dim_event"].event_type == "duration"], on="event_id")
        .merge(t["dim_athlete"][["athlete_id", "athlete_gender"]], on="athlete_id")
        .merge(t["dim_country"], on="country_id")
        .merge(t["dim_date"][["date_id", "year"]], on="date_id")
    )
    want = sorted(joined.performance_km.dropna(), reverse=True)[:200]
    got = sorted((r.performance_km for r in reports.view_duration_top_distance(star).collect()), reverse=True)
    assert got == pytest.approx(want)
    j24 = joined[joined.event_value == 24]
    want24 = sorted(j24.performance_km.dropna(), reverse=True)[:10]
    got24 = sorted((r.performance_km for r in reports.top_24h_athletes(star).collect()), reverse=True)
    assert got24 == pytest.approx(want24)


def test_approx_distinct_athletes_within_bounds(clean):
    from racelake.operators.distributions import approx_distinct_athletes

    approx = approx_distinct_athletes(clean)
    exact = clean.groupBy("athlete_country", "year_of_event").agg(
        F.count_distinct("athlete_id").alias("exact"), F.count(F.lit(1)).alias("n")
    )
    keys = ["athlete_country", "year_of_event"]
    both = approx.join(exact, [approx[k].eqNullSafe(exact[k]) for k in keys]).toPandas()
    assert len(both) == exact.count() == approx.count()
    assert (both.results == both.n).all()
    small = both[both.exact <= 100]
    assert ((small.athletes - small.exact).abs() <= 5).all()
    large = both[both.exact > 100]
    if len(large):
        rel = (large.athletes - large.exact).abs() / large.exact
        assert (rel <= 0.15).all() and (rel <= 0.05).mean() >= 0.95


def _rank_ok(values, q, got) -> bool:
    s = sorted(values)
    n = len(s)
    exact_rank = max(1, math.ceil(q * n))
    lo = next(i for i, v in enumerate(s, 1) if v == got)
    hi = max(i for i, v in enumerate(s, 1) if v == got)
    tol = max(1, 0.01 * n)
    return lo - tol <= exact_rank <= hi + tol


def test_approx_quantiles_within_rank_error(star):
    from racelake.operators.reports import approx_finish_time_quantiles

    t = _pandas_star(star)
    joined = t["fct_results"].merge(
        t["dim_event"][t["dim_event"].event_type == "distance"], on="event_id"
    )
    joined = joined[joined.performance_seconds.notna()]
    for r in approx_finish_time_quantiles(star).collect():
        grp = joined[(joined.event_value == r.distance_value) & (joined.event_unit == r.event_unit)]
        hours = list(grp.performance_seconds / 3600.0)
        assert r.finishers == len(hours)
        for q, got in ((0.1, r.p10_hours), (0.5, r.p50_hours), (0.9, r.p90_hours)):
            assert _rank_ok(hours, q, got)


def test_speed_summary_against_exact(clean):
    from racelake.operators.audits import audit_speed_summary

    s = audit_speed_summary(clean).collect()[0]
    v = pd.Series([r[0] for r in clean.select("athlete_avg_speed_kmh").dropna().collect()])
    assert s["count"] == len(v)
    assert s["mean"] == pytest.approx(v.mean(), rel=1e-9)
    assert s["stddev"] == pytest.approx(v.std(ddof=1), rel=1e-9)
    assert (s["min"], s["max"]) == (v.min(), v.max())
    for q, got in ((0.25, s["p25"]), (0.5, s["p50"]), (0.75, s["p75"])):
        assert _rank_ok(list(v), q, got)


def test_sample_is_a_fair_subset(clean):
    from racelake.operators.distributions import sample_speeds

    rows = clean.filter(F.col("athlete_avg_speed_kmh").isNotNull())
    n = rows.count()
    sample = sample_speeds(clean)
    k = sample.count()
    assert abs(k - 0.05 * n) <= 4 * math.sqrt(0.05 * 0.95 * n)
    assert sample.join(rows, ["result_id", "athlete_avg_speed_kmh"], "left_anti").count() == 0
    mean_all, sd = rows.select(F.avg("athlete_avg_speed_kmh"), F.stddev("athlete_avg_speed_kmh")).first()
    mean_s = sample.select(F.avg("athlete_avg_speed_kmh")).first()[0]
    assert abs(mean_s - mean_all) <= 4 * sd / math.sqrt(k)


def _history_by_pandas(pdf: pd.DataFrame) -> dict:
    keys = ["athlete_id", "year_of_event", "event_type", "event_value", "event_unit"]
    out = {}
    for key, g in pdf.groupby(keys, dropna=False):
        s, km, v = g["performance_seconds"].dropna(), g["performance_km"].dropna(), g["athlete_avg_speed_kmh"].dropna()
        out[tuple(None if pd.isna(k) else k for k in key)] = (
            len(g),
            g["event_id"].dropna().nunique(),
            s.min() / 3600.0 if len(s) else None,
            s.mean() / 3600.0 if len(s) else None,
            km.max() if len(km) else None,
            km.mean() if len(km) else None,
            v.mean() if len(v) else None,
        )
    return out


def _same_values(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if x is None or y is None:
            if not (x is None and y is None):
                return False
        elif isinstance(x, float) or isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def test_athlete_history_matches_brute_force(clean):
    from racelake.operators import reports

    expected = _history_by_pandas(clean.toPandas())
    got = reports.athlete_results_history(clean).collect()
    assert len(got) == len(expected)
    for r in got:
        key = (r.athlete_id, r.year_of_event, r.event_type, r.event_value, r.event_unit)
        assert _same_values(tuple(r)[5:], expected[key]), key


def test_athlete_history_on_odd_rows(spark):
    from racelake.operators import reports

    # Made-up rows: one athlete running a race twice in a year, a race
    # whose length changed, a time-limited race and a hot athlete.
    cols = (
        "athlete_id long, year_of_event int, event_type string, event_value double, "
        "event_unit string, event_id long, "
        "performance_seconds long, performance_km double, athlete_avg_speed_kmh double"
    )
    rows = [
        (1, 2010, "distance", 50.0, "km", 10, 18000, None, 10.0),
        (1, 2010, "distance", 50.0, "km", 10, 21600, None, 50 / 6),
        (1, 2010, "distance", 50.0, "km", 11, 19800, None, 50 / 5.5),
        (1, 2011, "distance", 55.0, "km", 10, 23400, None, 55 / 6.5),
        (1, 2011, "duration", 24.0, "h", 12, None, 180.5, 180.5 / 24),
        (2, 2011, "duration", 24.0, "h", 12, None, 150.0, 6.25),
        (2, 2011, "duration", 24.0, "h", 12, None, 170.0, 170 / 24),
    ] + [(3, 2012, "distance", 100.0, "km", 20 + i % 3, 36000 + i, None, 10.0) for i in range(300)]
    df = spark.createDataFrame(rows, cols).repartition(5)
    expected = _history_by_pandas(df.toPandas())
    got = {
        (r.athlete_id, r.year_of_event, r.event_type, r.event_value, r.event_unit): tuple(r)[5:]
        for r in reports.athlete_results_history(df).collect()
    }
    assert got.keys() == expected.keys()
    for key, values in got.items():
        assert _same_values(values, expected[key]), key
    assert got[(1, 2010, "distance", 50.0, "km")][:4] == (3, 2, 5.0, 5.5)
    assert got[(2, 2011, "duration", 24.0, "h")][2] is None
    assert got[(2, 2011, "duration", 24.0, "h")][4] == 170.0
    assert got[(3, 2012, "distance", 100.0, "km")][:2] == (300, 3)


def _records_by_pandas(pdf: pd.DataFrame) -> set:
    keys = ["event_id", "event_type", "event_value", "event_unit"]
    out = set()
    for key, g in pdf.groupby(keys):
        best_s, best_km = g["performance_seconds"].min(), g["performance_km"].max()
        hit = (g["performance_seconds"] == best_s) | (g["performance_km"] == best_km)
        for r in g[hit].itertuples():
            out.add(
                (
                    *key,
                    r.event_name,
                    r.athlete_id,
                    r.year_of_event,
                    None if pd.isna(best_s) else round(best_s / 3600.0, 9),
                    None if pd.isna(best_km) else round(best_km, 9),
                    len(g),
                )
            )
    return out


def _records_by_spark(df) -> set:
    return {
        tuple(round(v, 9) if isinstance(v, float) else v for v in r)
        for r in df.collect()
    }


def test_course_records_match_brute_force(clean):
    from racelake.operators import reports

    got = reports.event_course_records(clean)
    assert got.count() == len(_records_by_spark(got))
    assert _records_by_spark(got) == _records_by_pandas(clean.toPandas())


def test_course_records_keep_ties_and_hot_races(spark):
    from racelake.operators import reports

    # Made-up rows: a tied distance record, a time-limited race, a race run
    # at two lengths and one race holding most rows.
    cols = (
        "event_id long, event_type string, event_value double, event_unit string, "
        "event_name string, athlete_id long, year_of_event int, "
        "performance_seconds long, performance_km double"
    )
    rows = [
        (1, "distance", 50.0, "km", "Hill Run", 10, 2010, 18000, None),
        (1, "distance", 50.0, "km", "Hill Run", 11, 2011, 18000, None),
        (1, "distance", 50.0, "km", "Hill Run", 12, 2011, 20000, None),
        (1, "distance", 55.0, "km", "Hill Run", 12, 2012, 21000, None),
        (2, "duration", 24.0, "h", "Day Loop", 13, 2015, None, 210.5),
        (2, "duration", 24.0, "h", "Day Loop", 14, 2016, None, 180.0),
    ] + [(3, "distance", 100.0, "km", "Big Race", 100 + i, 2020, 40000 + i, None) for i in range(500)]
    df = spark.createDataFrame(rows, cols).repartition(6)
    got = _records_by_spark(reports.event_course_records(df))
    assert got == _records_by_pandas(df.toPandas())
    assert {r[5] for r in got if r[0] == 1 and r[2] == 50.0} == {10, 11}
    assert [r[5] for r in got if r[0] == 1 and r[2] == 55.0] == [12]
    assert [(r[5], r[8], r[9]) for r in got if r[0] == 2] == [(13, 210.5, 2)]
    assert [(r[5], r[9]) for r in got if r[0] == 3] == [(100, 500)]
