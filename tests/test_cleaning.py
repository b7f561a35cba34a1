"""Cleaning rules, quarantine and the star schema on hand-written rows."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from racelake.functions.rules import is_stage_race
from racelake.operators import audits, distributions, reports
from racelake.operators.cleaning import clean_results, rejected_results
from racelake.operators.star import build_star
from racelake.settings import CLEAN_COLUMNS, COUNTRY_DDL
from tests.test_parsing import rows


def test_each_rule_drops_its_rows(spark):
    df = rows(
        spark,
        {},
        {"event_distancelength": "50KM"},
        {"athlete_performance": "DNF"},
        {"year_of_event": 1999},
        {"year_of_event": None},
        {"event_name": "Tour - Stage 2 (SWE)"},
        {"event_name": "Ultra Étape"},
        {"event_name": None},
        {"event_name": "Stage Race 100"},
        {"event_name": "Backstage 1"},
        {"event_name": "Stage1 Run"},
        {"athlete_performance": "0:10:00 h"},
        {"athlete_country": "XXX"},
        {"athlete_country": "xxx"},
        {"athlete_country": None},
        {"athlete_year_of_birth": None},
    )
    kept = clean_results(df).select("event_name", "athlete_country").collect()
    names = sorted((r.event_name, r.athlete_country) for r in kept)
    assert names == sorted(
        [
            ("Lake Run (SWE)", "SWE"),
            ("Stage Race 100", "SWE"),
            ("Backstage 1", "SWE"),
            ("Stage1 Run", "SWE"),
        ]
    )
    reasons = Counter(r.reason for r in rejected_results(df).collect())
    assert reasons == {
        "format": 2,
        "before_2000": 2,
        "stage_race": 3,
        "speed": 1,
        "unidentified": 4,
    }


def test_dedupe_and_quarantine_account_for_every_row(spark):
    df = rows(spark, {}, {}, {}, {"athlete_performance": "5:00:00 h "}, {"athlete_performance": "5:00:01 h"})
    clean = clean_results(df)
    assert clean.count() == 2
    assert tuple(clean.columns) == CLEAN_COLUMNS
    rej = rejected_results(df).collect()
    assert [r.reason for r in rej] == ["duplicate"] * 3
    assert clean.count() + len(rej) == df.count()


def _countries(spark, rows_):
    return spark.createDataFrame(rows_, COUNTRY_DDL)


def test_star_latest_attributes_and_repeated_codes(spark):
    df = rows(
        spark,
        {"event_dates": "01.01.2018", "event_distancelength": "50km", "event_number_of_finishers": 10},
        {"event_dates": "01.01.2019", "year_of_event": 2019, "event_distancelength": "56.5km",
         "athlete_performance": "5:30:00 h", "event_number_of_finishers": 20},
        {"event_dates": "05.-06.01.2020", "year_of_event": 2020, "event_distancelength": "100km",
         "athlete_performance": "9:00:00 h"},
        {"athlete_country": "NOR", "source_athlete_id": 2, "event_name": "Fjord Run"},
        {"athlete_country": "DEN", "source_athlete_id": 3, "event_name": "Fjord Run"},
    )
    countries = _countries(
        spark, [("SWE", "Sweden", "Europe"), ("SWE", "SWEDEN", "Europe"), ("NOR", "Norway", None)]
    )
    star = build_star(spark, clean_results(df), countries)
    events = {r.event_name: r for r in star.dim_event.collect()}
    lake = events["Lake Run (SWE)"]
    assert (lake.event_value, lake.number_of_finishers) == (56.5, 20)
    # one athlete row per id even though its country code is listed twice
    athletes = star.dim_athlete.collect()
    assert len(athletes) == 3
    assert sum(1 for a in athletes if a.country_id is None) == 1
    # the fact repeats results once per lookup row of the code
    assert star.fct_results.count() == 3 * 2 + 1 + 1
    assert reports.orphan_countries(star).collect()[0].orphans == 1
    orphans = {r.tbl: r.orphans for r in audits.audit_orphans(star).collect()}
    assert orphans == {"orphan event": 0, "orphan athlete": 0, "orphan country": 1}
    grain = {r.tbl: (r.rows, r.unique_keys) for r in audits.audit_grain(star).collect()}
    assert grain["dim_country"] == (3, 2)
    dates = audits.audit_orphan_dates(star).collect()[0]
    assert (dates.null_date_id, dates.outside_calendar) == (2, 0)
    # the repeated code counts again in country reports
    top = {(r.country_name, r.continent): r.finishers for r in reports.top_countries(star).collect()}
    assert top[("Sweden", "Europe")] == 6 and top[("Norway", None)] == 1
    kpi = reports.headline_kpis(star).collect()[0]
    assert (kpi.total_results, kpi.unique_athletes, kpi.unique_events) == (8, 3, 2)
    assert kpi.countries_represented == 2


def test_no_match_gives_zero_row(spark):
    df = rows(spark, {})
    star = build_star(spark, clean_results(df), _countries(spark, [("SWE", "Sweden", "Europe")]))
    r = reports.finish_time_for_distance(star, 100, "km").collect()
    assert [tuple(x) for x in r] == [(0, None, None)]
    assert reports.event_result_count(star, "nope").collect()[0].results == 0


def test_histogram_matches_brute_force(spark):
    values = [0.0, 0.5, 1.0, 1.0, 2.5, 9.99, 10.0, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = {r.bin: r["count"] for r in distributions.histogram(df, "x", 4).collect()}
    lo, hi = 0.0, 10.0
    w = (hi - lo) / 4
    want = Counter(min(int((v - lo) // w) + 1, 4) for v in values if v is not None)
    assert got == dict(want)
    const = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    assert [(r.bin, r["count"]) for r in distributions.histogram(const, "x", 4).collect()] == [(1, 2)]


def test_sample_is_repeatable_under_any_partitioning(spark):
    df = spark.range(20000).select(
        F.col("id").alias("result_id"), (F.col("id") % 17).cast("double").alias("athlete_avg_speed_kmh")
    )
    a = {r.result_id for r in distributions.sample_speeds(df.repartition(3)).collect()}
    b = {r.result_id for r in distributions.sample_speeds(df.repartition(11)).collect()}
    assert a == b
    n, p = 20000, 0.05
    assert abs(len(a) - n * p) <= 4 * (n * p * (1 - p)) ** 0.5


def test_rejection_summary_accounts_for_all_dropped_rows(spark, sf001):
    from racelake.plans import jobs

    summary = jobs.rejected_results_summary(spark, sf001).collect()
    raw = jobs._raw(spark, sf001).count()
    clean = jobs.clean_results(spark, sf001).count()
    assert sum(r.rows for r in summary) == raw - clean
    assert {r.reason for r in summary} <= {
        "format", "before_2000", "stage_race", "speed", "unidentified", "duplicate"
    }
    by_reason = Counter()
    for r in summary:
        by_reason[r.reason] += r.rows
    direct = Counter(r.reason for r in jobs.rejected_results(spark, sf001).collect())
    assert by_reason == direct


def test_correction_options_are_off_by_default(spark):
    from racelake.operators.parsing import parse_results
    from racelake.settings import CleaningRules

    df = rows(
        spark,
        {"event_distancelength": "50mi", "athlete_performance": "10:00:00 h"},
        {"event_dates": "05.-06.01.2018"},
        {"event_dates": "05.01.-06.01.2018"},
    )
    default = parse_results(df).collect()
    fixed = parse_results(df, CleaningRules(convert_miles=True, complete_date_ranges=True)).collect()
    assert default[0].athlete_avg_speed_kmh == 5.0
    assert abs(fixed[0].athlete_avg_speed_kmh - 5.0 * 1.609344) < 1e-12
    assert [r.date_id for r in default[1:]] == [None, None]
    assert [r.date_id for r in fixed[1:]] == [20180105, 20180105]


def test_unique_codes_option(spark):
    from racelake.operators.star import dim_country

    countries = _countries(spark, [("SWE", "Sweden", "Europe"), ("SWE", "SWEDEN", "Europe")])
    assert dim_country(countries).count() == 2
    one = dim_country(countries, unique_codes=True).collect()
    assert [(r.country_code, r.country_name) for r in one] == [("SWE", "SWEDEN")]


def test_preview_rows_is_ordered_and_filtered(spark):
    from racelake.operators.profiling import preview_rows

    df = rows(spark, {"athlete_country": "XXX", "source_athlete_id": 3}, {"athlete_country": "XXX", "source_athlete_id": 1}, {})
    out = preview_rows(df, ["source_athlete_id", "athlete_country"], F.col("athlete_country") == "XXX", n=1)
    assert [tuple(r) for r in out.collect()] == [(1, "XXX")]


def test_rows_are_exchanged_before_they_are_sorted(spark):
    """Combining wide rows that hardly repeat would sort and spill all of them twice."""
    plan = clean_results(rows(spark, {}, {}))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Aggregate" not in plan.split("Exchange hashpartitioning")[1]


def test_stage_races_by_every_word(spark):
    names = {"3. Etappe Nord": True, "Etape 2": True, "2ÈME ÉTAPE": True, "Lake Stage  4": True, "Stage Race": False, "Backstage 1": False, "Tape Run": False, None: None}
    df = spark.createDataFrame([(n,) for n in names], "event_name string")
    assert {r.event_name: r.stage for r in df.select("event_name", is_stage_race().alias("stage")).collect()} == names
