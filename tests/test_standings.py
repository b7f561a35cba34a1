"""Current results, rankings and what compares athletes, on made-up rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from racelake.operators import standings
from racelake.operators.cleaning import apply_row_rules, clean_results
from racelake.operators.parsing import parse_results
from racelake.plans import jobs
from tests.test_parsing import rows


def valid(spark, day, *changes):
    landed = rows(spark, *changes).withColumn("landed_at", F.lit(dt.datetime(2026, 1, day)))
    return apply_row_rules(parse_results(landed))


def run(athlete, performance, **change):
    return {"source_athlete_id": athlete, "athlete_performance": performance, **change}


def test_later_landing_replaces_earlier(spark):
    first = valid(spark, 2, run(1, "5:00:00 h"), run(1, "4:00:00 h"), run(2, "6:00:00 h"), run(3, "7:00:00 h"))
    late = valid(spark, 3, run(1, "5:30:00 h"), run(2, "DNF"), run(3, "7:00:00 h"))
    both = standings.current_results(first.unionByName(late))
    found = {(r.performance_seconds / 3600, r.landed_at.day, r.revised) for r in both.collect()}
    assert found == {(5.5, 3, True), (6.0, 2, False), (7.0, 3, False)}
    merged = standings.current_results(late, standings.current_results(first))
    again = standings.current_results(late, merged)
    assert Counter(both.collect()) == Counter(merged.collect()) == Counter(again.collect())


def test_places(spark):
    current = standings.current_results(
        valid(
            spark,
            2,
            run(1, "5:00:00 h", athlete_gender="M"),
            run(2, "6:00:00 h", athlete_gender="F"),
            run(3, "6:00:00 h", athlete_gender="M"),
            run(4, "7:00:00 h", athlete_gender="W"),
            run(5, "8:00:00 h", athlete_gender=None),
            run(6, "100.5 km", event_distancelength="24h"),
            run(7, "120.5 km", event_distancelength="24h"),
        )
    )
    found = sorted((r.event_unit, r.place, r.gender_group, r.gender_place, r.finishers, r.gap) for r in standings.race_rankings(current).where("event_unit = 'km'").collect())
    assert found == [
        ("km", 1, "M", 1, 5, 0.0),
        ("km", 2, "M", 2, 5, 3600.0),
        ("km", 2, "W", 1, 5, 3600.0),
        ("km", 4, "W", 2, 5, 7200.0),
        ("km", 5, "other", 1, 5, 10800.0),
    ]
    assert sorted((r.place, r.gap) for r in standings.race_rankings(current).where("event_unit = 'h'").collect()) == [(1, 0.0), (2, 20.0)]


def test_course_difficulty(spark):
    changes = [run(1, "5:00:00 h", event_name="A"), run(1, "10:00:00 h", event_name="B"), run(2, "5:00:00 h", event_name="A")]
    changes.append(run(1, "5:00:00 h", event_name="A", event_dates="07.01.2019"))
    found = {r.event_name: r[3:] for r in standings.course_difficulty(standings.current_results(valid(spark, 2, *changes))).collect()}
    assert found == {"A": (2, 1, pytest.approx(2.0)), "B": (1, 1, pytest.approx(0.5))}


def test_returning_athletes(spark):
    def year(athlete, n, **change):
        return run(athlete, "5:00:00 h", year_of_event=n, event_dates=f"06.01.{n}", **change)

    changes = [year(1, 2010, athlete_gender="F"), year(1, 2012, athlete_gender="W"), year(1, 2012, athlete_gender="W"), year(2, 2010), year(3, 2012), year(None, 2011)]
    found = sorted(map(tuple, standings.athlete_retention(valid(spark, 2, *changes)).collect()))
    assert found == [(2010, 0, 2, 2, 1.0), (2010, 2, 2, 1, 0.5), (2012, 0, 1, 1, 1.0)]


def test_name_variants(spark):
    names = ["Hill Run", "Hill Run", "hill  run ", "HILL\u00a0RUN", "Hill-Run", "b", "B"]
    clean = clean_results(rows(spark, *(run(i, "5:00:00 h", event_name=n) for i, n in enumerate(names))))
    found = {r.event_name: (r.results, r.main_name, r.event_id == r.main_event_id) for r in standings.event_name_variants(clean).collect()}
    assert found == {
        "Hill Run": (2, "Hill Run", True),
        "hill  run ": (1, "Hill Run", False),
        "HILL\u00a0RUN": (1, "Hill Run", False),
        "B": (1, "B", True),
        "b": (1, "B", False),
    }


def test_stored_in_two_steps_as_in_one(spark, odd_dir):
    merged = jobs.current_results(spark, odd_dir)
    at_once = jobs._current(spark, odd_dir).select(*merged.columns)
    assert merged.count() > 0
    assert merged.exceptAll(at_once).isEmpty() and at_once.exceptAll(merged).isEmpty()
    places = jobs.race_rankings(spark, odd_dir)
    assert places.count() == merged.count()
    assert places.where("place > finishers or gender_place > place or gap < 0").isEmpty()


def test_current_results_exchange_rows_before_they_are_sorted(spark):
    columns = "athlete_id long, event_name string, event_dates string, event_value double, event_unit string, performance_seconds long, performance_km double, landed_at timestamp, athlete_gender string"
    plan = standings.current_results(spark.createDataFrame([], columns))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Aggregate" not in plan.split("Exchange hashpartitioning")[1]
