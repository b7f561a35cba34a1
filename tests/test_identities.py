"""Athletes' missing traits and clashing races against plain Python, on made-up results."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from racelake.operators.cleaning import apply_row_rules
from racelake.operators.identities import complete_athletes, schedule_conflicts
from racelake.operators.parsing import parse_results
from tests.test_parsing import rows


def test_fills_in_what_one_person_explains(spark):
    random.seed(4)
    changes = [
        {
            "source_athlete_id": random.choice([None, 1, 2, 3, 4, 5, 6]),
            "athlete_year_of_birth": random.choice([None, 1980.0, 1990.0]),
            "athlete_gender": random.choice([None, "F", "W", "M"]),
            "athlete_country": random.choice([None, "XXX", "ger", "GER", "SWE"]),
        }
        for _ in range(60)
    ]
    changes += changes[:9]

    def traits(c):
        country = (c["athlete_country"] or "XXX").upper()
        return c["athlete_year_of_birth"], "W" if c["athlete_gender"] == "F" else c["athlete_gender"], None if country == "XXX" else country

    known = [(c["source_athlete_id"], traits(c)) for c in changes if c["source_athlete_id"]]
    people, expected = {k for k in known if None not in k[1]}, Counter()
    for athlete, own in known:
        if None in own:
            fits = [p for i, p in people if i == athlete and all(o in (None, t) for o, t in zip(own, p, strict=True))]
            expected[athlete, *(fits[0] if len(fits) == 1 else own), len(fits)] += 1
    found = complete_athletes(rows(spark, *changes).withColumn("source_file", F.lit("a.csv")))
    assert Counter(map(tuple, found.select("source_athlete_id", "birth_year", "gender", "athlete_country", "matches").collect())) == expected
    assert {min(k[-1], 2) for k in expected} == {0, 1, 2}


#: Dates as they are written, with their first and last day in January 2018.
DATES = {
    "05.01.2018": (5, 5),
    "06.01.2018": (6, 6),
    "05.-06.01.2018": (5, 6),
    "04.01.-07.01.2018": (4, 7),
    "06.01.2018-09.01.2018": (6, 9),
    "07.-05.01.2018": None,
    "32.01.2018": None,
    "05.2018-06.01.2018": None,
    "January": None,
    None: None,
}


def test_races_that_share_a_day(spark):
    random.seed(5)
    runs = [(random.randrange(4), random.choice(["Hill", "hill", "Lake", "Run"]), random.choice(list(DATES))) for _ in range(80)]
    changes = [{"source_athlete_id": a or None, "event_name": n, "event_dates": d, "athlete_gender": random.choice("FW")} for a, n, d in runs]
    editions = sorted({(a, n.capitalize(), d) for a, n, d in runs if a and DATES[d]})
    expected = {}
    for (a, n, d), (b, m, e) in combinations(editions, 2):
        shared = min(DATES[d][1], DATES[e][1]) - max(DATES[d][0], DATES[e][0]) + 1
        if a == b and n != m and shared > 0:
            expected[a, n, d, m, e] = shared
    valid = apply_row_rules(parse_results(rows(spark, *changes).withColumn("landed_at", F.lit(dt.datetime(2026, 1, 1)))))
    variants = spark.createDataFrame([("hill", "Hill"), ("Hill", "Hill")], "event_name string, main_name string")
    found = schedule_conflicts(valid, variants).drop("birth_year", "athlete_country", "gender").collect()
    assert expected and Counter(map(tuple, found)) == Counter((*k, v) for k, v in expected.items())


def test_no_results(spark):
    none = rows(spark, {}).where("false").withColumn("source_file", F.lit("a.csv"))
    variants = spark.createDataFrame([], "event_name string, main_name string")
    assert complete_athletes(none).isEmpty() and schedule_conflicts(apply_row_rules(parse_results(none)), variants).isEmpty()
