"""Dashboard totals: loads added one by one equal a count of everything."""

from itertools import product

from pyspark.sql import functions as F

from racelake.operators.cleaning import clean_results
from racelake.plans import totals
from racelake.plans.totals import LEVELS, add_to_totals, start_totals, totals_at_every_level
from racelake.sources.tables import read_results

EXACT = (*LEVELS, "results", "total_seconds")


def exact(spark):
    return sorted((tuple(r[c] for c in EXACT) for r in totals_at_every_level(spark).collect()), key=repr)


def test_loads_add_up(spark, sf001, monkeypatch):
    first, late = (clean_results(read_results(spark, sf001, (t,))) for t in ("race_results", "late_results"))
    start_totals(clean_results(read_results(spark, sf001)))
    at_once = exact(spark)

    start_totals(first)
    assert add_to_totals(late) > 0
    assert exact(spark) == at_once
    assert add_to_totals(late) == 0 and exact(spark) == at_once

    start_totals(first)
    with monkeypatch.context() as patch:  # stopped after the results were stored
        patch.setattr(totals, "publish", lambda *a, **k: 1 / 0)
        try:
            add_to_totals(late)
        except ZeroDivisionError:
            pass
    assert add_to_totals(late) == 0 and exact(spark) == at_once

    rows = clean_results(read_results(spark, sf001)).where("event_start_date between '2000-01-01' and '2030-12-31'").withColumn("year", F.year("event_start_date")).toPandas()
    found = {tuple(r[c] for c in LEVELS): r for r in totals_at_every_level(spark).collect()}
    expected = 0
    for kept in product((True, False), repeat=3):
        names = [c for c, k in zip(LEVELS, kept, strict=True) if k]
        for key, group in rows.groupby(names) if names else [((), rows)]:
            values = dict(zip(names, key, strict=True))
            row = found[tuple(values.get(c) for c in LEVELS)]
            athletes = group.athlete_id.nunique()
            assert row.results == len(group) and abs(row.athletes - athletes) <= max(5, 0.05 * athletes)
            assert abs((row.total_km or 0) - group.performance_km.sum()) < 1e-6 * len(group)
            expected += 1
    assert len(found) == expected
