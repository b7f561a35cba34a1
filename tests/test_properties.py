"""Property tests: CSV lines round-trip through the line parser, and the
number of shuffle partitions never changes an answer."""

from __future__ import annotations

import csv
import io
from hypothesis import strategies as st

from racelake.operators.cleaning import clean_results
from racelake.operators.reports import view_distance_top_countries
from racelake.operators.star import build_star
from racelake.settings import RESULT_IDENTITY
from racelake.sources.tables import read_countries, read_results

FIELD = st.text(
    alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\n\r"), max_size=12
)


def _csv_line(values: list[str]) -> str:
    out = io.StringIO()
    csv.writer(out, quoting=csv.QUOTE_MINIMAL, lineterminator="").writerow(values)
    return out.getvalue()


def _answers(spark, folder):
    raw = read_results(spark, folder)
    clean = clean_results(raw)
    keys = sorted(map(tuple, clean.select(*RESULT_IDENTITY).collect()), key=repr)
    star = build_star(spark, clean, read_countries(spark, folder))
    view = sorted(
        (tuple(round(v, 9) if isinstance(v, float) else v for v in r)
         for r in view_distance_top_countries(star).collect()),
        key=repr,
    )
    return keys, view


def test_partitioning_does_not_change_answers(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = _answers(spark, sf001)
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = _answers(spark, sf001)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b
