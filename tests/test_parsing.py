"""Parsing and keys on hand-written rows, including malformed text."""

from __future__ import annotations

import datetime as dt

import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from racelake.operators.parsing import PARSED_COLUMNS, parse_results
from racelake.settings import RAW_RESULT_DDL

BASE = dict(
    year_of_event=2018,
    event_dates="06.01.2018",
    event_name="Lake Run (SWE)",
    event_distancelength="50km",
    event_number_of_finishers=120,
    athlete_performance="5:00:00 h",
    athlete_club="Club 1",
    athlete_country="SWE",
    athlete_year_of_birth=1978.0,
    athlete_gender="M",
    athlete_age_category="M40",
    athlete_average_speed="10000",
    source_athlete_id=1,
)
COLS = list(BASE)


def rows(spark, *changes):
    data = [tuple({**BASE, **c}[k] for k in COLS) for c in changes]
    return spark.createDataFrame(data, RAW_RESULT_DDL)


def parse_one(spark, **change):
    return parse_results(rows(spark, change)).collect()[0]


def signed(u: int) -> int:
    return u - (1 << 64) if u >= 1 << 63 else u


def xxh_chain(*values) -> int:
    """Chained XXH64 with seed 42, skipping NULLs: strings as UTF-8 bytes,
    integers as 8 little-endian bytes."""
    seed = 42
    for v in values:
        if v is None:
            continue
        data = v.encode("utf-8") if isinstance(v, str) else int(v).to_bytes(8, "little", signed=True)
        seed = xxhash.xxh64_intdigest(data, seed)
    return signed(seed)


def test_distance_result(spark):
    r = parse_one(spark)
    assert r.event_value == 50.0 and r.event_unit == "km" and r.event_type == "distance"
    assert r.performance_seconds == 5 * 3600 and r.performance_km is None
    assert r.athlete_avg_speed_kmh == 10.0
    assert r.athlete_age == 40
    assert r.event_start_date == dt.date(2018, 1, 6) and r.date_id == 20180106


def test_duration_result_and_decimal_comma(spark):
    r = parse_one(spark, event_distancelength="24h", athlete_performance="245.100 km")
    assert (r.event_type, r.performance_km, r.performance_seconds) == ("duration", 245.1, None)
    assert abs(r.athlete_avg_speed_kmh - 245.1 / 24) < 1e-12
    r = parse_one(spark, event_distancelength="24h", athlete_performance="245,100 km")
    assert r.performance_km == 245.0


def test_clock_edge_cases(spark):
    assert parse_one(spark, athlete_performance="26:01:02 h").performance_seconds == 26 * 3600 + 62
    assert parse_one(spark, athlete_performance="5:07 h").performance_seconds is None
    assert parse_one(spark, athlete_performance="1d 02:03:04 h").performance_seconds is None
    assert parse_one(spark, athlete_performance="DNF").performance_seconds is None
    assert parse_one(spark, athlete_performance=None).performance_seconds is None
    r = parse_one(spark, athlete_performance="0:00:00 h")
    assert r.performance_seconds == 0 and r.athlete_avg_speed_kmh is None


def test_units_are_case_sensitive(spark):
    r = parse_one(spark, event_distancelength="50KM")
    assert (r.event_value, r.event_unit, r.event_type) == (50.0, "", "duration")
    r = parse_one(spark, event_distancelength="100km/2Etappen")
    assert (r.event_value, r.event_unit, r.event_type) == (100.0, "tappen", "duration")
    assert parse_one(spark, event_distancelength="km").event_value is None
    assert parse_one(spark, event_distancelength="56.5km").event_value == 56.5
    assert parse_one(spark, event_distancelength="100mi").event_unit == "mi"


def test_dates(spark):
    assert parse_one(spark, event_dates="30.02.2016").event_start_date is None
    assert parse_one(spark, event_dates="05.-06.01.2018").date_id is None
    assert parse_one(spark, event_dates="05.01.-06.01.2018").date_id is None
    assert parse_one(spark, event_dates="05.01.2018-06.01.2018").date_id == 20180105
    assert parse_one(spark, event_dates="06.01.2091").date_id == 20910106


def test_country_is_upper_cased_not_trimmed(spark):
    assert parse_one(spark, athlete_country="swe ").athlete_country == "SWE "


def test_keys_match_chained_xxh64(spark):
    r = parse_one(spark, athlete_country="swe", athlete_gender=None)
    assert r.athlete_id == xxh_chain("1", "1978.0", "", "SWE")
    assert r.result_id == xxh_chain("Lake Run (SWE)", r.athlete_id, "5:00:00 h", "06.01.2018")
    r2 = parse_one(spark, athlete_year_of_birth=None, source_athlete_id=None)
    assert r2.athlete_id == xxh_chain(None, "", "M", "SWE")


def test_event_key_is_sha256_prefix(spark):
    import hashlib

    r = parse_one(spark, event_name="abc")
    assert r.event_id == int(hashlib.sha256(b"abc").hexdigest()[:15], 16) == 839782156265856254
    assert parse_one(spark, event_name=None).event_id is None


def test_output_schema(spark):
    df = parse_results(rows(spark, {}))
    assert tuple(df.columns) == PARSED_COLUMNS
    types = dict(df.dtypes)
    assert types["performance_seconds"] == "bigint" and types["date_id"] == "int"
    assert types["athlete_age"] == "int" and types["event_start_date"] == "date"


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.one_of(st.none(), st.text(max_size=12)),
            st.one_of(st.none(), st.text(max_size=12)),
            st.one_of(st.none(), st.text(max_size=12)),
        ),
        min_size=1,
        max_size=8,
    )
)
def test_arbitrary_text_never_fails(spark, texts):
    changes = [
        {"event_distancelength": a, "athlete_performance": b, "event_dates": c} for a, b, c in texts
    ]
    out = parse_results(rows(spark, *changes)).collect()
    assert len(out) == len(texts)
