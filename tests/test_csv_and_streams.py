"""CSV text parsing, layout checks, stream ingest and the clean stream."""

from __future__ import annotations

import os

from racelake.operators.cleaning import clean_results
from racelake.settings import RAW_RESULT_COLUMNS, RESULT_CSV_HEADERS, RESULT_IDENTITY
from racelake.streaming.clean_stream import run_clean_stream
from racelake.streaming.ingest import ingest_results
from tests.test_parsing import rows

HEADER = ",".join(RESULT_CSV_HEADERS)
GOOD = '2018,06.01.2018,"Lake Run, North (SWE)",50km,120,5:00:00 h,"Club ""One""",SWE,1978.0,M,M40,10000,1'
# Same fields with club and country swapped in position.
SWAPPED_HEADER = HEADER.replace("Athlete club,Athlete country", "Athlete country,Athlete club")
SWAPPED = '2019,07.01.2019,Lake Run (SWE),50km,121,5:00:01 h,NOR,,1980.0,W,W35,9,2'


def _lines(spark, files):
    data = [(f, i + 1, line) for f, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(data, "file_name string, line_no long, line string")


def _files(spark):
    return _lines(
        spark,
        {
            "a.csv": ["﻿" + HEADER + "\r", GOOD + "\r", "", HEADER, GOOD, "-- end of export --"],
            "b.csv": [SWAPPED_HEADER, SWAPPED, '2019,"cut off'],
            "c.csv": [HEADER],
        },
    )


def _write_csv(df, folder):
    (
        df.coalesce(1).write.mode("append").option("header", "true").option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
        .csv(folder)
    )


def test_ingest_is_incremental_and_untouched(spark, tmp_path):
    landing, table, cp = (str(tmp_path / p) for p in ("landing", "raw", "cp"))
    first = rows(spark, {}, {}, {"event_name": " Padded, \"quoted\" name ", "athlete_club": None})
    _write_csv(first, landing)
    assert ingest_results(spark, landing, table, cp).input_rows == 3
    assert ingest_results(spark, landing, table, cp).input_rows == 0
    _write_csv(rows(spark, {"athlete_country": "swe"}), landing)
    assert ingest_results(spark, landing, table, cp).input_rows == 1
    got = spark.read.parquet(table).select(*RAW_RESULT_COLUMNS)
    want = first.unionByName(rows(spark, {"athlete_country": "swe"}))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_clean_stream_drops_repeats_across_runs(spark, tmp_path):
    raw, clean, cp = (str(tmp_path / p) for p in ("raw", "clean", "cp"))
    batch1 = rows(spark, {}, {}, {"athlete_performance": "5:00:01 h"})
    batch1.write.mode("append").parquet(raw)
    assert run_clean_stream(spark, raw, clean, cp).input_rows == 3
    # a later file repeats a kept result and adds a new one
    batch2 = rows(spark, {}, {"athlete_performance": "5:00:02 h"})
    batch2.write.mode("append").parquet(raw)
    run_clean_stream(spark, raw, clean, cp)
    assert run_clean_stream(spark, raw, clean, cp).input_rows == 0
    stored = spark.read.parquet(clean)
    keys = stored.select(*RESULT_IDENTITY).collect()
    assert len(keys) == len(set(map(tuple, keys))) == 3
    batch = clean_results(batch1.unionByName(batch2)).select(*RESULT_IDENTITY).collect()
    assert set(map(tuple, batch)) == set(map(tuple, keys))


def test_backlog_is_taken_in_bounded_batches(spark, tmp_path):
    raw, clean, cp = (str(tmp_path / p) for p in ("raw", "clean", "cp"))
    for change in ({}, {"athlete_performance": "5:00:01 h"}, {}):
        rows(spark, change).write.mode("append").parquet(raw)
    stats = run_clean_stream(spark, raw, clean, cp, files_per_batch=1)
    assert stats.input_rows == 3 and stats.batches >= 3
    assert spark.read.parquet(clean).count() == 2
