"""Files landed in an inbox, and streams between named tables.

All rows are made up for the tests."""

import itertools

import pyarrow as pa
import pytest

from racelake.plans.named_tables import comment_of
from racelake.settings import RESULT_CSV_HEADERS
from racelake.streaming.clean_stream import STATE_STORE, run_clean_stream
from racelake.streaming.ingest import _bind, ingest_countries

HEADER = ",".join(RESULT_CSV_HEADERS)
NAMES = (f"trial.t{i}" for i in itertools.count())


def line(name="Lake Run", club="", athlete="1", year="2019"):
    return f"{year},05.01.2019,{name},50km,10,5:00:00 h,{club},GER,1980.0,M,M35,10.0,{athlete}"


def test_reordered_countries(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "c.csv").write_text("continent,country_name,country_code\nEurope,France,FRA\nEurope,too,many,fields\n")
    paths = [str(tmp_path / p) for p in ("in", "raw", "cp")]
    assert ingest_countries(spark, *paths).input_rows == 1
    assert spark.read.parquet(paths[1]).first().asDict() == {"country_code": "FRA", "country_name": "France", "continent": "Europe"}
    assert spark.read.parquet(paths[1] + "_quarantine").first().text == "Europe,too,many,fields"


def test_clean_stream_needs_state_on_disk(spark, tmp_path):
    kept = spark.conf.get(STATE_STORE)
    spark.conf.unset(STATE_STORE)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider")
    with pytest.raises(ValueError, match="RocksDB"):
        run_clean_stream(spark, "raw", "clean", str(tmp_path))
    spark.conf.set(STATE_STORE, kept)


def test_listing_many_folders_takes_few_tasks(spark, tmp_path):
    for i in range(80):
        (tmp_path / "in" / f"day={i}").mkdir(parents=True)
        (tmp_path / "in" / f"day={i}" / "c.csv").write_text(f"country_code,country_name,continent\nC{i},Land {i},Europe\n")
    context, paths = spark.sparkContext, [str(tmp_path / p) for p in ("in", "raw", "cp")]

    def stage_after(mark):
        context.setJobGroup(mark, mark)
        context.parallelize([1], 1).count()
        return max(s for j in context.statusTracker().getJobIdsForGroup(mark) for s in context.statusTracker().getJobInfo(j).stageIds)

    first = stage_after(f"{tmp_path} before")
    assert ingest_countries(spark, *paths).input_rows == 80
    stages = [context.statusTracker().getStageInfo(s) for s in range(first, stage_after(f"{tmp_path} after"))]
    assert max(s.numTasks for s in stages if s) <= 32


def test_only_doubtful_records_are_checked_for_faults():
    landed = {"f0": ["year", "2019", "+2019", "x", None], "f1": ["name", "a", "b", "c", "d"]}
    batch = pa.RecordBatch.from_pydict({**landed, "file": ["file:/in/a.csv"] * 5, "text": pa.nulls(5, pa.string()), "reason": pa.nulls(5, pa.string())})
    types = {"name": "string", "year": "int"}
    (every,) = _bind(iter([batch]), types, "/in")
    assert every.select(["name", "plain"]).to_pylist() == [{"name": n, "plain": p} for n, p in zip("abcd", (True, False, False, True), strict=True)]
    (doubtful,) = _bind(iter([batch]), types, "/in", faults_only=True)
    assert doubtful.column("landed").to_pylist() == [{"f0": "+2019", "f1": "b"}, {"f0": "x", "f1": "c"}]
