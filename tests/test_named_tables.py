"""Published tables: by name, whole, and one copy of each."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from racelake.plans import jobs
from racelake.plans.named_tables import built_from, comment_of, publish
from racelake.plans.warehouse import TABLES, Warehouse
from racelake.settings import COUNTRY_DDL, RAW_RESULT_DDL

ROW = (2019, "05.01.2019", "Lake Run", "50km", 10, "5:00:00 h", None, "GER", 1980.0, "M", "M35", "10.0", 1)


@pytest.fixture(autouse=True)
def no_tables(spark):
    """Other tests of the session leave tables in these schemas."""
    for schema in ("bronze", "silver", "gold", "trial"):
        spark.sql(f"DROP SCHEMA IF EXISTS {schema} CASCADE")


@pytest.fixture
def folder(spark, tmp_path):
    """Input tables of one result each, made up for the tests."""
    for name, row in (("race_results", ROW), ("late_results", (*ROW[:2], "Hill Run", *ROW[3:]))):
        spark.createDataFrame([row], RAW_RESULT_DDL).write.parquet(f"{tmp_path}/{name}.parquet")
    spark.createDataFrame([("GER", "Germany", "Europe")], COUNTRY_DDL).write.parquet(f"{tmp_path}/country_codes.parquet")
    return str(tmp_path)


def stored_folders(spark, schema):
    location = spark.catalog.getDatabase(schema).locationUri.removeprefix("file:")
    return sorted(os.path.basename(d) for d in glob.glob(f"{location}/*"))


def test_publishes_every_table_once(spark, folder):
    first = jobs.publish_named_tables(spark, folder).collect()
    again = jobs.publish_named_tables(spark, folder).collect()
    assert first == again
    assert [f"{r.schema_name}.{r.table_name}" for r in first] == list(TABLES)
    assert all(r.comment and r.columns == len(spark.table(f"{r.schema_name}.{r.table_name}").columns) for r in first)
    assert {r.table_name: r.rows for r in first}["fct_results"] == 2
    for schema in ("bronze", "silver", "gold"):
        names = sorted(n.split(".")[1] for n in TABLES if n.startswith(schema))
        assert sorted(t.name for t in spark.catalog.listTables(schema)) == stored_folders(spark, schema) == names


def test_failed_write_leaves_the_old_table(spark):
    publish(spark.range(3), "trial.numbers", "It's all\\numbers")
    broken = spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error("broken").cast("long")).alias("id"))
    with pytest.raises(Exception, match="broken"):
        publish(broken, "trial.numbers", "broken")
    assert spark.table("trial.numbers").count() == 3
    assert comment_of(spark, "trial.numbers") == "It's all\\numbers"
    assert [t.name for t in spark.catalog.listTables("trial")] == ["numbers"]
    publish(spark.table("trial.numbers").where("id > 0"), "trial.numbers", "fewer")  # reads what it replaces
    assert spark.table("trial.numbers").count() == 2


def test_completes_a_stopped_switch_and_spares_other_tables(spark):
    publish(spark.range(3), "trial.stopped", "numbers")
    spark.sql("ALTER TABLE trial.stopped RENAME TO trial.stopped__previous")
    publish(spark.range(4), "trial.stopped", "numbers")
    assert spark.table("trial.stopped").count() == 4 and not spark.catalog.tableExists("trial.stopped__previous")
    spark.range(1).write.saveAsTable("trial.foreign")
    with pytest.raises(ValueError, match="not published"):
        publish(spark.range(2), "trial.foreign", "numbers")
    assert spark.table("trial.foreign").count() == 1


def test_questions_read_stored_tables_until_inputs_change(spark, folder):
    assert jobs.headline_kpis(spark, folder).first().total_results == 2
    before = built_from(spark, "gold.fct_results")
    location = spark.table("gold.fct_results").inputFiles()
    assert jobs.event_result_count(spark, folder, "Lake Run").first().results == 1
    assert spark.table("gold.fct_results").inputFiles() == location
    row = (2020, "05.01.2020", *ROW[2:])
    spark.createDataFrame([row], RAW_RESULT_DDL).write.mode("append").parquet(f"{folder}/late_results.parquet")
    assert jobs.headline_kpis(spark, folder).first().total_results == 3
    assert built_from(spark, "gold.fct_results") != before


def test_event_without_a_readable_date_has_no_row(spark, folder):
    row = (2020, "30.02.2020", "Dateless Run", *ROW[3:])
    spark.createDataFrame([row], RAW_RESULT_DDL).write.mode("append").parquet(f"{folder}/late_results.parquet")
    assert Warehouse(spark, folder).read("silver.clean_results").where("event_name = 'Dateless Run'").count() == 1
    assert jobs.event_lookup(spark, folder, "Dateless Run").count() == 0
    assert jobs.event_lookup(spark, folder, "Lake Run").count() == 1
