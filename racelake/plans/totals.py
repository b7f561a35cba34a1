"""Dashboard totals that grow with each load.

Two named tables are kept: the results counted so far, and their totals by
country, year and event type. A load adds only results not counted before, and
merges their totals into the stored ones; earlier results aren't added up again.
The totals remember the last load they hold, so a load that stopped between the
two tables is made good by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racelake.plans.named_tables import built_from, publish
from racelake.settings import CALENDAR_END, CALENDAR_START, RESULT_IDENTITY

COUNTED = ("silver.counted_results", "Results that the dashboard totals hold, with the load that brought them")
TOTALS = ("gold.dashboard_parts", "Totals of results by country, year and event type, with sketches of their athletes")

LEVELS = ("athlete_country", "year", "event_type")
#: Buckets of a sketch as a power of two: counts are off by about 0.8 %.
SKETCH_BITS = 14


def _countable(clean: DataFrame) -> DataFrame:
    year = F.year("event_start_date").alias("year")
    rows = clean.where(F.col("event_start_date").between(CALENDAR_START, CALENDAR_END))
    return rows.select(*RESULT_IDENTITY, "athlete_country", year, "event_type")


def _added_up(results: DataFrame) -> DataFrame:
    return results.groupBy(*LEVELS).agg(
        F.count("*").alias("results"),
        F.sum("performance_seconds").alias("total_seconds"),
        F.sum("performance_km").alias("total_km"),
        F.hll_sketch_agg("athlete_id", SKETCH_BITS).alias("athletes"),
    )


def _merged(parts: DataFrame) -> list:
    return [*(F.sum(c).alias(c) for c in ("results", "total_seconds", "total_km")), F.hll_union_agg("athletes").alias("athletes")]


def start_totals(clean: DataFrame) -> None:
    """Count cleaned results from the beginning, in place of earlier totals."""
    counted = publish(_countable(clean).withColumn("load", F.lit(0)), *COUNTED)
    publish(_added_up(counted), *TOTALS, source="0")


def add_to_totals(clean: DataFrame) -> int:
    """Add cleaned results, and return how many of them were new."""
    spark = clean.sparkSession
    merged, counted = int(built_from(spark, TOTALS[0])), spark.table(COUNTED[0])
    load = max(merged, counted.agg(F.max("load")).first()[0] or 0) + 1
    new = _countable(clean)
    same = lambda a, b: [a[c].eqNullSafe(b[c]) for c in RESULT_IDENTITY]
    # The stored results are narrowed to those of this load first: they are many,
    # a load is small, and so they are read but not moved.
    known = counted.select(*RESULT_IDENTITY).alias("known")
    repeated = known.join(new.alias("new"), same(known, new), "left_semi")
    new.join(repeated, same(new, repeated), "left_anti").withColumn("load", F.lit(load)).write.format("parquet").mode("append").saveAsTable(COUNTED[0])
    spark.catalog.refreshTable(COUNTED[0])
    added = spark.table(COUNTED[0]).where(F.col("load") > merged)
    parts = spark.table(TOTALS[0]).unionByName(_added_up(added))
    publish(parts.groupBy(*LEVELS).agg(*_merged(parts)), *TOTALS, source=str(load))
    return added.where(F.col("load") == load).count()


def totals_at_every_level(spark: SparkSession) -> DataFrame:
    """The stored totals by each combination of country, year and event type;
    NULL means all values together."""
    parts = spark.table(TOTALS[0])
    every = parts.cube(*LEVELS).agg(*_merged(parts))
    return every.where("results > 0").withColumn("athletes", F.hll_sketch_estimate("athletes"))
