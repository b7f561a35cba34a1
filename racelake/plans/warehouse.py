"""The stored tables of the race results and how each is built.

Three schemas hold them: bronze the rows as landed, silver the cleaned results,
gold the star schema and the views. A table is built from those below it, read
by name. Each remembers the input files it was built from, so questions are
answered from stored tables as long as these files are unchanged.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racelake.operators import cleaning, reports
from racelake.operators.star import Star, dim_athlete, dim_country, dim_date, dim_event, fct_results
from racelake.plans import named_tables
from racelake.settings import RAW_RESULT_COLUMNS
from racelake.sources.tables import RESULT_TABLES, read_countries, read_results, read_table


@dataclass(frozen=True)
class Warehouse:
    """Named tables over a folder with ``race_results``, ``late_results`` and
    ``country_codes``."""

    spark: SparkSession
    folder: str

    @cached_property
    def _source(self) -> str:
        """Changes whenever a file of the input tables does."""
        tables = [read_table(self.spark, self.folder, name) for name in (*RESULT_TABLES, "country_codes")]
        files = reduce(DataFrame.union, (t.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct() for t in tables))
        known = files.agg(F.count("*").alias("n"), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)")).alias("sum")).first()
        return f"{known['n']}:{known['sum']}"

    def write(self, name: str) -> DataFrame:
        """Build a table, replace its stored version and return it."""
        comment, build = TABLES[name]
        return named_tables.publish(build(self), name, comment, self._source)

    def read(self, name: str) -> DataFrame:
        """A stored table by name, built first if the inputs have changed since."""
        if named_tables.built_from(self.spark, name) == self._source:
            return self.spark.table(name)
        return self.write(name)

    def star(self) -> Star:
        names = ("fct_results", "dim_event", "dim_athlete", "dim_country", "dim_date")
        return Star(**{name: self.read(f"gold.{name}") for name in names})


#: Each table's comment and what it is built from, lower layers first.
TABLES: dict[str, tuple[str, Callable[[Warehouse], DataFrame]]] = {
    "bronze.raw_results": (
        "Result rows exactly as landed, one for each line of a results file",
        lambda w: read_results(w.spark, w.folder).select(*RAW_RESULT_COLUMNS),
    ),
    "bronze.raw_country": ("Hand-made country lookup as landed: code, name and continent", lambda w: read_countries(w.spark, w.folder)),
    "silver.clean_results": (
        "Valid, plausible results of identified athletes since 2000, one row for each distinct result",
        lambda w: cleaning.clean_results(read_results(w.spark, w.folder)),
    ),
    "gold.dim_country": ("Countries by hashed code, with name and continent", lambda w: dim_country(read_countries(w.spark, w.folder))),
    "gold.dim_date": ("Calendar, one row for each day from 2000 to 2030", lambda w: dim_date(w.spark)),
    "gold.dim_event": ("Races with their latest type, length and number of finishers", lambda w: dim_event(w.read("silver.clean_results"))),
    "gold.dim_athlete": (
        "Athletes with their latest gender, age category, birth year and country",
        lambda w: dim_athlete(w.read("silver.clean_results"), w.read("gold.dim_country")),
    ),
    "gold.fct_results": (
        "Results: keys of race, athlete, day and country, and what was achieved",
        lambda w: fct_results(w.read("silver.clean_results"), w.read("gold.dim_country")),
    ),
    "gold.view_distance_top_countries": (
        "Finishers, mean and fastest hours of distance races by country and length",
        lambda w: reports.view_distance_top_countries(w.star()),
    ),
    "gold.view_distance_age_performance": (
        "Runners, mean hours and speed of distance races by age and length",
        lambda w: reports.view_distance_age_performance(w.star()),
    ),
    "gold.view_duration_country_avg": (
        "Runners, mean and best distance of time-limited races by country and limit",
        lambda w: reports.view_duration_country_avg(w.star()),
    ),
    "gold.view_duration_top_distance": ("The 200 longest distances of time-limited races", lambda w: reports.view_duration_top_distance(w.star())),
}


def publish_tables(warehouse: Warehouse) -> DataFrame:
    """Build and publish every table anew. Returns a row for each with its
    comment and its number of columns and rows, read back by name."""
    spark, listed = warehouse.spark, []
    for name in TABLES:
        stored = warehouse.write(name)
        schema, table = name.split(".")
        facts = {"schema_name": schema, "table_name": table, "comment": named_tables.comment_of(spark, name), "columns": len(stored.columns)}
        listed.append(stored.agg(F.count("*").alias("rows")).select(*(F.lit(v).alias(k) for k, v in facts.items()), "rows"))
    return reduce(DataFrame.unionByName, listed)
