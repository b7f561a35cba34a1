"""Readers for the stored raw tables (Parquet).

Paths are always given by the caller; nothing here names a data folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RESULT_TABLES = ("race_results", "late_results")


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_results(
    spark: SparkSession, folder: str, names: tuple[str, ...] = RESULT_TABLES
) -> DataFrame:
    """All landed result rows of the given tables, repeats kept."""
    frames = [read_table(spark, folder, n) for n in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_countries(spark: SparkSession, folder: str) -> DataFrame:
    """The raw country lookup rows."""
    return read_table(spark, folder, "country_codes").select(
        "country_code", "country_name", "continent"
    )
