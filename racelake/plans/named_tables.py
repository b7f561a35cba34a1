"""Stored tables in the catalog, each under a name with a comment.

A new version is written whole beside the old one and then takes its name, so
a write that fails leaves the old version as it was, and a later run leaves one
copy. Only tables that were published here are ever replaced.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Table property that marks published tables. Its value says what they were
#: built from.
BUILT_FROM = "racelake.built_from"


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_schema(spark: SparkSession, schema: str) -> None:
    """Create a schema unless it is there.

    It gets a new folder in the warehouse: one of the same name may hold tables
    that a catalog kept in memory has forgotten.
    """
    if not spark.catalog.databaseExists(schema):
        folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{schema}-{uuid.uuid4().hex[:12]}.db"
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {_literal(folder)}")


def describe(spark: SparkSession, name: str, comment: str, built_from: str = "") -> None:
    """Give a table its comment, and mark it as published."""
    spark.sql(f"COMMENT ON TABLE {name} IS {_literal(comment)}")
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({_literal(BUILT_FROM)} = {_literal(built_from)})")


def built_from(spark: SparkSession, name: str) -> str | None:
    """What a published table was built from; None if there is no such table
    or it was not published here."""
    if not spark.catalog.tableExists(name):
        return None
    return {row["key"]: row["value"] for row in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}.get(BUILT_FROM)


def comment_of(spark: SparkSession, name: str) -> str:
    return spark.catalog.getTable(name).description or ""


def publish(df: DataFrame, name: str, comment: str, source: str = "") -> DataFrame:
    """Store a query's result as the table ``schema.table`` and return it by name.

    Raises ValueError if a table of that name exists that was not published here.
    """
    spark = df.sparkSession
    ensure_schema(spark, name.split(".")[0])
    new, previous = f"{name}__{uuid.uuid4().hex[:12]}", f"{name}__previous"
    if spark.catalog.tableExists(previous) and not spark.catalog.tableExists(name):
        # A run was stopped between the two renames below.
        spark.sql(f"ALTER TABLE {previous} RENAME TO {name}")
    replaces = spark.catalog.tableExists(name)
    if replaces and built_from(spark, name) is None:
        raise ValueError(f"{name} exists and was not published by this library")
    try:
        df.write.format("parquet").saveAsTable(new)
        describe(spark, new, comment, source)
    except Exception:
        spark.sql(f"DROP TABLE IF EXISTS {new}")
        raise
    spark.sql(f"DROP TABLE IF EXISTS {previous}")
    if replaces:
        spark.sql(f"ALTER TABLE {name} RENAME TO {previous}")
    spark.sql(f"ALTER TABLE {new} RENAME TO {name}")
    spark.sql(f"DROP TABLE IF EXISTS {previous}")
    return spark.table(name)
