"""Profiling of uncleaned result rows: the evidence behind each cleaning rule.

Every profile is one aggregate (hash aggregate with map-side combine) and
returns a DataFrame; nothing is printed or collected. Column names are
parameters, so the profiles work on any table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racelake.functions import rules as R
from racelake.settings import RAW_RESULT_COLUMNS


def profile_shape(tables: dict[str, tuple[DataFrame, int]]) -> DataFrame:
    """Row and column counts of named tables: one global count each,
    stacked into (table, rows, columns)."""
    frames = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows", F.lit(ncols).cast("int").alias("columns")
        )
        for name, (df, ncols) in tables.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def profile_describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of numeric
    columns, typed, all in one pass, one row per column."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__count"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__stddev"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__count").alias("count"),
                F.col(f"{c}__mean").alias("mean"),
                F.col(f"{c}__stddev").alias("stddev"),
                F.col(f"{c}__min").alias("min"),
                F.col(f"{c}__max").alias("max"),
            )
            for c in columns
        ]
    )
    return wide.select(F.inline(rows))


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """NULL count of every column in one pass, one row per column."""
    columns = list(columns or df.columns)
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    rows = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in columns]
    )
    return wide.select(F.inline(rows))


def profile_null_counts(raw: DataFrame) -> DataFrame:
    return null_counts(raw, RAW_RESULT_COLUMNS)


def profile_distinct_events(raw: DataFrame, column: str = "event_name") -> DataFrame:
    """Exact number of distinct non-NULL names."""
    return raw.agg(F.count_distinct(F.col(column)).alias("unique_events"))


def value_counts(df: DataFrame, column: str | F.Column, alias: str) -> DataFrame:
    """Rows per distinct value (NULL is its own group)."""
    c = F.col(column) if isinstance(column, str) else column
    return df.groupBy(c.alias(alias)).agg(F.count(F.lit(1)).alias("count"))


def profile_years(raw: DataFrame) -> DataFrame:
    return value_counts(raw, "year_of_event", "year").orderBy(F.col("year").asc_nulls_first())


def profile_ages(raw: DataFrame, lo: int = 15, hi: int = 100) -> DataFrame:
    """Rows per raw age (year minus birth year, as a double) in [lo, hi]."""
    age = F.col("year_of_event") - F.col("athlete_year_of_birth")
    kept = raw.select(age.alias("age")).filter(F.col("age").between(lo, hi))
    return value_counts(kept, "age", "age").orderBy("age")


def profile_top_countries(raw: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent raw codes; case variants, XXX and NULL separate."""
    counts = value_counts(raw, "athlete_country", "country")
    return counts.orderBy(F.desc("count"), F.col("country").asc_nulls_first()).limit(k)


def profile_event_lengths(raw: DataFrame) -> DataFrame:
    return raw.select(F.col("event_distancelength").alias("length_text")).distinct()


def profile_units(raw: DataFrame) -> DataFrame:
    """Frequency of the length text with digits and dots deleted, lower-cased
    (white space kept)."""
    unit = F.lower(F.regexp_replace("event_distancelength", r"[0-9.]", ""))
    return value_counts(raw, unit, "unit").orderBy(F.desc("count"), F.col("unit").asc_nulls_first())


def profile_performance_formats(
    raw: DataFrame, suffixes: Sequence[str] = ("km", "h")
) -> DataFrame:
    """Distinct non-NULL performances per length suffix (case-sensitive)."""
    length, perf = F.col("event_distancelength"), F.col("athlete_performance")
    tagged = raw.select(
        F.explode(
            F.filter(
                F.array(*[F.when(length.endswith(s), F.lit(s)) for s in suffixes]),
                lambda x: x.isNotNull(),
            )
        ).alias("suffix"),
        perf.alias("performance"),
    ).filter(F.col("performance").isNotNull())
    return tagged.groupBy("suffix", "performance").agg(F.count(F.lit(1)).alias("rows"))


def profile_invalid_performances(raw: DataFrame) -> DataFrame:
    """km-race performances that are not a clock time of 1-3 hour digits."""
    perf = F.col("athlete_performance")
    kept = raw.filter(
        F.col("event_distancelength").endswith("km")
        & perf.isNotNull()
        & ~perf.rlike(r"^[0-9]{1,3}:[0-9]{2}:[0-9]{2}")
    )
    return kept.groupBy(
        F.col("event_distancelength").alias("length_text"), perf.alias("performance")
    ).agg(F.count(F.lit(1)).alias("rows"))


def profile_stage_races(raw: DataFrame) -> DataFrame:
    """Distinct names that the stage-race rule would drop."""
    return (
        raw.select("event_name")
        .filter(F.col("event_name").isNotNull() & R.is_stage_race())
        .distinct()
    )


def profile_placeholder_country(raw: DataFrame, placeholder: str = "XXX") -> DataFrame:
    return raw.agg(F.count_if(F.col("athlete_country") == placeholder).alias("rows"))


def profile_event_dates(raw: DataFrame) -> DataFrame:
    return raw.groupBy(F.col("event_dates").alias("date_text")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def event_length_loose_parse(raw: DataFrame) -> DataFrame:
    """Exploratory length parse tolerant of case and spacing, per distinct
    length text: unit = text without digits, dots and white space,
    lower-cased; only km, mi and h are kept."""
    texts = (
        raw.select(F.col("event_distancelength").alias("length_text"))
        .filter(F.col("length_text").isNotNull())
        .distinct()
    )
    unit = F.lower(F.regexp_replace("length_text", r"[0-9.\s]", ""))
    value = F.regexp_extract("length_text", r"^([0-9.]+)", 1).try_cast("double")
    out = texts.select(
        "length_text", unit.alias("event_unit"), value.alias("event_value")
    ).filter(F.col("event_unit").isin("km", "mi", "h"))
    return out.withColumn(
        "event_type",
        F.when(F.col("event_unit").isin("km", "mi"), F.lit("distance")).otherwise(
            F.lit("duration")
        ),
    )


def landed_file_summary(raw: DataFrame) -> DataFrame:
    """Per landed file: landing time, rows, distinct races and year span."""
    return raw.groupBy("source_file").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("event_name").alias("events"),
        F.min("year_of_event").alias("min_year"),
        F.max("year_of_event").alias("max_year"),
    )


def preview_rows(
    df: DataFrame,
    columns: Sequence[str],
    predicate: F.Column | None = None,
    n: int = 20,
    order: Sequence[str] | None = None,
) -> DataFrame:
    """The first ``n`` rows of chosen columns, optionally filtered, in a
    stated order (the chosen columns by default), so a preview is
    repeatable. The limit is the feature here: a top-n read."""
    rows = df if predicate is None else df.filter(predicate)
    by = [F.col(c).asc_nulls_last() for c in (order or columns)]
    return rows.select(*columns).orderBy(*by).limit(n)
