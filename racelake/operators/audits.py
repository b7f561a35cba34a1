"""Audits of the cleaned table and of the star schema.

Each audit is a single aggregate (or a stack of a few global aggregates), so
one audit is one job over its input, whatever its number of checks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racelake.functions import rules as R
from racelake.operators.profiling import null_counts
from racelake.operators.star import Star
from racelake.settings import DEFAULT_RULES, CleaningRules


def _stack(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"))


def audit_row_loss(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Rows before and after cleaning, rows dropped and their percentage."""
    both = raw.select(F.lit(True).alias("_raw")).unionByName(
        clean.select(F.lit(False).alias("_raw"))
    )
    counts = both.agg(
        F.count_if(F.col("_raw")).alias("raw_rows"),
        F.count_if(~F.col("_raw")).alias("clean_rows"),
    )
    dropped = F.col("raw_rows") - F.col("clean_rows")
    return counts.select(
        "raw_rows",
        "clean_rows",
        dropped.alias("dropped"),
        F.try_divide(dropped * F.lit(100.0), F.col("raw_rows")).alias("pct_dropped"),
    )


def audit_units(clean: DataFrame) -> DataFrame:
    return (
        clean.groupBy("event_unit")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), "event_unit")
    )


def audit_year_range(clean: DataFrame) -> DataFrame:
    return clean.agg(
        F.min("year_of_event").alias("min_year"), F.max("year_of_event").alias("max_year")
    )


def audit_performance_columns(clean: DataFrame) -> DataFrame:
    return clean.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("performance_seconds").alias("has_seconds"),
        F.count("performance_km").alias("has_km"),
    )


def violation_rules(rules: CleaningRules = DEFAULT_RULES) -> list[tuple[str, Column]]:
    """Conditions that must never hold on a cleaned row."""
    return [
        ("stage_race", R.is_stage_race()),
        ("placeholder_country", F.col("athlete_country") == rules.placeholder_country),
        ("null_birth_year", F.col("athlete_year_of_birth").isNull()),
        ("zero_speed", F.col("athlete_avg_speed_kmh") == 0),
    ]


def audit_rule_violations(
    tables: dict[str, DataFrame], rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Rows breaking each rule, per named table: one aggregate per table,
    unpivoted to (table, rule, violations)."""
    frames = []
    for name, df in tables.items():
        checks = violation_rules(rules)
        wide = df.agg(*[F.count_if(cond).alias(rule) for rule, cond in checks])
        rows = F.array(
            *[F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("violations")) for rule, _ in checks]
        )
        frames.append(wide.select(F.lit(name).alias("table"), F.inline(rows)))
    return _stack(frames)


def audit_speed_summary(
    clean: DataFrame, column: str = "athlete_avg_speed_kmh", accuracy: int = 10000
) -> DataFrame:
    """Count, mean, sample standard deviation, min, approximate quartiles and
    max of one column, typed, in one aggregate."""
    x = F.col(column)
    q = F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy)
    agg = clean.filter(x.isNotNull()).agg(
        F.count(x).alias("count"),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("stddev"),
        F.min(x).alias("min"),
        q.alias("_q"),
        F.max(x).alias("max"),
    )
    return agg.select(
        "count",
        "mean",
        "stddev",
        "min",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
        "max",
    )


def audit_key_cardinality(clean: DataFrame) -> DataFrame:
    """Distinct names and keys against rows; a NULL counts as a value.

    Wrapping each column in a one-field struct makes NULL a countable value.
    """

    def distinct(c: str) -> Column:
        return F.count_distinct(F.struct(F.col(c)))

    return clean.agg(
        distinct("event_name").alias("event_names"),
        distinct("event_id").alias("event_ids"),
        distinct("athlete_id").alias("athlete_ids"),
        distinct("result_id").alias("result_ids"),
        F.count(F.lit(1)).alias("rows"),
    )


def audit_duplicate_groups(
    clean: DataFrame, keys: Sequence[str] = ("athlete_id", "event_name", "event_dates")
) -> DataFrame:
    """Groups with more than one row, total rows, and groups per 100 rows."""
    groups = clean.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    counts = groups.agg(
        F.count_if(F.col("_n") > 1).alias("duplicate_groups"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_rows"),
    )
    return counts.select(
        "duplicate_groups",
        "total_rows",
        F.try_divide(F.col("duplicate_groups") * F.lit(100.0), F.col("total_rows")).alias("pct"),
    )


def audit_null_columns(clean: DataFrame) -> DataFrame:
    """Only the columns holding NULLs, with their NULL counts."""
    return null_counts(clean).filter(F.col("nulls") > 0)


# ---------------------------------------------------------------- star audits


def audit_table_counts(star: Star) -> DataFrame:
    return _stack(
        [_count(df).select(F.lit(name).alias("tbl"), "n") for name, df in star.tables().items()]
    )


def audit_grain(star: Star) -> DataFrame:
    """Rows against distinct non-NULL keys of the three keyed dimensions."""
    frames = [
        df.agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct(F.col(key)).alias("unique_keys")
        ).select(F.lit(name).alias("tbl"), "rows", "unique_keys")
        for name, df, key in (
            ("dim_event", star.dim_event, "event_id"),
            ("dim_athlete", star.dim_athlete, "athlete_id"),
            ("dim_country", star.dim_country, "country_id"),
        )
    ]
    return _stack(frames)


def _orphans(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Fact rows whose key matches no dimension row; NULL keys included.

    The fact is first counted per key, so only distinct keys meet the
    dimension in the anti join.
    """
    per_key = fact.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    ids = dim.select(key).dropDuplicates()
    return per_key.join(ids, key, "left_anti").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphans")
    )


def audit_orphans(star: Star) -> DataFrame:
    fact = star.fct_results
    return _stack(
        [
            _orphans(fact, star.dim_event, "event_id").select(F.lit("orphan event").alias("tbl"), "orphans"),
            _orphans(fact, star.dim_athlete, "athlete_id").select(F.lit("orphan athlete").alias("tbl"), "orphans"),
            _orphans(fact, star.dim_country, "country_id").select(F.lit("orphan country").alias("tbl"), "orphans"),
        ]
    )


def audit_integrity_report(star: Star) -> DataFrame:
    """Grain rows, then orphan rows with NULL ``rows`` and the orphan count
    in ``unique_keys``."""
    orphans = audit_orphans(star).select(
        "tbl", F.lit(None).cast("bigint").alias("rows"), F.col("orphans").alias("unique_keys")
    )
    return audit_grain(star).unionByName(orphans)


def audit_orphan_dates(star: Star) -> DataFrame:
    """Fact rows with a NULL date key, and with a key outside the calendar."""
    per_day = star.fct_results.groupBy("date_id").agg(F.count(F.lit(1)).alias("_n"))
    calendar = F.broadcast(star.dim_date.select("date_id", F.lit(True).alias("_known")))
    joined = per_day.join(calendar, "date_id", "left")
    out = joined.agg(
        F.coalesce(F.sum(F.when(F.col("date_id").isNull(), F.col("_n"))), F.lit(0))
        .cast("bigint")
        .alias("null_date_id"),
        F.coalesce(
            F.sum(F.when(F.col("date_id").isNotNull() & F.col("_known").isNull(), F.col("_n"))),
            F.lit(0),
        )
        .cast("bigint")
        .alias("outside_calendar"),
    )
    return out.withColumn("orphans", F.col("null_date_id") + F.col("outside_calendar"))
