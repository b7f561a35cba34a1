"""Cleaning: parsed rows to the wide cleaned results table.

The five row rules are plain filters fused into the parsing projection
(whole-stage codegen, no shuffle). Deduplication is the only shuffle; it is
keyed on the result identity, which includes the athlete id, so even a race
series holding a large share of all rows spreads over many partitions. Repeats
are few, so rows are exchanged first and only then sorted to find them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racelake.functions import rules as R
from racelake.operators.parsing import evaluated_once, parse_results
from racelake.settings import (
    CLEAN_COLUMNS,
    DEFAULT_RULES,
    RAW_RESULT_COLUMNS,
    RESULT_IDENTITY,
    CleaningRules,
)

#: Rows are exchanged by these columns of the identity before repeats are
#: sought. Left to itself, Spark would also sort all wide rows before the
#: exchange, which spills. Decimal numbers stay out: Spark compares them in a
#: normal form and would exchange the rows again.
EXCHANGE_KEYS = tuple(k for k in RESULT_IDENTITY if k != "performance_km")


def filter_valid_performance(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    return df.filter(R.valid_performance(rules))


def filter_min_year(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    return df.filter(R.recent_year(rules))


def filter_stage_races(df: DataFrame) -> DataFrame:
    return df.filter(R.not_stage_race())


def filter_plausible_speed(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    return df.filter(R.plausible_speed(rules))


def filter_identified_athletes(
    df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    return df.filter(R.identified_athlete(rules))


def apply_row_rules(parsed: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """All row-level rules, in the published order, over the parsed columns
    computed once."""
    return (
        evaluated_once(parsed)
        .transform(filter_valid_performance, rules)
        .transform(filter_min_year, rules)
        .transform(filter_stage_races)
        .transform(filter_plausible_speed, rules)
        .transform(filter_identified_athletes, rules)
    )


def dedupe_results(df: DataFrame, keys: tuple[str, ...] = RESULT_IDENTITY) -> DataFrame:
    """One row per result identity; NULLs compare equal. Which repeat
    survives is arbitrary, but every column comes from the same row."""
    return df.dropDuplicates(list(keys))


def clean_parsed(
    parsed: DataFrame, rules: CleaningRules = DEFAULT_RULES, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Row rules, final column selection, then deduplication.

    ``keep`` names extra parsed columns to carry (e.g. the source athlete id
    for diagnostics); they come from the same surviving row.
    """
    kept = apply_row_rules(parsed, rules).select(*CLEAN_COLUMNS, *keep)
    return dedupe_results(kept.repartition(*EXCHANGE_KEYS))


def clean_results(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """The whole cleaning flow from raw rows to the 20-column cleaned table."""
    return clean_parsed(parse_results(raw, rules), rules)


def rejected_results(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Every raw row that cleaning drops, with the first rule it fails.

    Rows that pass all row rules but repeat a result identity are rejected
    as ``duplicate``: one row per identity is kept and the others are
    quarantined. The kept row is chosen by a grouped ``min`` over a row
    number (map-side partial aggregation, so even a group of copies holding
    a large share of all rows is reduced before the exchange), and the
    copies are found by joining back on the repeated identities only, a join
    that adaptive execution splits when one identity is heavily skewed. No
    group is ever gathered into a single task.
    """
    parsed = parse_results(raw.withColumn("_raw_country", F.col("athlete_country")), rules)
    reason = F.lit(None).cast("string")
    for name, rule in reversed(R.ordered_rules(rules)):
        reason = F.when(~R.passes(rule), F.lit(name)).otherwise(reason)
    # Stored once with its row numbers: a second evaluation could meet the
    # rows in another order and number them differently.
    tagged = (
        evaluated_once(parsed)
        .withColumns({"reason": reason, "_row": F.monotonically_increasing_id()})
        .checkpoint()
    )

    failed = tagged.filter(F.col("reason").isNotNull())
    passed = tagged.filter(F.col("reason").isNull())
    # Only identities with two or more copies can yield duplicates, so the
    # join's identity side holds repeated identities alone; adaptive
    # execution broadcasts it when its measured size allows.
    kept = (
        passed.groupBy(*RESULT_IDENTITY)
        .agg(F.min("_row").alias("_kept_row"), F.count(F.lit(1)).alias("_copies"))
        .filter(F.col("_copies") > 1)
    )
    dupes = (
        passed.join(kept, [passed[k].eqNullSafe(kept[k]) for k in RESULT_IDENTITY])
        .filter(F.col("_row") != F.col("_kept_row"))
        .select(passed["*"])
        .withColumn("reason", F.lit("duplicate"))
    )
    # Quarantined rows keep the landed values, so the country is the raw one.
    out_cols = [
        F.col("_raw_country").alias(c) if c == "athlete_country" else F.col(c)
        for c in RAW_RESULT_COLUMNS
    ]
    extra = ["source_file"] if "source_file" in raw.columns else []
    return failed.select(*out_cols, *extra, "reason").unionByName(
        dupes.select(*out_cols, *extra, "reason")
    )
