"""Distributions of cleaned measures: equal-width histograms, approximate
quantiles and distinct counts, and a repeatable sample.

The histogram bounds come from one scalar subquery (a global min/max whose
single value is inlined), so binning is a projection plus one small
aggregate: no join, no driver round trip, no single-task step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def histogram(values: DataFrame, column: str, bins: int) -> DataFrame:
    """Equal-width histogram of the non-NULL values of ``column``.

    Bin b (1..bins) holds lo + (b-1)w <= v < lo + bw with w = (hi-lo)/bins;
    the maximum goes to the last bin, and constant input fills bin 1. One
    row per non-empty bin: bin, bin_lo, bin_hi, count.
    """
    v = values.select(F.col(column).cast("double").alias("v")).filter(F.col("v").isNotNull())
    bounds = v.select(F.struct(F.min("v").alias("lo"), F.max("v").alias("hi"))).scalar()
    # The bounds enter one projection once; everything after reads columns.
    placed = v.select("v", bounds.alias("b")).select(
        "v",
        F.col("b.lo").alias("lo"),
        ((F.col("b.hi") - F.col("b.lo")) / F.lit(float(bins))).alias("w"),
        (F.col("b.hi") == F.col("b.lo")).alias("flat"),
    )
    val, low, w = F.col("v"), F.col("lo"), F.col("w")
    guess = F.floor((val - low) / w).cast("int") + 1
    # Floating-point division can land one bin off at an edge; the bounds as
    # stated (lo + (b-1)w <= v < lo + bw) decide.
    exact = (
        F.when(val < low + (guess - 1) * w, guess - 1)
        .when(val >= low + guess * w, guess + 1)
        .otherwise(guess)
    )
    b = F.when(F.col("flat"), F.lit(1)).otherwise(F.least(F.greatest(exact, F.lit(1)), F.lit(bins)))
    counts = placed.groupBy(b.alias("bin"), "lo", "w").agg(F.count(F.lit(1)).alias("count"))
    return counts.select(
        "bin",
        (low + (F.col("bin") - 1) * w).alias("bin_lo"),
        (low + F.col("bin") * w).alias("bin_hi"),
        "count",
    ).orderBy("bin")


def histogram_finish_time(
    clean: DataFrame, length: float = 50, unit: str = "km", bins: int = 40
) -> DataFrame:
    """Finish hours of one race length in equal-width bins."""
    rows = clean.filter(
        (F.col("event_value") == length)
        & (F.col("event_unit") == unit)
        & F.col("performance_seconds").isNotNull()
    )
    hours = rows.select((F.col("performance_seconds") / F.lit(3600.0)).alias("hours"))
    return histogram(hours, "hours", bins)


def histogram_speed(clean: DataFrame, column: str = "athlete_avg_speed_kmh", bins: int = 60) -> DataFrame:
    """Speeds of all rows (no sample) in equal-width bins."""
    return histogram(clean, column, bins)


def hash_fraction(key: Column, seed: int) -> Column:
    """A uniform number in [0, 1) that depends only on the key and seed."""
    h = F.xxhash64(F.lit(seed), key)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def sample_speeds(
    clean: DataFrame, fraction: float = 0.05, seed: int = 42, key: str = "result_id"
) -> DataFrame:
    """Repeatable Bernoulli sample of rows with a speed.

    Each row is kept when a hash of its result key and the seed falls below
    the fraction, so the same data and seed give the same sample under any
    partitioning, on any number of executors, and on re-execution after a
    lost task.
    """
    rows = clean.filter(F.col("athlete_avg_speed_kmh").isNotNull())
    return rows.filter(hash_fraction(F.col(key), seed) < fraction).select(
        key, "athlete_avg_speed_kmh"
    )


def approx_distinct_athletes(clean: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Exact results and estimated distinct athletes per country and year.

    HyperLogLog++ sketches merge map-side, so a country holding a large share
    of all rows still reaches the exchange as a few sketches.
    """
    return clean.groupBy("athlete_country", "year_of_event").agg(
        F.count(F.lit(1)).alias("results"),
        F.approx_count_distinct("athlete_id", rsd).alias("athletes"),
    )
