"""Mixes sources to target weights in a low-discrepancy order.

Every source is a stream of shuffled documents cut into blocks of equally many
words. The golden-ratio sequence spreads points evenly over 0 to 1; each point
is a slot of the mix and falls to the source whose share of the cumulative
weights it hits. The n-th slot of a source takes the n-th block of its stream,
so any stretch of the mix has the sources near their target weights. Blocks
left over when the points end, a few for each source at most, follow in shuffled
order, so every source reaches its target.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_WORDS = 256
_GOLDEN = (math.sqrt(5) - 1) / 2
#: Streams and slots are totalled in parts, so that no source is in one task.
_PARTS = 1 << 12
_CELLS = 1 << 10


@dataclass(frozen=True)
class Mix:
    """documents: one row for each input row, with its source's number,
    source_size and target, and its own size and start in the stream.
    schedule: what each slot takes: slot, source, start (of the document),
    from_word and to_word (exclusive)."""

    documents: DataFrame
    schedule: DataFrame


def word_count(text: Column) -> Column:
    """Words between white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _fraction(x: Column) -> Column:
    return x - F.floor(x)


def _totals_before(rows: DataFrame, group: str, part: Column, order: list[str], amount: Column, name: str) -> DataFrame:
    """Add the sum of amount over the rows before each one in its group,
    ordered by part and then by the order columns."""
    rows = rows.withColumn("part", part).withColumn("amount", amount)
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(group, "part").agg(F.sum("amount").alias("sum")).withColumn("before", F.coalesce(F.sum("sum").over(earlier), F.lit(0))).drop("sum")
    inside = Window.partitionBy(group, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(parts, [group, "part"]).withColumn(name, F.col("before") + F.coalesce(F.sum("amount").over(inside), F.lit(0))).drop("part", "amount", "before")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total_share: float, most: float) -> DataFrame:
    """Number the sources by name, NULL last, weigh them in turn, and share
    out total_share times all words. No target is above most times its
    source's size; what is too much goes to the others by weight."""
    every = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("limit", "number")
    after, before = by_limit.rowsBetween(0, Window.unboundedFollowing), by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("number") % len(weights) + 1).cast("int"))
    # Sources fill up in the order of size by weight. The level is the share
    # for each unit of weight at which the open ones take up what is left.
    level = (total_share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("number", F.row_number().over(every) - 1)
        .withColumn("weight", weight)
        .withColumn("cap", most * F.col("source_size"))
        .withColumn("limit", F.col("cap") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("limit"), F.col("level"))).over(everything))
        .withColumn("target", F.coalesce(F.least("cap", F.col("level") * F.col("weight")), F.col("cap")))
        .select("source", "number", "source_size", "target")
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (1.0,),
    total_share: float = 1.0,
    most: float = 2.0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    block_words: int = BLOCK_WORDS,
    seed: int = 1,
) -> Mix:
    """Choose what to take from every document, and in which order.

    Weights go to the sources in the order of their names, NULL last, and
    repeat. The mix has total_share times the words of all documents. A source
    smaller than its target is read again from its start, at most `most`
    times, so no document is taken more often than that. Documents with a NULL
    or empty text have size 0 and are never taken. Equal inputs give equal
    mixes; rows that are equal in id, source and size are interchangeable.
    Other columns are ignored.
    """
    sizes = docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size")).checkpoint()
    targets = source_targets(sizes, weights, total_share, most).checkpoint()
    named = targets.withColumnRenamed("source", "name")
    documents = sizes.join(named, F.col("source").eqNullSafe(F.col("name"))).drop("name").withColumn("shuffled", F.xxhash64(F.lit(seed), "id"))
    documents = _totals_before(documents, "number", F.pmod("shuffled", F.lit(_PARTS)), ["shuffled", "id", "size"], F.col("size"), "start").drop("shuffled").checkpoint()

    total = targets.agg(F.sum("target")).first()[0] or 0.0
    # A few slots more than blocks, as a source's share of the points can lag.
    slots = int(total / block_words * 17 / 16) + 64
    low_bits = F.col("slot") % (1 << 20)
    point = _fraction(_fraction(F.shiftright("slot", 20) * F.lit((1 << 20) * _GOLDEN % 1)) + low_bits * F.lit(_GOLDEN))
    ranges = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    shares = (
        targets.withColumn("to", F.sum("target").over(ranges) / F.lit(total or 1.0))
        .withColumn("from", F.col("to") - F.col("target") / F.lit(total or 1.0))
        .select("number", "from", "to", F.explode(F.sequence(F.floor(F.col("from") * _CELLS), F.floor(F.col("to") * _CELLS))).alias("cell"))
    )
    hit = (
        docs.sparkSession.range(slots)
        .withColumnRenamed("id", "slot")
        .withColumn("point", point)
        .withColumn("cell", F.floor(F.col("point") * _CELLS))
        .join(shares, "cell")
        .where((F.col("point") >= F.col("from")) & (F.col("point") < F.col("to")))
        .select("slot", "number")
    )
    ranked = _totals_before(hit, "number", F.floor(F.col("slot") / (1 << 16)), ["slot"], F.lit(1), "block")
    held = hit.groupBy("number").agg(F.count(F.lit(1)).alias("held"))
    needed, first_left = F.ceil(F.round("target").cast("long") / block_words), F.coalesce("held", F.lit(0))
    left_over = (
        targets.join(held, "number", "left")
        .where(first_left < needed)
        .select("number", F.explode(F.sequence(first_left, needed - 1)).alias("block"), F.lit(0).alias("all"))
        .withColumn("shuffled", F.xxhash64(F.lit(seed), "number", "block"))
        .checkpoint()
    )
    last = _totals_before(left_over, "all", F.pmod("shuffled", F.lit(_PARTS)), ["shuffled", "number", "block"], F.lit(1), "after")
    ranked = ranked.select("number", "block", "slot").unionByName(last.select("number", "block", (F.col("after") + slots).alias("slot")))

    again = F.explode(F.sequence(F.lit(0), F.lit(math.ceil(most) - 1))).alias("reading")
    first_word = F.col("reading") * F.col("source_size") + F.col("start")
    end = F.least(first_word + F.col("size"), F.round("target").cast("long"))
    pieces = (
        documents.where("size > 0")
        .select("*", again)
        .withColumn("first_word", first_word)
        .withColumn("end", end)
        .where("first_word < end")
        .select("id", "number", "start", "first_word", "end", F.explode(F.sequence(F.floor(F.col("first_word") / block_words), F.floor((F.col("end") - 1) / block_words))).alias("block"))
    )
    schedule = pieces.join(ranked, ["number", "block"]).select(
        "slot",
        F.col("id").alias(id_column),
        "number",
        "start",
        (F.greatest("first_word", F.col("block") * block_words) - F.col("first_word")).alias("from_word"),
        (F.least("end", (F.col("block") + 1) * block_words) - F.col("first_word")).alias("to_word"),
    )
    return Mix(documents.withColumnRenamed("id", id_column), schedule)


def words_taken(mix: Mix) -> DataFrame:
    """The mix's documents with the words that its slots take of each: taken."""
    taken = mix.schedule.groupBy("number", "start").agg(F.sum(F.col("to_word") - F.col("from_word")).alias("taken"))
    # An empty document starts where the next one does, but takes nothing.
    return (
        mix.documents.join(taken, ["number", "start"], "left")
        .withColumn("taken", F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).cast("long"))
    )
