"""From raw documents to a training mix.

Each stage works on all that the one before it kept. All but the last return
the columns of documents. Outputs are stored between stages, so a lost
executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racelake.llm.decontamination import find_benchmark_passages
from racelake.llm.jaccard_join import keep_one_of_each_group
from racelake.llm.quality_classifier import score_quality, train_quality_model
from racelake.llm.secret_scan import redact_secrets
from racelake.llm.source_mix import mix_sources, words_taken
from racelake.plans.staging import stage

#: Documents less likely to be good than this are rejected.
LEAST_QUALITY = 0.3
#: So many words in a row of a benchmark item are a leak wherever they stand.
LEAK_WORDS = 10
#: Shorter items also occur by chance; they are a leak where they make up this
#: share of a document's words.
SHORT_ITEM_SHARE = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model, learned from labels, rejects."""
    model = train_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs, model, score_column="_quality").where(F.col("_quality") >= LEAST_QUALITY).drop("_quality")


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    return keep_one_of_each_group(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a passage of a benchmark item, and those that are
    mostly made of items too short for one."""
    keyed = docs.withColumn("_text", F.xxhash64("text"))
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    n_words = F.regexp_count("text", F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"))
    found = find_benchmark_passages(keyed, items.where(n_words >= LEAK_WORDS), window=LEAK_WORDS, id_column="_text").where(F.size("hit_words") > 0)
    short = items.where((n_words > 0) & (n_words < LEAK_WORDS))
    if not short.isEmpty():
        mostly = (F.size("hit_words") > 0) & (F.size("hit_words") >= SHORT_ITEM_SHARE * F.col("n_words"))
        found = found.unionByName(find_benchmark_passages(keyed, short, window=LEAK_WORDS, id_column="_text").where(mostly))
    leaks = stage(found.select("_text").distinct(), "benchmark_leaks")
    return keyed.join(leaks, "_text", "left_anti").drop("_text")


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens by a mark; documents stay."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """How many words of each document the training mix takes, with its
    sources at their target weights."""
    mix = mix_sources(docs, weights=(3.0, 1.0, 2.0), total_share=1.5, most=2.0)
    return words_taken(mix).select("doc_id", "source", "size", "source_size", "target", "taken")


STAGES = [
    ("quality", keep_good_quality),
    ("near_copies", keep_one_near_copy),
    ("benchmark", drop_benchmark_texts),
    ("secrets", hide_secrets),
    ("mix", mix_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name)
    return docs
