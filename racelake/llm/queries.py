"""Ready-made runs of the operators over the tables of a corpus folder."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from racelake.llm.decontamination import find_benchmark_passages
from racelake.llm.html_text import extract_main_text
from racelake.llm.jaccard_join import link_similar_texts
from racelake.llm.merkle_manifest import fold, proof_digest, prove_rows, row_digest
from racelake.llm.quality_classifier import score_quality, train_quality_model
from racelake.llm.quality_rules import apply_quality_rules, gram_counts, likelihood_ratios, trusted_documents
from racelake.llm.secret_scan import find_secrets
from racelake.llm.source_mix import mix_sources, words_taken
from racelake.llm.substring_dedup import remove_repeated_passages
from racelake.llm.suffix_dedup import remove_repeated_strings
from racelake.llm.toxicity import score_toxicity, train_toxicity_model
from racelake.llm.whitening import fit_whitening, identity_error, usable, whiten
from racelake.plans.staging import stage


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages of 35 words that stand elsewhere too."""
    cleaned = remove_repeated_passages(_table(spark, folder, "documents"), window=35)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without strings of 400 bytes that stand elsewhere too."""
    cleaned = remove_repeated_strings(_table(spark, folder, "documents"), length=400)
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the words that also stand in benchmark items."""
    found = find_benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), window=10)
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by chains of texts that share 85 % of their 4-word shingles."""
    return link_similar_texts(_table(spark, folder, "documents"), shingle=4, threshold=Fraction(85, 100))


def _held_out(column: str) -> Column:
    """One fifth of the ids, never used to learn labels."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the quality that a model learned from labelled ones gives them."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = train_quality_model(documents, labels.where(~_held_out("doc_id")))
    return score_quality(documents, model).select(
        "doc_id", _held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with what the quality rules measure and decide; documents
    labelled good are the trusted ones."""
    documents = _table(spark, folder, "documents")
    good = _table(spark, folder, "labels").where("quality = 1")
    ratios = likelihood_ratios(gram_counts(trusted_documents(documents, good)), gram_counts(documents))
    return apply_quality_rules(documents, ratios)


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the passwords, keys and tokens in them."""
    found = find_secrets(_table(spark, folder, "documents"))
    base = ("assign", "access", "hex")

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    plain = listed(F.filter("secrets", lambda s: s["kind"].isin(*base)))
    return found.select("doc_id", *map(count, base), F.sha2(plain.cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all sources, weighted 3, 1, 2 in turn, takes of each document."""
    mix = mix_sources(_table(spark, folder, "documents"), weights=(3.0, 1.0, 2.0), total_share=1.5, most=2.0)
    return words_taken(mix).select("doc_id", "size", "source_size", "target", "taken")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Web pages with their main text."""
    return extract_main_text(_table(spark, folder, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def dataset_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a Merkle manifest, and whether a copy of the
    documents, in which some lengths are wrong, passes against it."""
    documents = _table(spark, folder, "documents")
    wrong = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    tampered = row_digest("doc_id", "source", "lang", F.col("n_chars") + 1, "text")
    rows = documents.withColumn("leaf", row_digest("doc_id", "source", "lang", "n_chars", "text"))
    rows = rows.select("doc_id", "lang", "leaf", F.when(wrong, tampered).otherwise(F.col("leaf")).alias("copy"))
    proved = prove_rows(rows, claim_column="copy").withColumn("folded_root", fold(F.col("claim"), F.col("proof")))
    return proved.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The four strongest whitened components of every embedding, counting
    equal vectors once, with how far each vector lies from the centre."""
    rows = _table(spark, folder, "embeddings").where(usable(F.col("embedding")))
    rows = rows.select("vec_id", F.transform("embedding", lambda c: F.floor(256 * c.cast("double"))).alias("x"))
    distinct = stage(rows.select("x").distinct(), "distinct_vectors")
    model = fit_whitening(distinct, "x", components=4)
    n, sums = (model.count, model.sums) if model else (0, [])
    apart = F.zip_with("x", F.array(*map(F.lit, sums)).cast("array<long>"), lambda x, s: n * x - s)
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: total + d * d)
    error = identity_error(whiten(distinct, model, "x"))
    explained = F.array(*(F.lit(float(v / model.total_variance)) for v in model.variances)) if model else F.array().cast("array<double>")
    return (
        whiten(rows, model, "x")
        .select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
        .select(
            "vec_id",
            (F.col("at") + 1).alias("component"),
            F.lit(n).cast("long").alias("n"),
            "deviation",
            "whitened",
            explained[F.col("at")].alias("explained"),
            F.lit(error).cast("double").alias("identity_error"),
        )
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with how likely a model learned from labelled ones finds them toxic."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = train_toxicity_model(documents, labels.where(~_held_out("doc_id")))
    return score_toxicity(documents, model).select(
        "doc_id", _held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
