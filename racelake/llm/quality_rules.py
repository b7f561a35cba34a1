"""Rules that drop documents of bad quality, and a likelihood-ratio test.

The test compares two multinomials over hashed character n-grams, one counted
on trusted documents and one on the raw corpus. A document whose n-grams are,
on average, less likely under the trusted one by more than a margin is dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racelake.llm.bit_maps import may_be_among
from racelake.llm.sequences import RangeHashes, byte_symbols, mix, owners, slices, split_words, window_starts
from racelake.plans.staging import stage

BUCKET_BITS = 16
GRAM_BYTES = 4
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Mean log-likelihood ratio, in nats for each n-gram, below which a document goes.
MIN_RATIO = -0.5
_SYMBOL = np.array([chr(b) in "#*$%&|<>" for b in range(256)])


def _buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of each n-gram, and for each text the range of its own."""
    symbols, first = byte_symbols(texts)
    buckets = (RangeHashes(symbols).windows(GRAM_BYTES) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    starts = np.minimum(first[:-1], len(buckets))
    return buckets, starts, np.maximum(starts, first[1:] - GRAM_BYTES + 1)


def gram_counts(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """Count the n-grams of all texts by bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for part in slices(texts):
                buckets, starts, ends = _buckets(texts[part])
                inside = np.zeros(len(buckets) + 1, np.int64)
                np.add.at(inside, starts, 1)
                np.add.at(inside, ends, -1)
                total += np.bincount(buckets[np.cumsum(inside[:-1]) > 0], minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    text = F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))
    counted = docs.select(text.alias("text")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    counts[counted["bucket"].to_numpy(np.int64)] = counted["n"]
    return counts


def trusted_documents(docs: DataFrame, trusted: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """All documents with an id in trusted.

    No text leaves the task that reads it. Two bit maps of the trusted ids let
    through about one in a hundred of the other documents; those are found by
    their ids alone and taken out.
    """
    keys = {"_key": F.xxhash64(id_column), "_key2": F.xxhash64(id_column, F.lit(2))}
    ids = trusted.select(F.col(id_column).cast(docs.schema[id_column].dataType)).where(F.col(id_column).isNotNull())
    known = ids.withColumns(keys)
    passing = docs.where(F.col(id_column).isNotNull()).withColumns(keys).where(may_be_among("_key", known) & may_be_among("_key2", known)).drop(*keys)
    strays = stage(passing.select(id_column).join(ids, id_column, "left_anti"), "untrusted_ids")
    return passing.join(F.broadcast(strays), id_column, "left_anti")


def likelihood_ratios(trusted: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of each bucket; one count more each keeps it finite."""
    return np.log((trusted + 1) / (trusted + 1).sum()) - np.log((raw + 1) / (raw + 1).sum())


def _repeated(keys: np.ndarray) -> np.ndarray:
    _, index, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[index] > 1


def apply_quality_rules(docs: DataFrame, ratios: np.ndarray, id_column: str = "doc_id", text_column: str = "text", min_ratio: float = MIN_RATIO) -> DataFrame:
    """Measure every whole text and decide whether the document is kept.

    Returns one row for each input row: the id column and

    * n_words, word_chars: words between white space, and characters in them;
    * n_symbols: characters that are one of # * $ % & | < >;
    * n_dup_lines: lines with a word that equal an earlier line;
    * n_repeat_words: words in runs of three that the text has twice or more;
    * base_failed: fewer than 50 words, or over half of them repeated;
    * ratio: the mean log-likelihood ratio of the text's n-grams (0 for none);
    * kept: not failed, and a ratio of at least min_ratio.

    A NULL text has no words and is dropped. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_texts, columns = batch.column("text").to_pylist(), []
            for part in slices(all_texts):
                texts = all_texts[part]
                words = split_words(texts)
                first = words.first
                characters = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
                in_words = np.concatenate([[0], np.cumsum(characters[words.ends] - characters[words.starts])])
                places = np.cumsum([0, *(len(t) + 1 for t in texts)])
                symbols = np.concatenate([[0], np.cumsum(_SYMBOL[words.data])])
                starts = window_starts(first, 3)
                keys = RangeHashes(words.hashes()).of(starts, starts + 3) ^ mix(owners(first)[starts].astype(np.uint64))
                again = np.zeros(len(words.starts) + 1, bool)
                for at in range(3):
                    again[starts[_repeated(keys)] + at] = True
                repeats = np.concatenate([[0], np.cumsum(again)])
                buckets, a, b = _buckets(texts)
                sums = np.concatenate([[0.0], np.cumsum(shared.value[buckets])])
                lines = []
                for text in texts:
                    own = [line for line in text.split(b"\n") if line.split(None, 1)]
                    lines.append(len(own) - len(set(own)))
                columns.append(
                    [np.diff(first), np.diff(in_words[first]), np.diff(symbols[places]), np.array(lines), np.diff(repeats[first]), (sums[b] - sums[a]) / np.maximum(b - a, 1)]
                )
            joined = [np.concatenate(c) for c in zip(*columns, strict=True)] or [np.zeros(0, np.int64)] * 5 + [np.zeros(0)]
            yield pa.RecordBatch.from_arrays([batch.column("row_id"), *map(pa.array, joined)], names=["row_id", *names, "ratio"])

    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    id_type = docs.schema[id_column].dataType.simpleString()
    text = F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (
        docs.select(F.col(id_column).alias("row_id"), text.alias("text"))
        .mapInArrow(measure, f"row_id {id_type}, {', '.join(f'{n} long' for n in names)}, ratio double")
        .select(F.col("row_id").alias(id_column), *names, failed.alias("base_failed"), "ratio", (~failed & (F.col("ratio") >= min_ratio)).alias("kept"))
    )
