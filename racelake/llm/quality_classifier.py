"""Quality scores from learned subword embeddings.

Words, word pairs and character n-grams are hashed to buckets, each with a
learned vector. A document is the mean of its vectors, and a softmax over two
classes says how likely it is good. Vectors and softmax are trained together
by stochastic gradient descent in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racelake.llm.sequences import RangeHashes, byte_symbols, mix, slices, word_symbols

BUCKET_BITS = 16
WORD_GRAMS = (1, 2)
BYTE_GRAMS = (3, 4)
#: The model is fitted on at most so many labelled documents, chosen by the
#: hash of their id; one task holds their features and trains.
TRAINING_DOCUMENTS = 8000


def _grams(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each kind of n-gram: buckets of all of them, and for each text the
    range of its own."""
    for kind, (symbols, sizes) in enumerate(((word_symbols, WORD_GRAMS), (byte_symbols, BYTE_GRAMS))):
        sequence, first = symbols(texts)
        hashes = RangeHashes(sequence)
        for size in sizes:
            buckets = (mix(hashes.windows(size) + np.uint64(kind)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
            if symbols is word_symbols and size == 2:
                buckets[sequence[1:] == sequence[:-1]] = 0  # a doubled word is one feature, whatever the word
            starts = np.minimum(first[:-1], len(buckets))
            yield buckets, starts, np.maximum(starts, first[1:] - size + 1)


def _features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The different buckets of a text, and the share of each in all n-grams."""
    own = [buckets[a:b] for buckets, (a,), (b,) in _grams([text])]
    found, counts = np.unique(np.concatenate(own).astype(np.uint16), return_counts=True)
    return found, (counts / max(1, counts.sum())).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """Trained vectors, already multiplied by the softmax weights: as the
    document vector is a mean, one number for each bucket is enough."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Probability that each text is good; that of an empty text comes from the bias."""
        scores = []
        for part in slices(texts):
            total, count = np.zeros(part.stop - part.start), np.zeros(part.stop - part.start)
            for buckets, starts, ends in _grams(texts[part]):
                sums = np.concatenate([[0.0], np.cumsum(self.weights[buckets])])
                total += sums[ends] - sums[starts]
                count += ends - starts
            scores.append(1 / (1 + np.exp(-(total / np.maximum(count, 1) + self.bias))))
        return np.concatenate([np.zeros(0), *scores])


def _fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, dimensions: int, epochs: int, rate: float, seed: int) -> QualityModel:
    random, batch = np.random.default_rng(seed), 64
    vectors = random.normal(0, 0.1, (1 << BUCKET_BITS, dimensions)).astype(np.float32)
    softmax, bias = random.normal(0, 0.1, (dimensions, 2)).astype(np.float32), np.zeros(2, np.float32)
    steps = epochs * -(-len(rows) // batch)
    for step in range(steps):
        if step * batch % len(rows) < batch:
            order = random.permutation(len(rows))
        own = order[(step * batch) % len(rows) :][:batch]
        used, column = np.unique(np.concatenate([rows[i][0] for i in own]), return_inverse=True)
        shares = np.zeros((len(own), len(used)), np.float32)
        shares[np.repeat(np.arange(len(own)), [len(rows[i][0]) for i in own]), column] = np.concatenate([rows[i][1] for i in own])
        mean = shares @ vectors[used]
        logits = mean @ softmax + bias
        error = np.exp(logits - logits.max(axis=1, keepdims=True))
        error /= error.sum(axis=1, keepdims=True)
        error[np.arange(len(own)), labels[own]] -= 1
        now = rate * (1 - step / steps) / len(own)
        down = error @ softmax.T
        softmax -= now * 0.1 * mean.T @ error
        bias -= now * 0.01 * error.sum(axis=0)
        vectors[used] -= now * shares.T @ down
    return QualityModel((vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float64), float(bias[1] - bias[0]))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    most: int = TRAINING_DOCUMENTS,
    dimensions: int = 8,
    epochs: int = 8,
    rate: float = 300.0,
    seed: int = 7,
) -> QualityModel:
    """Fit on the whole texts of labelled documents, at most so many of them.

    labels has one row for each labelled id, with 1 for good and 0 for bad;
    rows without id or label are left out, as are ids without a document.
    With no labelled document every score is one half. Equal inputs give equal
    models.
    """
    chosen = (
        labels.where(F.col(id_column).isNotNull() & F.col(label_column).isin(0, 1))
        .select(F.col(id_column).alias("labelled_id"), F.col(label_column).cast("int").alias("label"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id", "label")
        .limit(most)
    )

    def fit(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by([(c, "ascending") for c in ("id", "label", "text")])
        rows = [_features(text.as_py()) for text in sample.column("text")]
        model = _fit(rows, sample.column("label").to_numpy(), dimensions, epochs, rate, seed)
        return pa.table({"weights": pa.array([model.weights], pa.list_(pa.float64())), "bias": [model.bias]})

    text = F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))
    fitted = (
        docs.select(F.col(id_column).alias("id"), text.alias("text"))
        .join(F.broadcast(chosen), F.col("id") == F.col("labelled_id"))
        .select("id", "label", "text")
        .groupBy(F.lit(0).alias("all"))
        .applyInArrow(fit, "weights array<double>, bias double")
        .toArrow()
    )
    if not fitted.num_rows:
        return QualityModel(np.zeros(1 << BUCKET_BITS), 0.0)
    return QualityModel(fitted.column("weights").combine_chunks().flatten().to_numpy(), fitted.column("bias")[0].as_py())


def score_quality(docs: DataFrame, model: QualityModel, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """Add the probability, 0 to 1, that each row's whole text is good.

    All columns and rows stay; a column named as the score is replaced. NULL
    and empty texts get the score of no words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores([bytes(t) for t in texts]))

    return docs.withColumn(score_column, score(F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))))
