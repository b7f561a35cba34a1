"""Toxicity scores from a lexicon of abusive terms and their surroundings.

The terms are given, or learned from labelled documents. Misspelled ones are
found too (see term_automaton). The words around each say whether it is quoted
or reported, which counts little, or thrown at someone. A logistic regression
turns what a document holds of them into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racelake.llm.term_automaton import END, TermAutomaton
from racelake.plans.staging import stage

#: The model is fitted on at most so many labelled documents, chosen by the
#: hash of their id. Their whole texts are read.
TRAINING_DOCUMENTS = 12_000
#: So many words on each side of a term are its surroundings.
CONTEXT_WORDS = 8
#: What a term counts for that is quoted or reported.
QUOTED = 0.2
#: A learned term is in so many documents, and so much more likely in toxic
#: ones that chance gives this log-likelihood ratio once in ten million terms.
LEAST_DOCUMENTS, LEAST_RATIO, LEAST_EVIDENCE = 6, 3.0, 28.0
_STEM_LETTERS = range(4, 13)

_WORD = re.compile(r"[^\W_]+")
_OPENING, _CLOSING = re.compile(r"[\"“„«‹‘]"), re.compile(r"[\"”“»›’]")
#: Words that report what someone else said, in English, German, French and Spanish.
REPORTING = frozenset(
    "said says wrote writes called calls quote quoted quotes tweeted replied "
    "sagte schrieb nannte zitiert zitat dit écrit appelé citation cité dijo escribió llamó cita citó".split()
)


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each term, ordinary words that look like misspelled terms,
    and a coefficient for each feature of a document."""

    terms: Mapping[str, float]
    ordinary: frozenset[str]
    coefficients: np.ndarray


def _quoted(text: str, words: list[re.Match], at: int) -> bool:
    """Whether a word stands in quotation marks, or near a reporting word."""
    near = words[max(0, at - CONTEXT_WORDS) : at + CONTEXT_WORDS + 1]
    if any(w.group().lower() in REPORTING for w in near if w.end() - w.start() < 16):
        return True
    marks = [m.start() for m in _OPENING.finditer(text, near[0].start(), words[at].start())]
    open_before = len(marks) % 2 == 1 if marks and text[marks[-1]] == '"' else bool(marks) and not _CLOSING.search(text, marks[-1] + 1, words[at].start())
    return open_before and bool(_CLOSING.search(text, words[at].end(), near[-1].end() + 2))


def _features(text: str, automaton: TermAutomaton, terms: Mapping[str, float]) -> list[float]:
    """How much a text holds of the terms: in all, for its length, and at its
    densest place."""
    lower = text.lower()
    found = [(i, hit) for i, word in enumerate(_WORD.findall(lower)) if (hit := automaton.match(word))]
    if not found:
        return [1.0, 0.0, 0.0, 0.0]
    words = list(_WORD.finditer(lower))
    values = [terms[term] / (1 + edits) * (QUOTED if _quoted(lower, words, i) else 1) for i, (term, edits) in found]
    places, sums = np.array([i for i, _ in found]), np.concatenate([[0.0], np.cumsum(values)])
    densest = (sums[np.searchsorted(places, places + 10 * CONTEXT_WORDS)] - sums[:-1]).max()
    return [1.0, log(1 + sums[-1]), log(1 + 100 * sums[-1] / len(words)), log(1 + densest)]


def _candidates(text: str) -> set[str]:
    """All words of a text, and the stems that they begin with."""
    words = {w for w in _WORD.findall(text.lower()) if len(w) <= 64}
    return {w + END for w in words} | {w[:n] for w in words for n in _STEM_LETTERS if n <= len(w)}


def _evidence(toxic: int, clean: int, all_toxic: int, all_clean: int) -> float:
    """Log-likelihood ratio of a term's spread over toxic and clean documents
    against the same share of both."""
    share, n = all_toxic / (all_toxic + all_clean), toxic + clean
    return 2 * sum(k * log(k / (n * s)) for k, s in ((toxic, share), (clean, 1 - share)) if k)


def _choose_terms(counts: Iterable[tuple[str, int, int]], all_toxic: int, all_clean: int) -> dict[str, float]:
    """The terms with the most evidence; none begins with another. The weight
    is the logarithm of how much likelier toxic documents have the term."""
    ranked = []
    for term, toxic, clean in counts:
        ratio = (toxic + 0.5) / (all_toxic + 1) / ((clean + 0.5) / (all_clean + 1))
        if ratio >= LEAST_RATIO and (evidence := _evidence(toxic, clean, all_toxic, all_clean)) >= LEAST_EVIDENCE:
            ranked.append((-evidence, -len(term), term, log(ratio)))
    chosen: dict[str, float] = {}
    beginnings: set[str] = set()
    for *_, term, weight in sorted(ranked):
        starts = {term[:n] for n in range(1, len(term) + 1)}
        if term not in beginnings and not starts & chosen.keys():
            chosen[term] = weight
            beginnings |= starts
    return chosen


def _fit(features: np.ndarray, labels: np.ndarray, steps: int = 30) -> np.ndarray:
    """Logistic regression by Newton's method, held near zero by a small penalty."""
    weights = np.zeros(features.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (p - labels) + 0.01 * weights
        weights -= np.linalg.solve(features.T @ (features * (p * (1 - p))[:, None]) + 0.01 * np.eye(len(weights)), slope)
    return weights


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    terms: Mapping[str, float] | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    most: int = TRAINING_DOCUMENTS,
) -> ToxicityModel | None:
    """Fit on the whole texts of labelled documents, at most so many of them.

    labels has one row for each labelled id, with 1 for toxic and 0 for clean;
    rows without id or label are left out, as are ids without a document. terms
    are learned unless given, as weights by word (ending in "$") or stem. With
    labels of one kind only there is nothing to learn, and the result is None.
    """
    chosen = (
        labels.where(F.col(id_column).isNotNull() & F.col(label_column).isin(0, 1))
        .select(F.col(id_column).alias("labelled_id"), F.col(label_column).cast("int").alias("label"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id", "label")
        .limit(most)
    )
    joined = docs.join(F.broadcast(chosen), F.col(id_column) == F.col("labelled_id"))
    sample = stage(joined.select("label", F.coalesce(F.col(text_column), F.lit("")).alias("text")), "labelled_texts")
    totals = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    if len(totals) < 2:
        return None

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 250):
                counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
                for label, text in zip(*(c.slice(start, 250).to_pylist() for c in (batch.column("label"), batch.column("text"))), strict=True):
                    counts[label].update(_candidates(text))
                found = list(counts[0].keys() | counts[1].keys())
                yield pa.RecordBatch.from_pydict({"term": found, "toxic": [counts[1][t] for t in found], "clean": [counts[0][t] for t in found]})

    if terms is None:
        counted = sample.mapInArrow(count, "term string, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        likely = counted.where((F.col("toxic") >= LEAST_DOCUMENTS) & (F.col("toxic") * totals[0] >= LEAST_RATIO * F.col("clean") * totals[1]))
        terms = _choose_terms((tuple(row) for row in likely.collect()), totals[1], totals[0])
    known = dict(terms)

    def lookalikes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = TermAutomaton(known)
        for batch in batches:
            words = {w for text in batch.column("text").to_pylist() for w in _WORD.findall(text.lower())}
            yield pa.RecordBatch.from_pydict({"word": pa.array([w for w in words if (hit := automaton.match(w)) and hit[1]], pa.string())})

    ordinary = frozenset(row["word"] for row in sample.where("label = 0").mapInArrow(lookalikes, "word string").distinct().collect())

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = TermAutomaton(known, ordinary)
        for batch in batches:
            values = [_features(text, automaton, known) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(values, pa.list_(pa.float64()))], names=["label", "features"])

    # Sorted, so that equal inputs give equal models.
    rows = sorted((tuple(r["features"]), r["label"]) for r in sample.mapInArrow(measure, "label int, features array<double>").collect())
    return ToxicityModel(known, ordinary, _fit(np.array([f for f, _ in rows]), np.array([label for _, label in rows])))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """Add the probability, 0 to 1, that each row's whole text is toxic.

    All columns and rows stay; a column named as the score is replaced. NULL and
    empty texts get the score of a text without any term. Without a model every
    score is one half.
    """
    if model is None:
        return docs.withColumn(score_column, F.lit(0.5))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = TermAutomaton(model.terms, model.ordinary)
        for texts in batches:
            features = np.array([_features(t, automaton, model.terms) for t in texts]).reshape(-1, len(model.coefficients))
            yield pd.Series(1 / (1 + np.exp(-np.clip(features @ model.coefficients, -700, 700))))

    return docs.withColumn(score_column, score(F.coalesce(F.col(text_column), F.lit(""))))
