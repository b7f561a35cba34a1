"""Toxicity scores, and the automaton below them against plain edit distances.

All texts are made up for the tests.
"""

import random

import pytest

from racelake.llm.term_automaton import TermAutomaton, allowed_edits
from racelake.llm.toxicity import score_toxicity, train_toxicity_model

TERMS = ("blockhead$", "nitwit$", "dolt$", "clod", "nitty$")


def edits(a, b):
    row = range(len(b) + 1)
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_automaton_finds_what_edit_distances_find():
    choose, automaton = random.Random(4), TermAutomaton(TERMS)
    whole = [t for t in TERMS if t.endswith("$")]
    for _ in range(4000):
        word = list(choose.choice(TERMS).rstrip("$"))
        for _ in range(choose.randrange(4)):
            at = choose.randrange(len(word) + 1)
            word[at : at + choose.randrange(2)] = choose.choice(["", "t", "x", "é"])
        word = "".join(word)
        near = [(edits(word, t[:-1]), t) for t in whole if edits(word, t[:-1]) <= allowed_edits(t)]
        found = automaton.match(word)
        if word.startswith("clod"):
            assert found == ("clod", 0)
        else:
            assert found == (min(near)[::-1] if near else None), word
    assert TermAutomaton(TERMS, ordinary=["nitwits"]).match("nitwits") is None
    assert TermAutomaton([]).match("any") is None


@pytest.fixture(scope="module")
def model(spark):
    choose = random.Random(1)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]
    rows = []
    for i in range(300):
        text = choose.choices(words, k=60)
        if i % 3 == 0:
            for _ in range(4):
                text[choose.randrange(60)] = choose.choice(["Blockhead", "nitwit!", "scoundrelish"])
        rows.append((i, " ".join(text), int(i % 3 == 0), "x"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string")
    labels = docs.select("doc_id", "toxic").unionByName(spark.createDataFrame([(None, 1), (5000, 0), (1, None)], "doc_id long, toxic int"))
    return train_toxicity_model(docs.select("doc_id", "text", "score"), labels)


def test_learns_terms(model):
    assert set(model.terms) == {"blockhead$", "nitwit$", "scoundrelish$"}


def test_scores(spark, model):
    texts = {
        "plain": "waa wba wca " * 20,
        "abuse": "you blockhead, you nitwit! " + "waa wba wca " * 15 + "nitwit",
        "misspelled": "you blokhead, you nittwit! " + "waa wba wca " * 15 + "nitwitt",
        "quoted": 'he said "blockhead" ' + "waa wba wca " * 20,
        "in marks": "the word “nitwit” is old " + "waa wba wca " * 20,
        "once": "a nitwit " + "waa wba wca " * 20,
        "empty": "",
        "null": None,
        "long": "waa" * 300_000,
    }
    rows = [(k, t, "old") for k, t in texts.items()] + [("null", None, "old")]
    docs = spark.createDataFrame(rows, "kind string, text string, score string")
    scored = score_toxicity(docs, model)
    assert scored.columns == docs.columns and scored.count() == len(rows)
    score = {r.kind: r.score for r in scored.collect()}
    assert score["abuse"] > 0.5 and score["misspelled"] > 0.5
    assert max(score[k] for k in ("plain", "quoted", "in marks", "empty", "null", "long")) < 0.5
    assert score["quoted"] < score["once"] and score["in marks"] < score["once"] < score["abuse"]
    assert score["null"] == score["empty"] == score["plain"] == score["long"]


def test_given_terms_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, "dolt dolt"), (2, "fine day"), (3, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 0)], "doc_id long, toxic int")
    model = train_toxicity_model(docs, labels, terms={"dolt$": 1.0})
    score = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    assert score[1] > 0.5 > score[2] == score[3]
    assert train_toxicity_model(docs, labels.limit(0)) is None
    assert train_toxicity_model(docs.limit(0), labels) is None
    assert {r.score for r in score_toxicity(docs, None).collect()} == {0.5}
