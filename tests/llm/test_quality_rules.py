"""The five base counts against a plain version, and the choice of trusted rows."""

import random
import re
from collections import Counter

import numpy as np

from racelake.llm.quality_rules import BUCKET_BITS, apply_quality_rules, trusted_documents


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    found = Counter(windows)
    again = {i + k for i, w in enumerate(windows) if found[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again), failed


def test_base_counts(spark):
    choose = random.Random(8)
    texts = [None, "", " \n\t\n", "é# a  b", "a a a a", "x\n\nx\n x\nx "]
    for _ in range(60):
        texts.append("".join(choose.choice(["ab", "c", "é€", "|", "$x", "w1", "w2"]) + choose.choice([" ", " ", "\n", "\t "]) for _ in range(choose.randrange(120))))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, texts[-1]])], "doc_id long, text string, kept string").repartition(3)
    found = {r.doc_id: tuple(r)[1:7] for r in apply_quality_rules(docs, np.zeros(1 << BUCKET_BITS)).collect()}
    assert found == {i: plain(t) for i, t in enumerate([*texts, texts[-1]])}
    assert apply_quality_rules(docs.limit(0), np.zeros(1 << BUCKET_BITS)).count() == 0


def test_trusted_documents(spark):
    docs = spark.range(100).selectExpr("id as doc_id", "'text' as text")
    ids = docs.where("doc_id < 30").select("doc_id").unionByName(spark.createDataFrame([(None,)], "doc_id long"))
    assert {r.doc_id for r in trusted_documents(docs, ids).collect()} == set(range(30))
    many, most = spark.range(60_000).selectExpr("id as doc_id", "'text' as text"), spark.range(0, 60_000, 2).selectExpr("cast(id as int) as doc_id")
    chosen = {r.doc_id for r in trusted_documents(many, most).collect()}
    assert chosen == set(range(0, 60_000, 2)) and chosen == {r.doc_id for r in trusted_documents(many.repartition(5), most).collect()}
    plan = trusted_documents(docs, ids)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
