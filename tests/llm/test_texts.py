"""The other text operators on small rows, with plain versions to compare."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_benchmark_texts
from racelake.llm import jaccard_join
from racelake.llm.decontamination import find_benchmark_passages
from racelake.llm.html_text import _main_text, extract_main_text
from racelake.llm.jaccard_join import _whole_sets, keep_one_of_each_group, link_similar_texts
from racelake.llm.quality_classifier import score_quality, train_quality_model
from racelake.llm.quality_rules import apply_quality_rules, gram_counts, likelihood_ratios
from racelake.llm.repeats import keyed_texts
from racelake.llm.secret_scan import RULES, compile_rules, find_secrets, redact_secrets
from racelake.llm.source_mix import mix_sources, words_taken
from racelake.llm.token_counts import SPLIT, CountTree, regex


def near_copies():
    random.seed(5)
    rows = []
    for i in range(12):
        words = [f"w{random.randrange(500)}" for _ in range(random.choice((3, 20, 60)))]
        for _ in range(random.randrange(1, 5)):
            copy = list(words)
            for _ in range(random.randrange(3)):
                copy[random.randrange(len(copy))] = f"X{random.randrange(500)}"
            rows.append((len(rows) * 7 % 100, " ".join(copy)))
    return [*rows, (101, None), (102, ""), (103, "A b"), (104, "a B"), (105, "a")]


def groups(rows, size, threshold):
    sets = {}
    for i, t in rows:
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    least = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
                    least[a] = min(least[a], least[b])
    return {i: (len(sets[i]), least[i]) for i in sets}


def test_similar_texts(spark):
    rows, threshold = near_copies(), Fraction(3, 5)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = groups(rows, 3, threshold)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in link_similar_texts(docs, 3, threshold).collect()}
    assert found == expected
    kept = {r.doc_id for r in keep_one_of_each_group(docs, 3, threshold).collect()}
    assert kept == {i for i, (_, least) in expected.items() if i == least}


def test_equal_rows_are_compared_once(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = 30 * [(None, text)] + 30 * [(5, text + " x")] + [(8, "other words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    texts = keyed_texts(docs, "doc_id", "text")
    assert _whole_sets(texts, texts.groupBy("text_key").agg(F.min("row_id").alias("row_id")), 5).count() == 3
    assert Counter(r.component_id for r in link_similar_texts(docs).collect()) == {5: 60, 8: 1}


def test_maps_of_tokens_grow_with_the_corpus(spark, monkeypatch):
    """In a full map every token seems shared, and sets without a near copy stay."""
    sets = spark.range(400).selectExpr("id as text_key", "transform(sequence(0, 199), i -> shiftrightunsigned(xxhash64(id, i), i % 2)) as tokens")
    monkeypatch.setattr(jaccard_join, "TOKEN_BITS", (12, 30))
    assert jaccard_join._without_unique_ones(sets, Fraction(85, 100)).count() == 0


def test_benchmark_passages(spark):
    docs = [(1, "x One two, THREE four five y"), (2, "two three"), (3, None), (4, "one two three"), (4, "one two three")]
    items = [(7, "one two three four"), (8, "Two-three"), (None, "five y"), (9, None), (10, "!")]
    docs, items = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    for block in (1, 1000):
        found = find_benchmark_passages(docs, items, window=3, block_windows=block).collect()
        assert Counter((r.doc_id, r.n_words, tuple(r.hit_words), tuple(r["items"])) for r in found) == Counter(
            [(1, 7, (1, 2, 3, 4, 5, 6), ("7", "8")), (2, 2, (0, 1), ("8",)), (3, 0, (), ())] + 2 * [(4, 3, (0, 1, 2), ("7", "8"))]
        )
    assert find_benchmark_passages(docs, items.limit(0)).count() == 5
    # With one block there is nothing to merge, so equal rows meet nowhere.
    plan = find_benchmark_passages(docs, items, window=3)._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "Exchange" not in plan


def test_short_benchmark_items_drop_no_clean_documents(spark, tmp_path):
    passage = "one two three four five six seven eight nine ten"
    items = [(1, f"{passage} eleven"), (2, "Yes"), (3, "é b"), (4, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = [f"{'x ' * 50} {passage}", "yes this is a clean text", "Yes!", "c é b", "", None, passage[:-4]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in drop_benchmark_texts(spark, docs, str(tmp_path)).collect()} == {1, 4, 5, 6}


def test_page_text(spark):
    page = "<head><title>no</title></head><nav><a>Menu</a></nav><article><h1>A &amp; b</h1><p>one\n <b>two<br>three<p>x<div class='ad'>buy</div><script>'</p>'</script></article><footer>no"
    # A site without telling names: the first block is on every page.
    plain = [(i, "http://s.example/x", f"<body><div><div>Same words</div><section>Text {i}</section></div>") for i in range(2, 9)]
    pages = spark.createDataFrame([(1, "http://a.example/", page), *plain, (9, None, None)], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert found == {1: "A & b\none two three\nx", 9: ""} | {i: f"Text {i}" for i in range(2, 9)}


@pytest.mark.parametrize("wrapper", ['form id="aspnetForm"', 'div class="layout has-sidebar"', 'div class="no-sidebar"'])
@pytest.mark.parametrize("content", ["article", "main", "div"])
def test_wrappers_do_not_hide_the_page(wrapper, content):
    aside = "<div class='sidebar'><p>Links</p></div><div class='comments'><p>First!</p></div>"
    page = f"<body><{wrapper}><nav>Menu</nav><{content}><h1>Title</h1><p>Text of the page</p></{content}>{aside}</{wrapper.split()[0]}></body>"
    assert _main_text(page, set()) == "Title\nText of the page"


def test_secrets(spark):
    # Made-up credentials.
    texts = ["é token = 'abcdefgh1'", "PASSWORD: short", "AKIA" + "Z9" * 6 + " " + "0af" * 11, None, "", "api_key=" + "0123456789abcdef" * 2, "ghp_" + "g1" * 18]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in find_secrets(docs).collect()}
    assert found == {
        0: [("assign", 2, 20)], 1: [], 2: [("access", 0, 16), ("hex", 17, 50)], 3: [], 4: [], 5: [("assign", 0, 40), ("hex", 8, 40)], 6: [("github", 0, 40)],
    }
    assert [r.text for r in redact_secrets(docs).orderBy("doc_id").collect()] == ["é [secret]'", texts[1], "[secret] [secret]", None, "", "[secret]", "[secret]"]


def test_whole_private_keys_are_hidden(spark):
    # Made-up keys.
    lines = ["MIIEabc+/" * 7 + "Q", "Zz09+/xy" * 8, "c2hvcnQ="]
    begin, end = "-----BEGIN {}PRIVATE KEY-----", "-----END {}PRIVATE KEY-----"
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n"
    texts = {
        "a\n" + "\n".join([begin.format(""), *lines, end.format("")]) + "\nb c": "a\n[secret]\nb c",
        "\r\n".join([begin.format("ENCRYPTED "), *lines, end.format("ENCRYPTED ")]) + " b": "[secret] b",
        'k = "' + "\\n".join([begin.format("RSA "), *lines, end.format("RSA ")]) + '\\n"': 'k = "[secret]\\n"',
        "\n".join([begin.format("RSA "), headers, *lines]): "[secret]",
        "\n".join([begin.format("EC "), *lines, "", "Some words follow."]): "[secret]\n\nSome words follow.",
        "\n".join([begin.format(""), *lines[:2], "Some words follow."]): "[secret]\nSome words follow.",
        "\n".join([begin.format(""), "Words.", begin.format(""), *lines, end.format(""), "Words."]): "[secret]\nWords.\n[secret]\nWords.",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.text for r in redact_secrets(docs).orderBy("doc_id").collect()] == list(texts.values())


def test_automaton_misses_nothing():
    random.seed(2)
    automaton = compile_rules()
    parts = ["token", "=", " ", '"', "AKIA", "ABCD1234", "deadbeef01", "\n", "x", "passwd: ", "xoxb-", "-----BEGIN PRIVATE KEY-----"]
    texts = ["".join(random.choice(parts) for _ in range(random.randrange(12))) for _ in range(3000)]
    for text, bits in zip(texts, automaton.scan([t.encode() for t in texts]).tolist(), strict=True):
        for i, rule in enumerate(RULES):
            assert bits >> i & 1 or not list(rule.matches(text))


def test_mix(spark):
    random.seed(4)
    rows = [(i, "w " * random.randrange(90), random.choice(["a", "b", "b", "b", None])) for i in range(400)] + [(400, None, "c"), (401, "", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mix_sources(docs, (3.0, 1.0, 2.0), 1.5, 2.0, block_words=16)
    found = words_taken(mix).collect()
    assert len(found) == len(rows) and all(0 <= r.taken <= 2 * r.size for r in found)
    taken, targets = Counter(), {}
    for r in found:
        taken[r.source] += r.taken
        targets[r.source] = r.target
    assert all(abs(taken[s] - t) <= max(2, 0.02 * t) for s, t in targets.items())
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r.size for r in found))
    assert words_taken(mix_sources(docs.limit(0))).count() == 0


def test_small_sources_reach_their_targets(spark):
    # Equal weights: the small sources are read twice, the large one takes the rest.
    rows = [(i, "w " * 500, "large") for i in range(400)] + [(1000 + i, "w " * 20, f"small {i}") for i in range(60)]
    mix = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.source: r.taken for r in words_taken(mix).groupBy("source").agg(F.sum("taken").alias("taken")).collect()} == {
        "large": 198_800, **{f"small {i}": 40 for i in range(60)}
    }
    # No slot holds blocks of two sources.
    assert mix.schedule.groupBy("slot").agg(F.count_distinct("number").alias("n")).where("n > 1").count() == 0


def test_quality(spark):
    random.seed(6)
    good = [" ".join(random.choice(["the", "tea", "eat", "hen", "ten"]) + random.choice("nmst") for _ in range(60)) for _ in range(80)]
    rows = [(i, t if i % 2 else t.upper().replace(" ", "!! ")) for i, t in enumerate(good)] + [(90, None), (91, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(61, None), (None, 1)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in score_quality(docs, train_quality_model(docs, labels)).collect()}
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(60, 80)) and 0 <= scores[90] == scores[91] <= 1

    ratios = likelihood_ratios(gram_counts(docs.where("doc_id % 2 = 1")), gram_counts(docs))
    kept = {r.doc_id: r.kept for r in apply_quality_rules(docs, np.asarray(ratios), min_ratio=0.0).where("not base_failed").collect()}
    assert kept and all(k == bool(i % 2) for i, k in kept.items())


def test_edited_counts():
    random.seed(1)
    parts = ["a", "b", " ", "  ", "'", "s", "'re", "\n", "1", "é", "!", "word "]
    for _ in range(500):
        text = "".join(random.choice(parts) for _ in range(random.choice((0, 5, 300))))
        tree = CountTree(text, len)
        for _ in range(3):
            start = random.randint(0, len(text))
            end, new = min(len(text), start + random.choice((0, 1, 100))), random.choice(parts)
            text = text[:start] + new + text[end:]
            tree.edit(start, end, new)
            assert (tree.text, tree.tokens) == (text, sum(map(len, regex.findall(SPLIT, text))))
