"""Repeated passages and strings against a search of all windows."""

import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from racelake.llm.anchor_sketch import MOST_BITS, repeated_anchor_sketch, sketch_bits
from racelake.llm.bit_maps import may_be_among
from racelake.llm.repeats import keyed_texts, repeated_spans
from racelake.llm.sequences import RangeHashes, anchor_runs, byte_symbols, sliced_texts, slices, word_symbols
from racelake.llm.substring_dedup import remove_repeated_passages
from racelake.llm.suffix_dedup import remove_repeated_strings

SCHEMA = "doc_id long, text string, n_words string"


def corpus():
    """Made-up texts that share passages, among them odd ones."""
    random.seed(3)

    def word():
        return random.choice(["ab", "cé", "d", "e,", "f"]) + str(random.randrange(40))

    shared = [" ".join(word() for _ in range(12)) for _ in range(3)]
    texts = [" ".join([*(word() for _ in range(random.randrange(9))), random.choice(shared), *(word() for _ in range(random.randrange(9)))]) for _ in range(30)]
    texts += [None, "", " \n\t", "x", "x", "a " * 40, texts[0], texts[0].replace(" ", " "), shared[0] * 30]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    return [*rows, rows[1], (None, texts[2], None), (None, "alone here", None)]


def covered(sequences, n):
    windows = Counter(s[i : i + n] for s in sequences for i in range(len(s) - n + 1))
    for s in sequences:
        gone = [False] * len(s)
        for i in range(len(s) - n + 1):
            if windows[s[i : i + n]] > 1:
                gone[i : i + n] = [True] * n
        yield gone


@pytest.mark.parametrize("window", [1, 5, 9])
def test_passages(spark, window):
    rows = corpus()
    words = [tuple((t or "").encode().split()) for _, t, _ in rows]
    expected = [
        (i, len(w), sum(gone), b" ".join(x for x, g in zip(w, gone, strict=True) if not g).decode())
        for (i, _, _), w, gone in zip(rows, words, covered(words, window), strict=True)
    ]
    found = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), window, sketch_bits=18).collect()
    assert Counter(map(tuple, found)) == Counter(expected)


@pytest.mark.parametrize("length", [3, 40])
def test_strings(spark, length):
    rows = corpus()
    texts = [(t or "").encode() for _, t, _ in rows]
    expected = [
        (i, len(t), sum(gone), sum(g and not before for g, before in zip(gone, [False, *gone], strict=False)), bytes(x for x, g in zip(t, gone, strict=True) if not g))
        for (i, _, _), t, gone in zip(rows, texts, covered(texts, length), strict=True)
    ]
    found = remove_repeated_strings(spark.createDataFrame(rows, SCHEMA), length).collect()
    assert Counter((*r[:4], bytes(r[4])) for r in found) == Counter(expected)


def test_equal_rows_share_their_spans(spark):
    text = " ".join(f"w{i}" for i in range(60))

    def spans(copies):
        docs = spark.createDataFrame([(None, text)] * copies, "doc_id long, text string")
        (row,) = repeated_spans(keyed_texts(docs, "doc_id", "text"), word_symbols, 9, 3).collect()
        return sorted(row.spans)

    assert spans(50) == spans(2)


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_passages(empty, sketch_bits=18).count() == remove_repeated_strings(empty).count() == 0


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_strings])
def test_texts_without_repeats_take_one_python_process_a_task(spark, remove, capsys):
    remove(spark.createDataFrame(corpus(), SCHEMA)).explain()
    plan = capsys.readouterr().out
    # The last branch holds the texts without repeats, which go straight to the removal.
    assert plan.count("MapInArrow") == 2 and "ArrowEvalPython" not in plan.split("MapInArrow")[-1]


def test_a_crowded_sketch_loses_no_repeat(spark):
    """32,768 cells a row for more and more bytes: more passes in vain, and what
    repeats always does."""
    random.seed(5)
    shared, passed = random.randbytes(300).hex(), []
    for texts in (20, 200, 2000):
        rows = [(i, random.randbytes(500).hex() + (shared if i < 2 else "")) for i in range(texts)]
        keyed = keyed_texts(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text")
        may_repeat = repeated_anchor_sketch(keyed, byte_symbols, 40, 8, bits=15)
        sequence, first = byte_symbols([shared.encode()])
        assert may_repeat(anchor_runs(RangeHashes(sequence), first, 40, 8).hashes).all()
        passed.append(may_repeat(np.random.default_rng(1).integers(0, 2**63, 10_000).astype(np.uint64)).mean())
    # 1,200, 12,000 and 120,000 anchors; the share with both cells hit twice.
    assert passed[0] < 0.001 and passed[1] < 0.01 and 0.6 < passed[2] < 0.9


def test_the_sketch_grows_with_the_texts_up_to_a_bound():
    assert [sketch_bits(n) for n in (0, 10**6, 10**8, 10**12)] == [15, 22, 29, MOST_BITS]


def test_a_map_of_keys_loses_none_and_passes_few_others(spark):
    keys = keyed_texts(spark.range(20_000).selectExpr("id", "string(id) as text"), "id", "text")
    known = keys.where("row_id % 10 = 0")
    passed = keys.where(may_be_among("text_key", known)).selectExpr("count_if(row_id % 10 = 0) as known", "count_if(row_id % 10 > 0) as others").first()
    assert passed.known == 2_000 and passed.others < 18_000 / 8
    assert keys.where(may_be_among("text_key", known.limit(0))).isEmpty()


def test_texts_are_copied_one_slice_at_a_time():
    column = pa.array([b"x" * 100_000] * 200 + [b"", b"end"])
    tracemalloc.start()
    seen = [(part, sum(map(len, texts))) for part, texts in sliced_texts(column)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [part for part, _ in seen] == list(slices(column.to_pylist()))
    assert sum(size for _, size in seen) == 20_000_003 and peak < 2_000_000
