"""Merkle manifests against a plain version that holds all rows."""

from hashlib import sha256
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from racelake.llm import merkle_manifest
from racelake.llm.merkle_manifest import fold, missing_nodes, prove_rows, row_digest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def climb(nodes, at):
    """Root of a list of digests, and the neighbours of one of them."""
    beside = []
    while len(nodes) > 1:
        pair = nodes[at & ~1 : (at | 1) + 1]
        beside += [d for i, d in enumerate(pair) if i != at & 1]
        nodes, at = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)], at >> 1
    return nodes[0], beside


def plain(rows):
    trees = {}
    for i, lang, text in rows:
        leaf = digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, text)))
        trees.setdefault(lang, []).append(((i is not None, i or 0), leaf))
    order = sorted(trees, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: [leaf for _, leaf in sorted(trees[g])] for g in order}
    subroots, found = [climb(t, 0)[0] for t in trees.values()], []
    for k, leaves in enumerate(trees.values()):
        root, above = climb(subroots, k)
        found += [(leaf, subroots[k], root, *climb(leaves, at)[1], *above) for at, leaf in enumerate(leaves)]
    return sorted(found)


@pytest.mark.parametrize("levels", [2, 12])
def test_proofs_equal_plain_ones(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle_manifest, "BLOCK_LEVELS", levels)
    rows = [(i, "de", f"é{i}") for i in range(37, 0, -1)] + [(5, "fr", None)] + 3 * [(i, None, "") for i in range(3)] + [(None, "Z", "x"), (9, "ä", "y"), (8, "ä", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(5).withColumn("leaf", row_digest("doc_id", "text"))
    proved = prove_rows(docs).withColumn("folded", fold(F.col("leaf"), F.col("proof"))).collect()
    assert sorted((r.leaf, r.subroot, r.root, *(s.digest for s in r.proof if s.digest)) for r in proved) == plain(rows)
    assert all(r.folded == r.root for r in proved)


def test_changed_rows_fail(spark):
    docs = spark.range(50).selectExpr("id as doc_id", "'x' as lang", "sha2(string(id), 256) as leaf", "sha2(string(if(id = 7, 0, id)), 256) as copy")
    proved = prove_rows(docs, claim_column="copy")
    failed = proved.where(fold(proved.claim, proved.proof) != proved.root).collect()
    assert [r.doc_id for r in failed] == [7]
    assert prove_rows(docs.limit(0)).count() == 0


def test_asks_for_the_fewest_nodes():
    assert missing_nodes(range(8), 8) == []
    assert missing_nodes([2], 8) == [(0, 3), (1, 0), (2, 1)]
    assert missing_nodes([2, 3, 4], 5) == [(1, 0)]
    assert all(a <= b for a, b in pairwise(missing_nodes([1, 6, 11], 13)))
