"""Merkle manifests: one root digest vouches for every row of a table.

Rows are leaves of a binary tree for each group, in the order of their ids.
The roots of the groups are the leaves of one more tree, whose root stands for
the whole table. A proof lists the digests that lead from one row to the root,
so a reader of a few rows can check them without the others.

Trees grow in blocks of leaves, and the roots of blocks grow the levels above
them. To prove many rows at once, each block works out which nodes its own
rows don't give, fetches just those, derives the rest, and cuts the proofs of
its rows from them.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racelake.plans.staging import stage

#: A task holds one block of so many levels, which is 4,096 leaves, at a time.
BLOCK_LEVELS = 12


def _digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 (hex) of the values of a row: NULL is "-", others are their
    length in bytes, a colon and their text, so no two rows look alike."""

    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*(framed(F.col(c) if isinstance(c, str) else c) for c in columns)).cast("binary"), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf digest and its proof lead to."""
    up = lambda node, step: F.when(step["left"], F.concat(step["digest"], node)).otherwise(F.concat(node, step["digest"]))
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(up(node, step).cast("binary"), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 (hex) of all digests of a proof, from the leaf up."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: step["digest"]), "").cast("binary"), 256)


def _depth(size: int) -> int:
    return (size - 1).bit_length()


def _width(size: int, level: int) -> int:
    """Number of nodes that a tree of so many leaves has at a level."""
    return -(-size >> level)


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Store the rows with their position in their group, from 0 up, and the
    group's size. Rows that are equal in everything take any order."""
    # The last key lets a range of equal rows be split.
    ordered = rows.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange("group", *order, "_tie").sortWithinPartitions("group", *order, "_tie")
    # The new ids count up along each partition, and partitions follow each other.
    stored = stage(ordered.withColumn("_tie", F.monotonically_increasing_id()), "leaves").withColumn("_part", F.shiftright("_tie", 33))
    runs = stored.groupBy("group", "_part").agg(F.min("_tie").alias("_first"), F.count("*").alias("_n"))
    before = "coalesce(sum(_n) over (partition by group order by _part rows between unbounded preceding and 1 preceding), 0)"
    runs = runs.select(
        F.col("group").alias("_group"), F.col("_part").alias("_run"), (F.expr(before) - F.col("_first")).alias("_shift"), F.expr("sum(_n) over (partition by group)").alias("size")
    )
    joined = stored.join(runs, F.col("group").eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_run")))
    return joined.select(*rows.columns, (F.col("_tie") + F.col("_shift")).alias("position"), "size")


def _grown(leaves: DataFrame) -> DataFrame:
    """All nodes of the trees: group, size, level, position, digest."""
    kind = leaves.schema["group"].dataType.simpleString()
    columns = ["group", "size", "level", "position", "digest"]
    nodes = tops = leaves.select("group", "size", F.lit(0).alias("level"), "position", F.col("leaf").alias("digest"))

    def grow(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        size, level, first = (block.column(c)[0].as_py() for c in ("size", "level", "position"))
        digests, made = block.column("digest").to_pylist(), []
        for above in range(level + 1, min(level + BLOCK_LEVELS, _depth(size)) + 1):
            digests, first = [_digest(*digests[i : i + 2]) for i in range(0, len(digests), 2)], first >> 1
            made += [(above, first + i, d) for i, d in enumerate(digests)]
        levels, positions, digests = zip(*made, strict=True) if made else ((), (), ())
        same = [pa.repeat(block.column(c)[0], len(made)) for c in ("group", "size")]
        return pa.table([*same, pa.array(levels, pa.int32()), pa.array(positions, pa.int64()), pa.array(digests, pa.string())], names=columns)

    largest = leaves.agg(F.max("size")).first()[0] or 1
    for level in range(0, _depth(largest), BLOCK_LEVELS):
        blocks = tops.where(F.col("size") > 1 << level).groupBy("group", F.shiftright("position", BLOCK_LEVELS))
        made = stage(blocks.applyInArrow(grow, f"group {kind}, size long, level int, position long, digest string"), "nodes")
        nodes, tops = nodes.unionByName(made), made.where(F.col("level") == level + BLOCK_LEVELS)
    return nodes


def _roots(nodes: DataFrame) -> DataFrame:
    """The one node at the top of each tree."""
    return nodes.where("size <= shiftleft(1L, level) and (level = 0 or size > shiftleft(1L, level - 1))")


def missing_nodes(positions: Iterable[int], size: int) -> list[tuple[int, int]]:
    """The fewest nodes (level, position) that, with the given leaves, give the root."""
    known, missing = set(positions), []
    for level in range(_depth(size)):
        missing += [(level, p ^ 1) for p in sorted(known) if p ^ 1 not in known and p ^ 1 < _width(size, level)]
        known = {p >> 1 for p in known}
    return missing


def _proofs(positions: list[int], leaves: list[str], size: int, fetched: dict[tuple[int, int], str]) -> list[list[tuple[str, bool]]]:
    """Digest and side of the neighbour at each level, for each leaf. A node
    without a neighbour has an empty digest there."""
    here, proofs = dict(zip(positions, leaves, strict=True)), [[] for _ in positions]
    for level in range(_depth(size)):
        above = {}
        for p in here:
            left, right = (here.get(q) or fetched.get((level, q), "") for q in (p & ~1, p | 1))
            above[p >> 1] = (left, right)
        for proof, position in zip(proofs, positions, strict=True):
            p = position >> level
            proof.append((above[p >> 1][~p & 1], bool(p & 1)))
        here = {p: _digest(*pair) for p, pair in above.items()}
    return proofs


def _proved(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add to each leaf its proof up to the root of its group."""
    kinds = {f.name: f.dataType.simpleString() for f in leaves.schema}
    blocks = leaves.withColumn("block", F.shiftright("position", BLOCK_LEVELS))

    def ask(block: pa.Table) -> pa.Table:
        wanted = missing_nodes(block.column("position").to_pylist(), block.column("size")[0].as_py())
        levels, positions = zip(*wanted, strict=True) if wanted else ((), ())
        same = [pa.repeat(block.column(c)[0], len(wanted)) for c in ("group", "block")]
        return pa.table([*same, pa.array(levels, pa.int32()), pa.array(positions, pa.int64())], names=["of", "block", "at_level", "at"])

    asked = blocks.select("group", "block", "position", "size").groupBy("group", "block").applyInArrow(ask, f"of {kinds['group']}, block long, at_level int, at long")
    found = asked.join(nodes, F.col("of").eqNullSafe(F.col("group")) & (F.col("at_level") == F.col("level")) & (F.col("at") == F.col("position")))
    found = found.select("group", "block", "level", "position", "digest")
    step = pa.struct([("digest", pa.string()), ("left", pa.bool_())])

    def expand(block: pa.Table, fetched: pa.Table) -> pa.Table:
        given = {(n["level"], n["position"]): n["digest"] for n in fetched.to_pylist()}
        if not block.num_rows:
            return block.drop_columns("block").append_column("proof", pa.array([], pa.list_(step)))
        proofs = _proofs(block.column("position").to_pylist(), block.column("leaf").to_pylist(), block.column("size")[0].as_py(), given)
        steps = [s for proof in proofs for s in proof]
        digests, sides = zip(*steps, strict=True) if steps else ((), ())
        flat = pa.StructArray.from_arrays([pa.array(digests, pa.string()), pa.array(sides, pa.bool_())], fields=list(step))
        ends = [i * (len(steps) // len(proofs)) for i in range(len(proofs) + 1)]
        return block.drop_columns("block").append_column("proof", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat))

    schema = ", ".join(f"`{name}` {kind}" for name, kind in kinds.items())
    return blocks.groupBy("group", "block").cogroup(found.groupBy("group", "block")).applyInArrow(expand, f"{schema}, proof array<struct<digest string, left boolean>>")


def prove_rows(rows: DataFrame, id_column: str = "doc_id", group_column: str = "lang", leaf_column: str = "leaf", claim_column: str | None = None) -> DataFrame:
    """Build the manifest of all rows, and the proof of each.

    leaf_column holds the rows' digests (see row_digest); claim_column, if
    given, another digest to carry along, such as one of a copy of the row that
    is to be checked. Groups ascend with NULL first, rows by id with NULL first,
    and rows with one id by their digest. While a level has several nodes, every
    two become one; a last single node is digested alone.

    Returns a row for each input row: id, leaf, claim (the leaf's if none was
    given), subroot (of its group), root (of all), and proof, an array from the
    leaf up of the neighbours' digests (empty for none) and whether they stand
    to the left. fold() takes a digest and a proof to the root. An empty table
    has no rows to prove.
    """
    chosen = rows.select(F.col(id_column).alias("id"), F.col(group_column).alias("group"), F.col(leaf_column).alias("leaf"), F.col(claim_column or leaf_column).alias("claim"))
    leaves = _placed(chosen, ["id", "leaf"])
    nodes = _grown(leaves)
    subroots = stage(_roots(nodes).select(F.col("group").alias("tree"), F.col("digest").alias("leaf")), "subroots")
    trees = _placed(subroots.withColumn("group", F.lit(0)), ["tree"])
    above = _grown(trees)
    root = _roots(above).select("group", F.col("digest").alias("root"))
    tops = _proved(trees, above).join(root, "group").select("tree", F.col("leaf").alias("subroot"), "root", F.col("proof").alias("_above"))
    proved = _proved(leaves, nodes).join(tops, F.col("group").eqNullSafe(F.col("tree")))
    return proved.select(F.col("id").alias(id_column), "leaf", "claim", "subroot", "root", F.concat("proof", "_above").alias("proof"))
