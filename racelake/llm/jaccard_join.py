"""Joins documents whose sets of word n-grams are similar.

Similar sets must share tokens among the first ones of each, whatever the
global order of tokens. Two orders are used, and only sets that pass under both
are compared:

1. By hash. Texts too few of whose first tokens occur anywhere else are out;
   these are nearly all texts without a near copy.
2. By rarity, among those left. Texts joined by shared first tokens form
   families, and only texts of one family are compared. Passages that very many
   texts share come last in this order and join nothing.

Within a family every pair is compared, in blocks of bounded size, and each
block returns links that span its groups instead of all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racelake.llm.bit_maps import bit_map, has
from racelake.llm.components import connected_components, own_exchange
from racelake.llm.repeats import keyed_texts
from racelake.llm.sequences import RangeHashes, mix, slices, split_words
from racelake.plans.staging import staged_for_block

#: Writes a table and returns the written copy.
Store = Callable[[DataFrame], DataFrame]

#: Token frequencies only order the tokens. They are counted in about one cell for
#: so many tokens, between these powers of two: were cells shared by ever more
#: tokens, rare ones would look frequent and families grow together.
TOKENS_PER_CELL = 16
FREQUENCY_BITS = (19, 23)
#: Texts of a family are compared in pairs of blocks, of about so many texts and
#: tokens at most. A text is sent once for each block of its family.
BLOCK_TEXTS = 1024
BLOCK_TOKENS = 1_000_000
#: Further tokens, as a share of a set, by which its first ones are extended.
_EXTRA = Fraction(1, 25)
#: Size of the map of texts that can have a near copy: 16 MB, whatever the corpus.
FILTER_BITS = 27
#: The map of tokens that several sets hold has about so many bits for each token
#: looked at, between these powers of two; the largest takes 128 MB.
BITS_PER_TOKEN = 8
TOKEN_BITS = (27, 30)


def _bits(wanted: float, bounds: tuple[int, int]) -> int:
    """The power of two for about so many cells, within bounds."""
    return min(max(int(wanted).bit_length(), bounds[0]), bounds[1])


def _n_tokens(sets: DataFrame) -> int:
    return sets.agg(F.sum(F.size("tokens"))).first()[0] or 0


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """Distinct hashes of each text's word n-grams, sorted by hash. A text of
    fewer words has its whole sequence as the only one."""
    sets = []
    for part in slices(texts):
        words = split_words(texts[part], lower=True)
        hashes = RangeHashes(words.hashes())
        grams = hashes.windows(size)
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
            sets.append(np.unique(grams[a : b - size + 1]) if b - a >= size else hashes.of(np.arange(a, a + (b > a)), np.full(int(b > a), b)))
    return sets


def _up(share: Fraction, n: int) -> int:
    return -(-share.numerator * n // share.denominator)


def _linked(tokens: list[np.ndarray], threshold: Fraction) -> np.ndarray:
    """For each set, the first set of its group of linked ones."""
    sizes = np.array([len(t) for t in tokens])
    owner = np.repeat(np.arange(len(tokens)), sizes)
    _, column, found = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
    shared = found > 1
    owner, column = owner[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(tokens), len(tokens)), np.float32)
    for start in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, (start, start + 4096))
        has = np.zeros((len(tokens), 4096), np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        common += has @ has.T
    common = common.astype(np.int64)
    linked = threshold.denominator * common >= threshold.numerator * (sizes[:, None] + sizes - common)
    group = np.arange(len(tokens))
    while True:
        least = np.where(linked, group, len(tokens)).min(axis=1)
        least = np.minimum(group, least)[np.minimum(group, least)]
        if (least == group).all():
            return group
        group = least


def link_similar_texts(
    docs: DataFrame, shingle: int = 5, threshold: Fraction = Fraction(4, 5), id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Number documents by chains of similar texts.

    A-Z become lower case, and words are what white space separates. Two
    documents are linked if the Jaccard similarity of their sets of word
    n-grams is at least the threshold, compared in whole numbers.

    Returns one row for each input row: the id column, n_shingles (size of the
    set) and component_id, the smallest id reachable by links, the own one
    included. A text that is NULL, empty or white space has an empty set and
    no links, so its component is its id. Equal texts are linked, rows with a
    NULL or repeated id too; component_id is NULL only where no row of the
    group has an id. Texts are told apart by 64-bit hashes. Other columns are
    ignored.
    """
    grouped = _grouped_texts(keyed_texts(docs, id_column, text_column), shingle, threshold)
    smallest = grouped.where("component is not null").groupBy("component").agg(F.min("row_id").alias("component_id"))
    smallest = smallest.select(own_exchange("component").alias("key"), "component_id")
    return grouped.join(smallest, own_exchange("component") == F.col("key"), "left").select(
        F.col("row_id").alias(id_column), "n_shingles", F.when(F.col("component").isNull(), F.col("row_id")).otherwise(F.col("component_id")).alias("component_id")
    )


def keep_one_of_each_group(
    docs: DataFrame, shingle: int = 5, threshold: Fraction = Fraction(4, 5), id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Drop all but one document of each chain of similar texts.

    The one with the smallest id stays, with all its columns; ids come before
    NULL. Of rows equal in id and text any one stays. Texts without words are
    similar to nothing and all stay.
    """
    grouped = _grouped_texts(keyed_texts(docs, id_column, text_column), shingle, threshold)
    kept = (
        grouped.where("component is not null")
        .groupBy("component")
        .agg(F.min(F.struct(F.col("row_id").isNull().alias("unnamed"), "row_id", "text_key")).alias("kept"))
        .select("kept.row_id", "kept.text_key")
    )
    has_words = F.coalesce(F.col(text_column).rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    keyed = docs.withColumn("_text_key", F.xxhash64(F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))))
    first = keyed.where(has_words).join(kept, F.col(id_column).eqNullSafe(kept["row_id"]) & (F.col("_text_key") == kept["text_key"]), "left_semi")
    return first.dropDuplicates([id_column, "_text_key"]).drop("_text_key").unionByName(docs.where(~has_words))


def _grouped_texts(texts: DataFrame, shingle: int, threshold: Fraction) -> DataFrame:
    """Each row with its group of linked texts: row_id, text_key, n_shingles,
    component (NULL for an empty set). What is stored on the way is removed."""
    with ExitStack() as stored:

        def store(df: DataFrame) -> DataFrame:
            return stored.enter_context(staged_for_block(df, "similar_texts"))

        known = store(_first_tokens(texts, shingle, threshold))
        meeting = _meeting_texts(known)
        one_each = store(known.groupBy("text_key").agg(F.min("row_id").alias("row_id")).join(meeting, "text_key", "left_semi"))
        with staged_for_block(_whole_sets(texts, one_each, shingle), "whole_sets") as candidates:
            sets = store(_without_unique_ones(candidates, threshold))
        families = _families(sets, threshold, store)
        labels = connected_components(_compare(sets, families, threshold, store), store)

        grouped = known.join(labels, F.col("text_key") == labels["node"], "left")
        component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "text_key"))
        return grouped.select("row_id", "text_key", "n_shingles", component.alias("component")).checkpoint()


def _first_tokens(texts: DataFrame, shingle: int, threshold: Fraction) -> DataFrame:
    """Each row with the size of its set, its first tokens by hash, and how many
    of these another text must have for the two to be similar."""

    def first_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column("text").to_pylist(), shingle)
            first = [s[: len(s) - _up(threshold, len(s)) + _up(_EXTRA, len(s))].view(np.int64) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row_id"),
                    batch.column("text_key"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_up(_EXTRA * threshold, len(s)) for s in sets], pa.int32()),
                    pa.array(first, pa.list_(pa.int64())),
                ],
                names=["row_id", "text_key", "n_shingles", "needed", "first"],
            )

    id_type = texts.schema["row_id"].dataType.simpleString()
    return texts.mapInArrow(first_tokens, f"row_id {id_type}, text_key long, n_shingles long, needed int, first array<long>")


def _meeting_texts(known: DataFrame) -> DataFrame:
    """Texts with enough of their first tokens in other rows too: text_key."""
    tokens = known.select("text_key", "needed", F.explode("first").alias("token"))
    met = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(own_exchange("token").alias("key"))
    return tokens.join(met, own_exchange("token") == F.col("key"), "left_semi").groupBy("text_key", "needed").agg(F.count(F.lit(1)).alias("n")).where("n >= needed").select("text_key")


def _whole_sets(texts: DataFrame, one_each: DataFrame, shingle: int) -> DataFrame:
    """The sets of the given rows, one for each text: text_key, tokens."""
    # The bit map keeps most other texts out of the exchange of whole sets.
    cells = F.shiftrightunsigned("text_key", 64 - FILTER_BITS)
    wanted = texts.sparkSession.sparkContext.broadcast(bit_map(one_each.select(cells.alias("cell")), "cell", 1 << FILTER_BITS))

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = set()
        for batch in batches:
            keys = batch.column("text_key").to_numpy().view(np.uint64) >> np.uint64(64 - FILTER_BITS)
            batch = batch.filter(pa.array(has(wanted.value, keys.astype(np.int64))))
            # Rows equal in id and text leave a task once.
            rows = zip(batch.column("row").to_pylist(), batch.column("text_key").to_pylist(), strict=True)
            batch = batch.filter(pa.array([not (r in sent or sent.add(r)) for r in rows], pa.bool_()))
            sets = [s.view(np.int64) for s in shingle_sets(batch.column("text").to_pylist(), shingle)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("text_key"), pa.array(sets, pa.list_(pa.int64()))], names=["row", "text_key", "tokens"])

    row = F.xxhash64("row_id").alias("row")
    candidates = texts.select(row, "text_key", "text").mapInArrow(whole_sets, "row long, text_key long, tokens array<long>")
    # Grouped by the keys of the join, the sets need no further exchange.
    chosen = candidates.join(one_each.select(row, "text_key"), ["text_key", "row"], "left_semi")
    return chosen.groupBy("text_key", "row").agg(F.first("tokens").alias("tokens")).select("text_key", "tokens")


def _without_unique_ones(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Drop sets with more tokens that occur in no other one than a similar
    pair can have. Half of all tokens, those of small hash, are looked at."""
    bits = _bits(BITS_PER_TOKEN * _n_tokens(sets) / 2, TOKEN_BITS)

    def cells(tokens: pa.Array) -> np.ndarray:
        values = tokens.to_numpy()
        return values[values >= 0] >> (63 - bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, hits = np.unique(cells(batch.column("tokens").flatten()), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(hits)], names=["cell", "hits"])

    met = sets.mapInArrow(count, "cell long, hits long").groupBy("cell").agg(F.sum("hits").alias("hits")).where("hits > 1")
    shared = sets.sparkSession.sparkContext.broadcast(bit_map(met, "cell", 1 << bits))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alone = [int((~has(shared.value, cells(t.values))).sum()) for t in batch.column("tokens")]
            most = [len(t) - _up(threshold, len(t)) for t in batch.column("tokens")]
            yield batch.filter(pa.array([a <= b for a, b in zip(alone, most, strict=True)], pa.bool_()))

    return sets.mapInArrow(keep, sets.schema)


def _families(sets: DataFrame, threshold: Fraction, store: Store) -> DataFrame:
    """For each text that shares a rare token, its family: text_key, family."""
    n_cells = 1 << _bits(_n_tokens(sets) / TOKENS_PER_CELL, FREQUENCY_BITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, found = np.unique(batch.column("tokens").flatten().to_numpy().view(np.uint64) % np.uint64(n_cells), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int64)), pa.array(found)], names=["cell", "n"])

    levels = F.floor(2 * F.log2(F.sum("n"))).cast("byte").alias("level")
    counted = sets.mapInArrow(count, "cell long, n long").groupBy("cell").agg(levels).select(F.col("cell").cast("int"), "level").toArrow()
    level = np.zeros(n_cells, np.uint8)
    level[counted["cell"].to_numpy()] = counted["level"].to_numpy()
    shared = sets.sparkSession.sparkContext.broadcast(level)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, bounds = batch.column("text_key").to_numpy(), batch.column("tokens").offsets.to_numpy()
            tokens = batch.column("tokens").values.to_numpy().view(np.uint64)
            rank = (shared.value[tokens % np.uint64(n_cells)].astype(np.uint64) << np.uint64(56)) | (mix(tokens) >> np.uint64(8))
            first = [tokens[:0]]
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                size = int(b - a) - _up(threshold, int(b - a)) + 1
                first.append(tokens[a:b][np.argpartition(rank[a:b], size - 1)[:size]])
            owner = np.repeat(keys, [len(f) for f in first[1:]])
            yield pa.RecordBatch.from_arrays([pa.array(owner), pa.array(np.concatenate(first).view(np.int64))], names=["text_key", "token"])

    tokens = sets.mapInArrow(rarest, "text_key long, token long")
    leaders = tokens.groupBy("token").agg(F.min("text_key").alias("leader"), F.max("text_key").alias("other")).where("leader <> other")
    leaders = leaders.select(own_exchange("token").alias("key"), "leader")
    edges = tokens.join(leaders, own_exchange("token") == F.col("key")).select(F.col("text_key").alias("a"), F.col("leader").alias("b"))
    return connected_components(edges, store).select(F.col("node").alias("text_key"), F.col("component").alias("family"))


def _compare(sets: DataFrame, families: DataFrame, threshold: Fraction, store: Store) -> DataFrame:
    """Links that join all similar texts of each family: a, b."""
    # Similar sets are of similar size: in the same class of sizes or the next.
    step = 1.001 * math.log(1 / threshold)
    classes = F.floor(F.log(F.size("tokens")) / step)
    parts = store(
        families.join(sets.select(F.col("text_key"), F.size("tokens").alias("n_tokens"), F.explode(F.array(classes, classes + 1)).alias("class")), "text_key").select(
            "text_key", "n_tokens", F.xxhash64("family", "class").alias("part")
        )
    )
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_TEXTS, F.col("n_tokens") / BLOCK_TOKENS)).cast("int")
    sizes = (
        parts.groupBy("part")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("n_tokens").alias("n_tokens"))
        .where("n > 1")
        .select(own_exchange("part").alias("key"), blocks.alias("blocks"))
    )
    own = F.pmod(F.xxhash64("text_key"), F.col("blocks")).cast("int")
    other = F.explode(F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: (F.col("blocks") == 1) | (x != F.col("own"))))
    members = (
        parts.join(sizes, own_exchange("part") == F.col("key"))
        .select("text_key", "part", "blocks")
        .withColumn("own", own)
        .withColumn("other", other)
        .select("text_key", F.xxhash64("part", F.least("own", "other"), F.greatest("own", "other")).alias("meeting"))
    )

    def compare(table: pa.Table) -> pa.Table:
        keys = table.column("text_key").to_numpy()
        group = _linked([t.values.to_numpy().view(np.uint64) for t in table.column("tokens")], threshold)
        mine = np.flatnonzero(group != np.arange(len(group)))
        return pa.table({"a": keys[mine], "b": keys[group[mine]]})

    return members.join(sets, "text_key").select("meeting", "text_key", "tokens").groupBy("meeting").applyInArrow(compare, "a long, b long")
