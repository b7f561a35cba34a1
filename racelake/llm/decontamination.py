"""Marks the words of documents that also stand in benchmark items.

A set join with a prefix filter. An item is cut into windows of consecutive
words, a window into shingles, and shingles are ordered by how rarely they
occur in the documents. A document that contains a window has all of its
shingles, so the necessary prefix is the rarest one: only places where that
shingle occurs are candidates. The shingle's place in the window and the
lengths of document and window bound where the window can lie, and there its
words are compared one by one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racelake.llm.components import own_exchange
from racelake.llm.repeats import keyed_texts
from racelake.llm.sequences import ALPHANUMERIC, RangeHashes, Words, slices, split_words, window_starts

SHINGLE_WORDS = 3
#: Item windows that are held in memory and sent to the executors at once
#: (about 100 bytes each). Larger benchmarks take one pass for each block.
BLOCK_WINDOWS = 500_000
_FILTER_BITS = 22


def _words(texts: list[bytes]) -> Words:
    return split_words(texts, ALPHANUMERIC, lower=True)


def item_windows(items: DataFrame, window: int, id_column: str, text_column: str) -> DataFrame:
    """Distinct windows, as word hashes, with the ids of their items. An item
    with fewer words than a window is one shorter window."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for item, text in zip(batch.column("item").to_pylist(), batch.column("text").to_pylist(), strict=True):
                words = _words([text]).hashes().view(np.int64)
                for start in range(max(1, len(words) - window + 1) if len(words) else 0):
                    ids.append(item)
                    found.append(words[start : start + window])
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.string()), pa.array(found, pa.list_(pa.int64()))], names=["item", "words"])

    text = F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))
    return (
        items.select(F.col(id_column).cast("string").alias("item"), text.alias("text"))
        .mapInArrow(cut, "item string, words array<long>")
        .groupBy("words")
        .agg(F.collect_set("item").alias("items"))
    )


class _Lookup:
    """Finds sorted keys among many hashes; a bit map answers for most."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys)
        self._seen = np.zeros(1 << _FILTER_BITS, bool)
        self._seen[self.keys >> np.uint64(64 - _FILTER_BITS)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in hashes that hold a key, and the index of that key."""
        places = np.flatnonzero(self._seen[hashes >> np.uint64(64 - _FILTER_BITS)])
        index = np.minimum(np.searchsorted(self.keys, hashes[places]), len(self.keys) - 1)
        real = self.keys[index] == hashes[places]
        return places[real], index[real]


class WindowIndex:
    """Item windows by one shingle each, for windows that have shingles of one size."""

    def __init__(self, windows: pd.DataFrame, shingle: int):
        self.shingle = shingle
        self.sizes = windows["words"].map(len).to_numpy(np.int64)
        self.words = np.zeros((len(windows), self.sizes.max()), np.uint64)
        for row, words in enumerate(windows["words"]):
            self.words[row, : len(words)] = np.asarray(words, np.int64).view(np.uint64)
        self.items = [list(x) for x in windows["items"]]
        hashes, first = RangeHashes(self.words.ravel()), np.arange(len(windows)) * self.words.shape[1]
        places = [np.where(at + shingle <= self.sizes, first + at, first) for at in range(self.words.shape[1] - shingle + 1)]
        self._shingles = np.stack([hashes.of(p, p + shingle) for p in places], axis=1)
        self.all = _Lookup(self._shingles)

    def order(self, counts: dict[int, int]) -> None:
        """Keep for each window its rarest shingle, the smallest of equals."""
        often = np.array([counts.get(int(k), 0) for k in self.all.keys])
        rank = np.empty(len(often), np.int64)
        rank[np.lexsort((self.all.keys, often))] = np.arange(len(often))
        self._offsets = rank[np.searchsorted(self.all.keys, self._shingles)].argmin(axis=1)
        rarest = self._shingles[np.arange(len(self.sizes)), self._offsets]
        self._by_key = np.argsort(rarest, kind="stable")
        self.prefix = _Lookup(rarest)
        self._bounds = np.append(np.searchsorted(rarest[self._by_key], self.prefix.keys), len(rarest))

    def matches(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts of windows among the texts' words, and which windows they are."""
        places, keys = self.prefix.find(RangeHashes(hashes).windows(self.shingle))
        many = self._bounds[keys + 1] - self._bounds[keys]
        each = np.repeat(np.arange(len(places)), many)
        inner = np.arange(len(each)) - np.repeat(np.cumsum(many) - many, many)
        windows = self._by_key[self._bounds[keys[each]] + inner]
        text = np.searchsorted(first, places[each], side="right") - 1
        starts = places[each] - self._offsets[windows]
        fits = (starts >= first[text]) & (starts + self.sizes[windows] <= first[text + 1])
        starts, windows = starts[fits], windows[fits]
        same = np.ones(len(starts), bool)
        for at in range(self.words.shape[1]):
            inside = at < self.sizes[windows]
            same &= ~inside | (hashes[np.where(inside, starts + at, 0)] == self.words[windows, at])
        return starts[same], windows[same]


def _indexes(windows: pd.DataFrame) -> list[WindowIndex]:
    shingles = windows["words"].map(lambda w: min(len(w), SHINGLE_WORDS))
    return [WindowIndex(part.reset_index(drop=True), int(size)) for size, part in windows.groupby(shingles)]


def _shingle_counts(texts: DataFrame, indexes: list[WindowIndex]) -> dict[int, int]:
    shared = texts.sparkSession.sparkContext.broadcast([(x.shingle, x.all) for x in indexes])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, np.uint64)]
            texts = batch.column("text").to_pylist()
            for part in slices(texts):
                words = _words(texts[part])
                hashes = RangeHashes(words.hashes())
                for shingle, lookup in shared.value:
                    grams = hashes.windows(shingle)[window_starts(words.first, shingle)]
                    found.append(lookup.keys[lookup.find(grams)[1]])
            keys, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["shingle", "n"])

    counted = texts.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).toPandas()
    return dict(zip(counted["shingle"].to_numpy(np.int64).view(np.uint64).tolist(), counted["n"].tolist(), strict=True))


def find_benchmark_passages(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    block_windows: int = BLOCK_WINDOWS,
) -> DataFrame:
    """Words of documents inside any occurrence of a window of item words.

    A-Z become lower case; words are runs of a-z, 0-9 and non-ASCII characters.

    Returns one row for each input row: the id column, n_words, hit_words
    (indexes of the marked words, ascending) and items (ids of the items with
    an occurring window, as text, sorted). NULL or empty texts have no words;
    such items match nothing. Items without an id mark words but are not
    listed; an id that several items share is listed once. Without items
    nothing is marked. Other columns are ignored.
    """
    texts = keyed_texts(docs, id_column, text_column)
    id_type = texts.schema["row_id"].dataType.simpleString()
    windows = item_windows(items, window, item_id_column, item_text_column)
    blocks = max(1, math.ceil(windows.count() / block_windows))

    def search(block: int) -> DataFrame:
        indexes = _indexes(windows.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block).toPandas())
        counts = _shingle_counts(texts, indexes) if indexes else {}
        for index in indexes:
            index.order(counts)
        shared = texts.sparkSession.sparkContext.broadcast(indexes)

        def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                all_texts, sizes, hits, items = batch.column("text").to_pylist(), [], [], []
                for part in slices(all_texts):
                    words = _words(all_texts[part])
                    hashes, first = words.hashes(), words.first
                    steps = np.zeros(len(hashes) + 1, np.int64)
                    listed = [set() for _ in all_texts[part]]
                    for index in shared.value:
                        starts, found = index.matches(hashes, first)
                        np.add.at(steps, starts, 1)
                        np.add.at(steps, starts + index.sizes[found], -1)
                        for text, which in zip((np.searchsorted(first, starts, side="right") - 1).tolist(), found.tolist(), strict=True):
                            listed[text].update(index.items[which])
                    hit = np.flatnonzero(np.cumsum(steps[:-1]) > 0)
                    cuts = np.searchsorted(hit, first)
                    sizes.extend(np.diff(first).tolist())
                    hits.extend(hit[a:b] - f for a, b, f in zip(cuts[:-1], cuts[1:], first, strict=False))
                    items.extend(list(x) for x in listed)
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(c) for c in ("row_id", "text_key")),
                        pa.array(sizes, pa.int64()),
                        pa.array(hits, pa.list_(pa.int64())),
                        pa.array(items, pa.list_(pa.string())),
                    ],
                    names=["row_id", "text_key", "n_words", "hits", "items"],
                )

        return texts.mapInArrow(mark, f"row_id {id_type}, text_key long, n_words long, hits array<long>, items array<string>")

    if blocks == 1:
        return search(0).select(F.col("row_id").alias(id_column), "n_words", F.col("hits").alias("hit_words"), F.array_sort("items").alias("items"))
    marked = search(0)
    for block in range(1, blocks):
        marked = marked.unionByName(search(block))

    def gathered(column: str) -> Column:
        return F.array_sort(F.array_distinct(F.flatten(F.collect_set(column))))

    # Sets hold what a block finds in equal texts once, however many rows have them.
    merged = (
        marked.withColumn("items", F.array_sort("items"))
        .groupBy("text_key", "n_words")
        .agg(gathered("hits").alias("hit_words"), gathered("items").alias("items"))
        .select(own_exchange("text_key").alias("key"), "n_words", "hit_words", "items")
    )
    return texts.join(merged, own_exchange("text_key") == F.col("key")).select(F.col("row_id").alias(id_column), "n_words", "hit_words", "items")
