"""Exact search for passages that occur more than once in a corpus.

A passage is a window of n symbols (words or bytes) of one text. Windows are
taken in runs that share an anchor, the smallest hash among their grams, so
equal windows always meet under one anchor, at the same distance from it:

1. Runs with equal anchor and equal full extent are copies: all their windows
   repeat. Counting them needs one partially aggregated exchange of one row
   for each run, not for each window.
2. Where one anchor occurs with several extents (the edges of a shared
   passage), one run of each extent is cut into blocks of windows, at the same
   distances from the anchor everywhere. Windows can only be equal if the core
   that all windows of their block hold is. Blocks that meet no equal core are
   out, blocks whose extents agree too repeat whole, and only the others, those
   right at an edge, are opened into single windows.

No group is ever gathered in one task: groups are counted with map-side
aggregation and looked up by joins whose large side can be split.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racelake.llm.bit_maps import key_test, may_be_among, passes
from racelake.llm.components import own_exchange
from racelake.llm.sequences import RangeHashes, anchor_runs, mix, sliced_texts
from racelake.plans.staging import staged_for_block

Symbols = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]
#: Says for the hashes of anchors which may occur more than once.
Filter = Callable[[np.ndarray], np.ndarray]
Change = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_RUN = "row_id {id}, text_key long, start int, count int, shift int, anchor long, extent long"
_BLOCK = "row_id {id}, text_key long, start int, at int, single boolean, anchor long, core long, extent long, windows array<long>"


def keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Id, a hash of the text, and the text as UTF-8 bytes (empty for NULL).
    Id and hash together tell rows apart even where ids are NULL or repeated;
    rows equal in both are copies of each other."""
    text = F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))
    return docs.select(F.col(id_column).alias("row_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))


def same_row(a: DataFrame, b: DataFrame) -> Column:
    return a["row_id"].eqNullSafe(b["row_id"]) & (a["text_key"] == b["text_key"])


def repeated_spans(texts: DataFrame, symbols: Symbols, window: int, gram: int, may_repeat: Filter | None = None) -> DataFrame:
    """For each of the keyed texts with a repeated window, the spans of symbols
    that such windows cover: row_id, text_key, spans array<struct<start,end>>.
    Spans can overlap. may_repeat may drop anchors that occur once."""
    id_type = texts.schema["row_id"].dataType.simpleString()
    block = math.isqrt(window - gram + 1)

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, own_texts in sliced_texts(batch.column("text")):
                sequence, first = symbols(own_texts)
                hashes = RangeHashes(sequence)
                runs = anchor_runs(hashes, first, window, gram)
                keep = np.flatnonzero(may_repeat(runs.hashes)) if may_repeat else np.arange(len(runs.starts))
                starts, counts, anchors = runs.starts[keep], runs.counts[keep], runs.anchors[keep]
                owner = np.searchsorted(first, starts, side="right") - 1
                extent = hashes.of(starts, starts + counts + (window - 1))
                shape = (counts.astype(np.uint64) << np.uint64(32)) | (anchors - starts).astype(np.uint64)
                rows = pa.array(owner + part.start)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("row_id").take(rows),
                        batch.column("text_key").take(rows),
                        pa.array((starts - first[owner]).astype(np.int32)),
                        pa.array(counts.astype(np.int32)),
                        pa.array((anchors - starts).astype(np.int32)),
                        pa.array(runs.hashes[keep].view(np.int64)),
                        pa.array(mix(extent ^ mix(shape)).view(np.int64)),
                    ],
                    names=["row_id", "text_key", "start", "count", "shift", "anchor", "extent"],
                )

    def open_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch.column("runs")
            bounds, fields = runs.offsets.to_numpy(), runs.values
            start, count, shift, anchor = (fields.field(n).to_numpy() for n in ("start", "count", "shift", "anchor"))
            single = fields.field("single").to_numpy(zero_copy_only=False)
            for part, own_texts in sliced_texts(batch.column("text")):
                sequence, first = symbols(own_texts)
                hashes = RangeHashes(sequence)
                own = slice(bounds[part.start], bounds[part.stop])
                owner = np.repeat(np.arange(part.stop - part.start), np.diff(bounds[part.start : part.stop + 1]))
                each = np.repeat(np.arange(len(owner)), count[own])
                at = start[own][each] + np.arange(len(each)) - np.repeat(np.cumsum(count[own]) - count[own], count[own])
                begin = first[owner[each]] + at
                distance = start[own][each] + shift[own][each] - at
                windows = mix(hashes.of(begin, begin + window) ^ mix(distance.astype(np.uint64)))
                # Blocks begin where the run or the distance's multiple of a block does.
                number = distance // block
                lead = np.flatnonzero((np.diff(each, prepend=-1) != 0) | (np.diff(number, prepend=-1) != 0))
                size = np.diff(lead, append=len(each))
                middle = begin[lead] + distance[lead] - number[lead] * block
                core = hashes.of(middle, middle - (block - 1) + window)
                extent = hashes.of(begin[lead], begin[lead] + size - 1 + window)
                shape = (size.astype(np.uint64) << np.uint64(32)) | distance[lead].astype(np.uint64)
                run = each[lead]
                rows = pa.array(owner[run] + part.start)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("row_id").take(rows),
                        batch.column("text_key").take(rows),
                        pa.array(start[own][run]),
                        pa.array(at[lead].astype(np.int32)),
                        pa.array(single[own][run]),
                        pa.array(anchor[own][run]),
                        pa.array(mix(core ^ mix(number[lead].astype(np.uint64))).view(np.int64)),
                        pa.array(mix(extent ^ mix(shape)).view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(np.append(lead, len(each)).astype(np.int32)), pa.array(windows.view(np.int64))),
                    ],
                    names=["row_id", "text_key", "start", "at", "single", "anchor", "core", "extent", "windows"],
                )

    with ExitStack() as stored:

        def store(df: DataFrame) -> DataFrame:
            return stored.enter_context(staged_for_block(df, "repeats"))

        runs = store(texts.mapInArrow(find_runs, _RUN.format(id=id_type)))
        # first() takes all columns from one row of the group; any copy serves.
        kinds = runs.groupBy("anchor", "extent").agg(
            F.count(F.lit(1)).alias("copies"), *(F.first(c).alias(c) for c in ("row_id", "text_key", "start", "count", "shift"))
        )
        copied = kinds.where("copies > 1").select(own_exchange("anchor").alias("key"), F.col("extent").alias("same"))
        whole = runs.join(copied, (own_exchange("anchor") == F.col("key")) & (F.col("extent") == F.col("same")), "left_semi").select(
            "row_id", "text_key", F.struct("start", (F.col("start") + F.col("count") + (window - 1)).alias("end")).alias("span")
        )

        several = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("extents")).where("extents > 1").select(own_exchange("anchor").alias("key"))
        edges = store(
            kinds.join(several, own_exchange("anchor") == F.col("key"), "left_semi")
            .groupBy("row_id", "text_key")
            .agg(F.collect_list(F.struct("start", "count", "shift", "anchor", (F.col("copies") == 1).alias("single"))).alias("runs"))
        )
        with_edges = texts.where(may_be_among("text_key", edges))
        blocks = (
            with_edges.join(edges, same_row(with_edges, edges))
            .select(with_edges["row_id"], with_edges["text_key"], "text", "runs")
            .mapInArrow(open_runs, _BLOCK.format(id=id_type))
        )
        met = (
            blocks.groupBy("anchor", "core", "extent")
            .agg(F.count(F.lit(1)).alias("n"))
            .groupBy("anchor", "core")
            .agg(F.sum("n").alias("n"), (F.count(F.lit(1)) == 1).alias("equal"))
            .where("n > 1")
            .select(own_exchange("anchor").alias("key"), F.col("core").alias("same"), "equal")
        )
        met_blocks = store(blocks.join(met, (own_exchange("anchor") == F.col("key")) & (F.col("core") == F.col("same"))).drop("key", "same", "core", "extent"))

        windows = met_blocks.where("not equal").select("*", F.posexplode("windows").alias("place", "window"))
        shared = (
            windows.groupBy("anchor", "window")
            .agg(F.count(F.lit(1)).alias("found"))
            .where("found > 1")
            .select(own_exchange("anchor").alias("key"), F.col("window").alias("same"))
        )
        found = windows.where("single").join(shared, (own_exchange("anchor") == F.col("key")) & (F.col("window") == F.col("same")), "left_semi")
        place = F.col("at") + F.col("place")
        # All windows of a run hold its anchor, so those found cover one span.
        partly = (
            found.select("row_id", "text_key", "start", place.alias("from"), place.alias("to"))
            .unionByName(met_blocks.where("single and equal").select("row_id", "text_key", "start", F.col("at").alias("from"), (F.col("at") + F.size("windows") - 1).alias("to")))
            .groupBy("row_id", "text_key", "start")
            .agg(F.min("from").alias("from"), F.max("to").alias("to"))
            .select("row_id", "text_key", F.struct(F.col("from").alias("start"), (F.col("to") + window).alias("end")).alias("span"))
        )
        # Rows equal in id and text bring the same spans; a set holds them once.
        return whole.unionByName(partly).groupBy("row_id", "text_key").agg(F.collect_set("span").alias("spans")).checkpoint()


def change_by_spans(texts: DataFrame, spans: DataFrame, change: Change, schema: str) -> DataFrame:
    """What change makes of the keyed texts. It gets batches of row_id, text and
    spans, NULL for a text that has none.

    Texts without spans stay where they are; only the others are exchanged. They
    are told apart in the pass that changes them: as a step of its own, that would
    take a second Python process for each task, and its memory.
    """
    may_repeat = key_test("text_key", spans)

    def change_free(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def free() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = batch.filter(pa.array(~may_repeat(batch.column("text_key"))))
                yield pa.RecordBatch.from_arrays([rows.column("row_id"), rows.column("text"), pa.nulls(rows.num_rows, _SPANS)], names=["row_id", "text", "spans"])

        return change(free())

    held = texts.where(passes("text_key", may_repeat))
    joined = held.join(spans, same_row(held, spans), "left").select(held["row_id"], "text", "spans")
    return joined.mapInArrow(change, schema).unionByName(texts.mapInArrow(change_free, schema))


def covered(spans: pa.ListArray, row: int, size: int) -> np.ndarray:
    """Which of a text's symbols lie in its spans."""
    bounds = spans.offsets
    low, high = bounds[row].as_py(), bounds[row + 1].as_py()
    steps = np.zeros(size + 1, np.int32)
    if spans.is_valid()[row].as_py() and high > low:
        np.add.at(steps, spans.values.field("start").to_numpy()[low:high], 1)
        np.add.at(steps, spans.values.field("end").to_numpy()[low:high], -1)
    return np.cumsum(steps[:-1]) > 0
