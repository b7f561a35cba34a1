"""A count-min sketch of anchors, which tells those that may occur repeatedly.

Every partition counts the anchors of its windows in a few rows of cells, and
the counts are merged. An anchor whose cells were all hit twice or more may
repeat. Cells are shared, so estimates can only be too high: no repeated window
is lost, and what passes in vain costs time and no correctness.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racelake.llm.bit_maps import bit_map, has
from racelake.llm.repeats import Filter, Symbols
from racelake.llm.sequences import RangeHashes, anchor_runs, mix, sliced_texts

ROWS = 2
#: A row has at least so many cells for each anchor, up to the bound below. With
#: four, one in 1,400 anchors that occur once passes.
CELLS_PER_ANCHOR = 4
#: Bounds of a row's cells as powers of two. One bit each is broadcast, so 2 rows
#: of 2^29 cells take 128 MB. They hold 5 * 10^8 anchors, of which then 6 % pass
#: in vain. Beyond, ever more are left to the exact search.
LEAST_BITS, MOST_BITS = 15, 29


def sketch_bits(anchors: float) -> int:
    """Size of a row for about so many anchors, as a power of two."""
    return min(max(int(CELLS_PER_ANCHOR * anchors).bit_length(), LEAST_BITS), MOST_BITS)


def _cells(anchors: np.ndarray, row: int, bits: int) -> np.ndarray:
    return (mix(anchors + np.uint64(row + 1)) >> np.uint64(64 - bits)).astype(np.int64)


def repeated_anchor_sketch(texts: DataFrame, symbols: Symbols, window: int, gram: int, symbol_bytes: int = 1, bits: int | None = None) -> Filter:
    """Merge the partitions' sketches of keyed texts; returns the test for anchors
    that may repeat. Unless its size is given, it follows from the size of the
    texts, with about symbol_bytes for each symbol."""
    if bits is None:
        size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        # On average, two anchors are found in each width of a window.
        bits = sketch_bits(2 * size / symbol_bytes / (window - gram + 2))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, np.uint64)]
            for _, texts in sliced_texts(batch.column("text")):
                sequence, first = symbols(texts)
                found.append(anchor_runs(RangeHashes(sequence), first, window, gram).hashes)
            anchors = np.concatenate(found)
            for row in range(ROWS):
                cells, counts = np.unique(_cells(anchors, row, bits) + (row << bits), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts)], names=["cell", "hits"])

    cells = texts.select("text").mapInArrow(count, "cell long, hits long").groupBy("cell").agg(F.sum("hits").alias("hits")).where("hits > 1")
    shared = texts.sparkSession.sparkContext.broadcast(bit_map(cells, "cell", ROWS << bits))

    def may_repeat(anchors: np.ndarray) -> np.ndarray:
        keep = np.ones(len(anchors), bool)
        for row in range(ROWS):
            keep &= has(shared.value, _cells(anchors, row, bits) + (row << bits))
        return keep

    return may_repeat
