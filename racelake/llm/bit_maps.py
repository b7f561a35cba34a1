"""Sets of whole numbers as bit maps of a fixed size, for filters that may let
too much through but lose nothing."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLOCK_BYTES = 4096
#: Bounds of a map of keys as powers of two; the largest takes 64 MB.
LEAST_BITS, MOST_BITS = 15, 29
#: A map has at least so many bits for each key, up to the bound above.
BITS_PER_KEY = 8


def bit_map(cells: DataFrame, column: str, bits: int) -> np.ndarray:
    """A map with the bits of the numbers in a column set; all are from 0 to
    below bits. It has bits / 8 bytes, whatever the number of rows."""
    number = F.col(column) + 1  # Spark's bit maps begin at 1
    blocks = cells.groupBy(F.bitmap_bucket_number(number).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits"))
    packed = np.zeros(max(bits // 8, _BLOCK_BYTES), np.uint8)
    for block, content in blocks.toLocalIterator():
        packed[(block - 1) * _BLOCK_BYTES : block * _BLOCK_BYTES] = np.frombuffer(content, np.uint8)
    return packed


def has(packed: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Which of the numbers are in the map."""
    return (packed[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1 == 1


def key_test(key: str, rows: DataFrame) -> Callable[[pa.Array], np.ndarray]:
    """The test whether keys, 64-bit hashes, may be among those of the rows.

    Never false for one that is. The map is sized by the number of rows; beyond
    some 10^8 it stops growing, and more and more keys pass in vain.
    """
    bits = min(max((BITS_PER_KEY * rows.count()).bit_length(), LEAST_BITS), MOST_BITS)
    cells = rows.select(F.shiftrightunsigned(key, 64 - bits).alias("cell"))
    known = rows.sparkSession.sparkContext.broadcast(bit_map(cells, "cell", 1 << bits))

    def among(keys: pa.Array) -> np.ndarray:
        return has(known.value, (keys.to_numpy().view(np.uint64) >> np.uint64(64 - bits)).astype(np.int64))

    return among


def passes(key: str, test: Callable[[pa.Array], np.ndarray]) -> Column:
    """Whether a row's key passes the test."""

    @F.arrow_udf("boolean")
    def passing(keys: pa.Array) -> pa.Array:
        return pa.array(test(keys))

    return passing(key)


def may_be_among(key: str, rows: DataFrame) -> Column:
    """Whether a row's key may be among those of other rows. It keeps rows without
    a partner out of the exchange of a join, which matters where they carry long
    texts."""
    return passes(key, key_test(key, rows))
