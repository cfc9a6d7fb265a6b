"""Tell in a task which 64-bit hashes another table may hold.

The hashes set bits of a bitmap whose size has a fixed limit, so it can go to
every task however large the table is.  A hash of the table always has its bit
set; others may have it set too, the more often the fuller the bitmap.  Callers
use it to leave out early what a later exact step would leave out anyway.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Spark's bitmaps have 4096 bytes; the filter is a row of them.
PART_BITS = 15
MOST_BITS = 27


def build(hashes: DataFrame) -> np.ndarray:
    """The bitmap (at most 16 MB) of a table with one bigint column of hashes."""
    name = hashes.columns[0]
    wanted = 16 * max(hashes.count(), 1)
    bits = min(max(wanted.bit_length(), PART_BITS), MOST_BITS)
    place = F.shiftrightunsigned(name, 64 - bits)
    parts = (hashes.select(F.shiftright(place, PART_BITS).alias("part"),
                           (place % (1 << PART_BITS)).alias("bit"))
             .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bitmap")).collect())
    out = np.zeros((1 << bits - PART_BITS, 1 << PART_BITS - 3), np.uint8)
    for row in parts:
        out[row.part] = np.frombuffer(row.bitmap, np.uint8)
    return out.ravel()


def may_hold(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the table of the bitmap may hold each unsigned hash."""
    place = hashes >> np.uint64(64 - (len(bitmap) * 8).bit_length() + 1)
    return bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 > 0
