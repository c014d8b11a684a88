"""Sets of hashed values as bitmaps of a fixed size, for tests inside Python tasks.

A bitmap never denies a value that was put in, so it may screen work without losing any.
Its size doesn't depend on the data: with very many values it only screens less.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2^26 bits are 8 MB, sent to every executor once.
BITS = 1 << 26


def shared_bitmap(cells: DataFrame, bits: int = BITS) -> Broadcast:
    """A bitmap of the ``cell`` numbers (0 to ``bits`` - 1), made known to all tasks.

    Cells are combined 64 at a time before they reach the driver, ``bits`` / 64 rows at most.
    """
    cell = F.col("cell").cast("long")
    bit = F.expr("shiftleft(1L, CAST(cell & 63 AS INT))")
    words = cells.groupBy(F.shiftright(cell, 6).alias("at")).agg(F.bit_or(bit).alias("word")).toArrow()
    out = np.zeros(bits // 64, np.uint64)
    out[words["at"].to_numpy()] = words["word"].to_numpy().view(np.uint64)
    return cells.sparkSession.sparkContext.broadcast(out)


def holds(bitmap: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Which of ``cells`` (unsigned) the bitmap has."""
    return (bitmap[cells >> np.uint64(6)] >> (cells & np.uint64(63))) & np.uint64(1) == 1
