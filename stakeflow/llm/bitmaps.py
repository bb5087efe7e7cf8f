"""Sets of 64-bit keys as bitmaps of a fixed size, to sort out rows before a shuffle.

A key sets the bit that its leading bits name.  Another key may have the same bit, so
a bitmap only rules keys out; what it lets through needs an exact check.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 27       # a bitmap has 2**27 bits, 16 MB at most


def bitmap_of(keys: DataFrame) -> np.ndarray:
    """Bitmap of the column ``key``, built in the cluster; its words come to the driver."""
    at = f"shiftrightunsigned(key, {64 - BITS})"
    words = (keys.groupBy(F.expr(f"{at} div 64").alias("word"))
             .agg(F.expr(f"bit_or(shiftleft(1L, cast({at} % 64 as int)))").alias("bits")).toArrow())
    bitmap = empty_bitmap()
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bitmap


def empty_bitmap() -> np.ndarray:
    return np.zeros(1 << (BITS - 6), np.int64)


def packed(bitmap: np.ndarray) -> bytes:
    """For sending to tasks; a sparse bitmap takes little."""
    return zlib.compress(bitmap.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), np.int64)


def has(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the bits of unsigned keys are set."""
    at = keys >> np.uint64(64 - BITS)
    return bitmap[at >> np.uint64(6)] >> (at & np.uint64(63)).view(np.int64) & 1 != 0
