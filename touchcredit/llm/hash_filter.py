"""A bounded filter of 64-bit keys for use inside tasks.

It holds a bit for the low end of each key. A key of the table always passes;
another passes with a small chance, more often when the table outgrows the
filter. So it may only be used ahead of an exact join.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits per key, and bits in all as a power of two (16 MB).
BITS_PER_KEY, MOST_BITS = 16, 27


def key_filter(keys: DataFrame, column: str) -> np.ndarray:
    """The filter of a column of longs."""
    size = 1 << min(MOST_BITS, max(12, (keys.count() * BITS_PER_KEY).bit_length()))
    key = F.col(column)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), key.bitwiseAND(F.lit(63)).cast("int"))
    rows = keys.groupBy(F.shiftright(key.bitwiseAND(F.lit(size - 1)), 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    words = np.zeros(size // 64, np.uint64)
    words[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return words


def passes(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys may be in the table."""
    at = keys.view(np.uint64) & np.uint64(len(words) * 64 - 1)
    return (words[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) > 0
