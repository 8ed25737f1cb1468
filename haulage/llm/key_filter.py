"""A fixed-size membership filter over 64-bit keys, to drop most rows before a join.

The filter is a bitmap of ``BITS`` bits whatever the number of keys, so it can be sent to every
task. It never misses a key; a few other keys pass, and the exact join that follows drops them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 23


def build(keys: DataFrame, column: Column) -> bytes:
    """The bitmap of a column of longs. At most BITS / 64 rows reach the driver."""
    bit = F.pmod(column, F.lit(BITS))
    words = (keys.where(column.isNotNull())
             .select(F.shiftright(bit, 6).cast("int").alias("word"),
                     F.expr("1L").alias("one"), (bit % 64).cast("int").alias("at"))
             .groupBy("word").agg(F.expr("bit_or(shiftleft(one, at))").alias("bits"))
             .toArrow())
    bitmap = np.zeros(BITS // 64, np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bitmap.tobytes()


def contains(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys may be in the filter; ``bitmap`` is np.frombuffer(build(...), np.int64)."""
    bit = keys.astype(np.int64, copy=False) & np.int64(BITS - 1)
    return (bitmap[bit >> 6] >> (bit & 63)) & 1 == 1
