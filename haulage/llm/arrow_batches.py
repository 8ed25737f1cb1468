"""Arrow batches of bounded size for tasks that read whole texts."""

from __future__ import annotations

import ctypes

import pyarrow as pa
from pyspark.sql import DataFrame

BATCH_BYTES = 4 << 20
_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_DEFAULT = "67108864b"


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df``, with its session's Arrow batches limited to ``BATCH_BYTES`` (plus one row).

    Spark fills batches by row count, which long texts turn into hundreds of megabytes in each
    task. A limit of the session's own stays.
    """
    conf = df.sparkSession.conf
    if conf.get(_SETTING) == _DEFAULT:
        conf.set(_SETTING, f"{BATCH_BYTES}b")
    return df


def give_back_memory() -> None:
    """Return freed memory to the system. Worker processes serve many tasks and otherwise keep as much
    as the largest one needed, next to what an executor's other workers hold."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)
