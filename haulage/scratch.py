"""Scratch folders for job outputs, under the cluster's shared checkpoint folder.

The checkpoint folder (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``) is
the place every executor can reach, so intermediate tables and job outputs that are read
back go there -- never to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class NoScratchFolderError(RuntimeError):
    """The session names no shared checkpoint folder."""


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the session's checkpoint folder (not created)."""
    base = spark.sparkContext.getCheckpointDir()
    if base is None:
        base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise NoScratchFolderError("set spark.checkpoint.dir to a folder shared by all executors")
    return f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
