"""Copy text files so every line ends in LF, one output file per source file.

A file's lines may span several input splits; each row carries its split's start offset and
its position within the split, so the lines are put back in file order after the shuffle
that brings one file's lines to one writer task. Writers go through Arrow's file system
layer, so the destination may be a local, HDFS or object-store URI.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.sources.arrow_files import ArrowFiles, arrow_files
from haulage.sources.files import file_path_column, read_text


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") and not path.startswith("file://") else path


def _open(access: ArrowFiles, path: str):
    filesystem, inner = access.locate(path)
    parent = inner.rsplit("/", 1)[0]
    filesystem.create_dir(parent, recursive=True)
    return filesystem.open_output_stream(inner)


def _write_files(access: ArrowFiles, rows):
    current, out = None, None
    for r in rows:
        if r["target"] != current:
            if out is not None:
                out.close()
            current = r["target"]
            out = _open(access, current)
        if r["value"] is not None:
            out.write((r["value"] + "\n").encode("utf-8"))
    if out is not None:
        out.close()


def normalize_line_endings(spark: SparkSession, files: Sequence[str], source_root: str,
                           destination_root: str) -> DataFrame:
    """Copy ``files`` (under ``source_root``) to the same relative paths under
    ``destination_root`` with every line ended by LF; return per copied file its relative
    path, line count, size in bytes and whether it contains a CR byte."""
    source_root = source_root.rstrip("/")
    destination_root = destination_root.rstrip("/")
    files = list(files)
    listing = spark.createDataFrame([(_strip_scheme(f),) for f in files], "source string")
    listing = listing.withColumn("rel", F.substr("source", F.lit(len(source_root) + 2))) \
        .withColumn("target", F.concat(F.lit(destination_root + "/"), F.col("rel")))
    lines = (read_text(spark, files)
             .select("value", F.regexp_replace(file_path_column(), "^file:", "").alias("source"),
                     F.col("_metadata.file_block_start").alias("_split"),
                     F.monotonically_increasing_id().alias("_pos")))
    with_target = lines.join(listing, "source")
    # Every file gets a writer, so empty sources give empty copies.
    empties = listing.join(lines.select("source").distinct(), "source", "left_anti") \
        .select(F.lit(None).cast("string").alias("value"), "source",
                F.lit(-1).cast("long").alias("_split"), F.lit(-1).cast("long").alias("_pos"),
                "rel", "target")
    (with_target.unionByName(empties)
     .repartition("target").sortWithinPartitions("target", "_split", "_pos")
     .foreachPartition(partial(_write_files, arrow_files(spark, [destination_root]))))
    return copied_file_report(spark, listing)


def copied_file_report(spark: SparkSession, listing: DataFrame) -> DataFrame:
    """Per copied file: lines (LF-separated), bytes and whether any CR byte remains."""
    targets = [r["target"] for r in listing.select("target").collect()]
    copy = (read_text(spark, targets, lineSep="\n")
            .select(F.regexp_replace(file_path_column(), "^file:", "").alias("target"),
                    F.col("value"), F.col("_metadata.file_size").alias("size")))
    per_file = copy.groupBy("target").agg(
        F.count(F.lit(1)).alias("lines"), F.max("size").alias("bytes"),
        F.max(F.col("value").contains("\r")).alias("has_cr"))
    return (listing.join(per_file, "target", "left")
            .select(F.col("rel").alias("path"), F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                    F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"),
                    F.coalesce("has_cr", F.lit(False)).alias("has_cr")))
