"""Compaction: rewrite folders of many small Parquet files as a few larger files.

Each folder gets ceil(bytes / target) output files (at least one). All folders are
rewritten by one job: rows are spread over (folder, slot) pairs by a hash of the row, with
one shuffle partition per slot, and written partitioned by folder, so a folder's rows land
in at most its number of slots -- never more files than planned, whatever the input split.
Rows are not changed, reordered within a file only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from haulage.sources.files import file_path_column, read_parquet

TARGET_FILE_BYTES = 128 * 1024 * 1024


def compact_parquet_folders(spark: SparkSession, files: Sequence[str], root: str, destination: str,
                            target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite the Parquet ``files`` (under ``root``) grouped by their folder into
    ``destination``/folder_key=<hash of the folder>/, and return the rewritten rows with
    their ``folder`` (relative to root)."""
    root = root.rstrip("/")
    scan = read_parquet(spark, list(files))
    data_cols = scan.columns
    rel = F.regexp_replace(F.regexp_replace(file_path_column(), "^file:", ""),
                           "^" + _escape(root) + "/", "")
    rows = scan.select(*[F.col(f"`{c}`") for c in data_cols],
                       F.regexp_replace(rel, "/[^/]*$", "").alias("folder"),
                       F.col("_metadata.file_path").alias("_file"),
                       F.col("_metadata.file_size").alias("_size"))
    sizes = (rows.select("folder", "_file", "_size").distinct()
             .groupBy("folder").agg(F.sum("_size").alias("_bytes"))
             .select("folder", F.greatest(F.lit(1), F.ceil(F.col("_bytes") / F.lit(target_bytes)))
                     .cast("int").alias("_slots")))
    slots = sizes.agg(F.sum("_slots")).collect()[0][0] or 1
    hashable = [F.col(f"`{f.name}`") for f in scan.schema.fields
                 if not isinstance(f.dataType, MapType)]
    planned = (rows.drop("_file", "_size").join(sizes, "folder")
               .withColumn("_slot", F.pmod(F.xxhash64(*hashable), F.col("_slots")))
               .drop("_slots"))
    # Folder paths can be far longer than a file name may be, so each rewritten folder is
    # named by a hash of its path; the path itself is kept as a column in the files.
    (planned.repartition(int(slots), "folder", "_slot").drop("_slot")
     .withColumn("folder_key", F.xxhash64("folder"))
     .write.mode("overwrite").partitionBy("folder_key").parquet(destination))
    return spark.read.parquet(destination).drop("folder_key")


def _escape(text: str) -> str:
    out = []
    for ch in text:
        out.append("\\" + ch if ch in ".^$*+?()[]{}|\\" else ch)
    return "".join(out)
