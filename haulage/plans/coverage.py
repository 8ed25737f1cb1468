"""Which stored files no successful transfer has read since they were last written.

A request can read a file by its own path, by its folder, by a name without the extension or by a
glob. Instead of testing every request against every file, both sides are turned into lookup keys:
a file has one key for each way to select it, a request one for each way to read its path, and they
meet by equality. A glob's key is the folder before its first '*' and the number of its segments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.formats import FORMATS
from haulage.functions.paths import drop_final_slash, has_hidden_segment, parent_prefix
from haulage.plans.listing import current_objects
from haulage.plans.requests import format_of, valid_requests
from haulage.tables import load_table

#: The ending by which each format's files are selected; custom files may have any.
ENDINGS = {name: f".{f.extension}" for name, f in FORMATS.items() if f.extension}
CUSTOM = "custom"


def read_paths(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """path, format, is_local and last_success of every distinct way in which data was read: however
    often a feed is copied, it is one row."""
    succeeded = (runs.where(F.upper("status") == "SUCCEEDED")
                 .groupBy("request_id").agg(F.max("started_at").alias("started_at")))
    path = F.col("read_path")
    is_local = path.startswith("/data/")
    return (valid_requests(requests).where(is_local | path.startswith("s3a://"))
            .join(succeeded, "request_id")
            .groupBy(F.substr(path, F.lit(7)).alias("path"), format_of("file_type").alias("format"),
                     is_local.alias("is_local"))
            .agg(F.max("started_at").alias("last_success")))


def _key(way: str, path: Column, format_name: Column, segments: Column | None = None) -> Column:
    return F.struct(F.lit(way).alias("way"), path.alias("path"), format_name.alias("format"),
                    (F.lit(0) if segments is None else segments).alias("segments"))


def request_keys() -> Column:
    """The lookup keys of a read, from its columns path, format and is_local."""
    path, name = F.col("path"), F.col("format")
    folder = parent_prefix(F.substring_index(path, "*", 1))
    return F.array_compact(F.array(
        _key("file", path, F.lit("")),
        _key("folder", drop_final_slash(path), name),
        F.when(F.col("is_local") & (name != CUSTOM), _key("unended", path, name)),
        F.when(path.contains("*"), _key("glob", folder, name, F.size(F.split(path, "/"))))))


def file_keys() -> Column:
    """The lookup keys of a file, from its columns path ('bucket/key') and object_key."""
    path, parts = F.col("path"), F.split("path", "/")
    ending = F.lit(None).cast("string")
    for name, end in ENDINGS.items():
        ending = F.when(F.col("object_key").endswith(end), name).otherwise(ending)
    cut = F.lit(0)
    for name, end in ENDINGS.items():
        cut = F.when(ending == name, len(end)).otherwise(cut)
    formats = F.array_compact(F.array(F.lit(CUSTOM), ending))
    # The folders above the file, from none to the one that holds it.
    above = F.transform(F.sequence(F.lit(0), F.size(parts) - 1),
                        lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    return F.concat(
        F.array(_key("file", path, F.lit(""))),
        F.transform(formats, lambda name: _key("folder", parent_prefix(path), name)),
        F.when(ending.isNotNull(), F.array(_key("unended", F.substr(path, F.lit(1), F.length(path) - cut), ending)))
        .otherwise(F.array().cast("array<struct<way: string, path: string, format: string, segments: int>>")),
        F.flatten(F.transform(formats, lambda name: F.transform(
            above, lambda folder: _key("glob", folder, name, F.size(parts))))))


def glob_matches(glob: Column, path: Column) -> Column:
    """Whether a path matches a glob whose '*' stands for any characters but '/'."""
    pattern = F.concat(F.lit(r"^\Q"), F.replace(glob, F.lit("*"), F.lit(r"\E[^/]*\Q")), F.lit(r"\E\z"))
    return F.rlike(path, pattern)


def files_not_read(objects: DataFrame, requests: DataFrame, runs: DataFrame) -> DataFrame:
    """Current visible files with content whose last successful read, if any, is not later than their
    last change. ``last_success`` is that read's start."""
    files = (current_objects(objects, ["object_id", "size_bytes", "modified_at"])
             .where((F.col("size_bytes") > 0) & ~has_hidden_segment("object_key"))
             .withColumn("path", F.concat_ws("/", "bucket_name", "object_key")))
    # Each file and read has many keys, which Spark doesn't count when it picks a side to broadcast.
    asked = (read_paths(requests, runs).withColumn("key", F.explode(request_keys()))
             .select("key", F.when(F.col("key.way") == "glob", F.col("path")).alias("glob"), "last_success")
             .groupBy("key", "glob").agg(F.max("last_success").alias("last_success")))
    reads = (files.select("object_id", "path", F.explode(file_keys()).alias("key"))
             .join(asked.hint("merge"), "key").where(F.col("glob").isNull() | glob_matches(F.col("glob"), F.col("path")))
             .groupBy("object_id").agg(F.max("last_success").alias("last_success")))
    return (files.join(reads, "object_id", "left")
            .where(F.col("last_success").isNull() | (F.col("last_success") <= F.col("modified_at")))
            .select("bucket_name", "object_key", "object_id", "size_bytes", "modified_at", "last_success"))


def untransferred_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files_not_read(*(load_table(spark, tables_dir, name)
                            for name in ("objects", "transfer_requests", "transfer_runs")))
