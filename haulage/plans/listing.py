"""Jobs over the store listing (``objects``).

A listing may hold a row twice (a repeated listing) and several uploads of one bucket and
key. The *current* object of a bucket and key is the one with the latest ``modified_at``,
then the highest ``object_id``. Every per-key choice here is an aggregate over a struct
ordering, so Spark combines map-side before the shuffle and a key listed very often does not
end up as one oversized group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.functions.paths import has_hidden_segment, last_segment, segments
from haulage.tables import load_table

LISTING_COLUMNS = ["object_id", "bucket_name", "object_key", "size_bytes", "modified_at",
                   "etag", "content_type"]


def current_objects(objects: DataFrame, columns=None) -> DataFrame:
    """One row per (bucket_name, object_key): its current object, with the listing columns
    asked for (all by default). Only those columns travel through the aggregation."""
    wanted = list(columns) if columns is not None else LISTING_COLUMNS
    rest = [c for c in wanted if c not in ("bucket_name", "object_key", "modified_at",
                                           "object_id")]
    top = F.max(F.struct("modified_at", "object_id", *rest)).alias("top")
    out = [c if c in ("bucket_name", "object_key") else f"top.{c}" for c in LISTING_COLUMNS
           if c in wanted or c in ("bucket_name", "object_key")]
    return objects.groupBy("bucket_name", "object_key").agg(top).select(*out)


def object_versions(objects: DataFrame) -> DataFrame:
    """One row per listed object_id (repeated listing rows are identical copies, so a
    distinct over the columns collapses them with a hash aggregate)."""
    return objects.select(*LISTING_COLUMNS).distinct()


def latest_versions(objects: DataFrame) -> DataFrame:
    """Per bucket and key: the current object, the number of uploads and when the upload
    before it happened."""
    versions = object_versions(objects).select(
        "bucket_name", "object_key", "object_id", "modified_at", "etag")
    per_key = versions.groupBy("bucket_name", "object_key").agg(
        F.max(F.struct("modified_at", "object_id", "etag")).alias("top"),
        F.count(F.lit(1)).alias("versions"))
    previous = (versions.alias("v")
                .join(per_key.select("bucket_name", "object_key",
                                     F.col("top.object_id").alias("top_id")),
                      ["bucket_name", "object_key"])
                .where(F.col("object_id") != F.col("top_id"))
                .groupBy("bucket_name", "object_key")
                .agg(F.max("modified_at").alias("previous_modified_at")))
    return (per_key.join(previous, ["bucket_name", "object_key"], "left")
            .select("bucket_name", "object_key",
                    F.col("top.object_id").alias("object_id"),
                    F.col("top.modified_at").alias("modified_at"),
                    F.col("top.etag").alias("etag"),
                    "versions", "previous_modified_at"))


def latest_object_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_versions(load_table(spark, tables_dir, "objects"))


def summary_by_prefix(objects: DataFrame) -> DataFrame:
    """Per bucket and two-segment key prefix: current objects, bytes, hidden files,
    _SUCCESS markers and the latest change."""
    cur = current_objects(objects)
    segs = segments("object_key")
    prefix = F.when(F.size(segs) >= 2, F.concat_ws("/", F.slice(segs, 1, 2))) \
        .otherwise(F.col("object_key"))
    return (cur.groupBy("bucket_name", prefix.alias("prefix"))
            .agg(F.count(F.lit(1)).alias("objects"),
                 F.sum("size_bytes").alias("bytes"),
                 F.count_if(has_hidden_segment("object_key")).alias("hidden"),
                 F.count_if(last_segment("object_key") == "_SUCCESS").alias("markers"),
                 F.max("modified_at").alias("last_modified")))


def listing_summary_by_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary_by_prefix(load_table(spark, tables_dir, "objects"))


def duplicate_objects(objects: DataFrame) -> DataFrame:
    """Byte-identical copies: current, non-empty objects sharing etag (any case) and size
    under two or more distinct bucket and key names. One row per member."""
    cur = (current_objects(objects, ["object_id", "size_bytes", "etag"])
           .where(F.col("size_bytes") > 0).withColumn("etag", F.lower("etag")))
    groups = (cur.groupBy("etag", "size_bytes").agg(F.count(F.lit(1)).alias("group_size"))
              .where(F.col("group_size") >= 2))
    return (cur.join(groups, ["etag", "size_bytes"])
            .select("etag", "size_bytes", "bucket_name", "object_key", "object_id",
                    "group_size"))


def find_duplicate_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_objects(load_table(spark, tables_dir, "objects"))


def size_quantiles(objects: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per bucket: object count and approximate 25/50/75/99th size percentiles of current,
    non-empty objects. ``percentile_approx`` keeps a bounded sketch per group (rank error
    about 1/accuracy) and merges sketches map-side, so a huge bucket costs no more memory
    than a small one; each answer is a size that occurs in the bucket."""
    cur = current_objects(objects, ["size_bytes"]).where(F.col("size_bytes") > 0)
    q = F.percentile_approx("size_bytes", [0.25, 0.5, 0.75, 0.99], accuracy)
    return (cur.groupBy("bucket_name")
            .agg(F.count(F.lit(1)).alias("objects"), q.alias("q"))
            .select("bucket_name", "objects",
                    F.col("q")[0].cast("bigint").alias("p25"),
                    F.col("q")[1].cast("bigint").alias("p50"),
                    F.col("q")[2].cast("bigint").alias("p75"),
                    F.col("q")[3].cast("bigint").alias("p99")))


def approx_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return size_quantiles(load_table(spark, tables_dir, "objects"))


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first twenty listing rows by object_id."""
    from haulage.functions.inspect import preview
    return preview(load_table(spark, tables_dir, "objects"), 20, order_by=["object_id"])


def format_profile(objects: DataFrame) -> DataFrame:
    """Per bucket, area (second key segment) and file extension: how many current objects
    and bytes carry each declared content type -- a quick way to spot uploads whose declared
    type does not match their name before they are copied."""
    cur = current_objects(objects)
    name = last_segment("object_key")
    extension = F.when(F.instr(name, ".") > 1,
                       F.lower(F.substr(name, F.instr(name, ".") + 1))) \
        .otherwise(F.lit(""))
    return (cur.groupBy("bucket_name", F.get(segments("object_key"), 1).alias("area"),
                        extension.alias("extension"),
                        F.coalesce("content_type", F.lit("(none)")).alias("content_type"))
            .agg(F.count(F.lit(1)).alias("objects"), F.sum("size_bytes").alias("bytes")))


def format_profile_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    return format_profile(load_table(spark, tables_dir, "objects"))


def late_partition_files(objects: DataFrame) -> DataFrame:
    """Current objects filed under a dt=YYYY-MM-DD folder whose date is earlier than the
    day they were last written: late arrivals that a job reading only recent dt= folders
    would miss. days_late is the gap in days."""
    dt_text = F.regexp_extract("object_key", r"(^|/)dt=([0-9]{4}-[0-9]{2}-[0-9]{2})(/|$)", 2)
    cur = current_objects(objects, ["object_id", "modified_at"])
    with_dt = cur.select("bucket_name", "object_key", "object_id", "modified_at",
                         F.when(dt_text != "", F.try_to_date(dt_text, "yyyy-MM-dd"))
                         .alias("dt"))
    late = F.datediff(F.to_date("modified_at"), F.col("dt"))
    return (with_dt.where(late > 0)
            .select("bucket_name", "object_key", "object_id", "dt", "modified_at",
                    late.alias("days_late")))


def late_partition_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_partition_files(load_table(spark, tables_dir, "objects"))
