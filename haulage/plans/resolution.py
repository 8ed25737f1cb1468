"""Which files each transfer request would read, decided from the store listing.

This is the file selection of the copy job evaluated for a whole request log at once,
against an inventory instead of live listing calls, so operators see before a batch runs
what every request will pick up or why it will fail. Local paths are the '/data/<bucket>/'
mounts of the stores.

Rules (first match wins):

* local, built-in format: a folder reads its files directly inside whose names end in
  '.<ext>'; 'P.<ext>' completes a missing extension; a file whose path contains the
  extension is read; any other file is the wrong extension; else not found;
* local, custom: a folder reads its files and those of its immediate subfolders; a file is
  read as is; else not found;
* store: an unknown bucket fails; a path without '/*' that names nothing is not found;
  built-in formats read P when it contains '.<ext>', refuse a path ending in another
  format's suffix, read P + '.<ext>' when P ends in '*', else P/*.<ext>; custom reads P when
  it ends in '*' or a known suffix, else P/*.

Names starting with '_' or '.' are never selected. Every lookup is an equi-join on
(bucket, folder) or (bucket, key); a glob only filters the files of its own folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.formats import FORMATS
from haulage.functions.paths import drop_final_slash, last_segment, parent_prefix, store_bucket_key
from haulage.plans.listing import current_objects
from haulage.plans.requests import distinct_requests, validated_requests
from haulage.scratch import scratch_folder
from haulage.tables import load_table

EXTENSIONS = sorted({f.extension for f in FORMATS.values() if f.extension})


def _glob_regex(glob: Column) -> Column:
    """A Java regex for a one-segment glob: '*' any run of non-'/' characters, '?' one."""
    escaped = F.regexp_replace(glob, r"([.\\^$+(){}\[\]|])", r"\\$1")
    return F.concat(F.lit("^"), F.regexp_replace(F.regexp_replace(escaped, r"\*", "[^/]*"),
                                                 r"\?", "[^/]"), F.lit("$"))


def _visible(name: Column) -> Column:
    return ~(name.startswith("_") | name.startswith("."))


def _listing_keys(objects: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(files, folders) of the current listing: files with their parent and grandparent
    folders, and every folder prefix (the bucket root is '')."""
    cur = current_objects(objects, []).select(F.col("bucket_name").alias("b"),
                                          F.col("object_key").alias("k"))
    parent = parent_prefix("k")
    files = cur.select("b", "k", last_segment("k").alias("name"), parent.alias("parent"),
                       parent_prefix(parent).alias("grand"), last_segment(parent).alias("mid"),
                       F.instr("k", "/").alias("_depth"))
    segs = F.split("k", "/")
    folders = (cur.select("b", segs.alias("s"))
               .select("b", "s", F.explode(F.sequence(F.lit(0), F.size("s") - 1)).alias("n"))
               .select("b", F.array_join(F.slice("s", 1, F.col("n")), "/").alias("k"))
               .distinct())
    return files, folders


def selection_plans(requests: DataFrame, objects: DataFrame, buckets: DataFrame) -> DataFrame:
    """Per valid request: an error, or how it selects files -- 'exact' (one key), 'direct'
    (files directly in folder ``dir`` whose names match ``pattern``) or 'one_level' (files
    in ``dir`` and its immediate subfolders)."""
    valid = (validated_requests(requests, buckets).where(F.col("reason").isNull())
             .select("request_id", "format"))
    p = drop_final_slash("read_path")
    bk = store_bucket_key(p)
    ext = F.when(F.col("format") == "text", F.lit("txt")).otherwise(F.col("format"))
    r = (distinct_requests(requests).select("request_id", "read_path").join(valid, "request_id")
         .select("request_id", "read_path", "format", ext.alias("ext"),
                 F.coalesce(F.col("read_path").contains("s3a"), F.lit(False)).alias("store"),
                 bk["bucket"].alias("b"), bk["key"].alias("k"), last_segment(p).alias("last")))
    r = r.withColumn("k_ext", F.concat("k", F.lit("."), "ext"))
    files, folders = _listing_keys(objects)
    known = (buckets.select(F.col("bucket_name").alias("b")).distinct()
             .withColumn("bucket_known", F.lit(True)))
    j = (r.join(files.select("b", "k", F.lit(True).alias("is_file")), ["b", "k"], "left")
         .join(folders.withColumn("is_folder", F.lit(True)), ["b", "k"], "left")
         .join(files.select("b", F.col("k").alias("k_ext"), F.lit(True).alias("ext_is_file")),
               ["b", "k_ext"], "left")
         .join(known, "b", "left"))

    is_file = F.coalesce(F.col("is_file"), F.lit(False))
    is_folder = F.coalesce(F.col("is_folder"), F.lit(False))
    ext_is_file = F.coalesce(F.col("ext_is_file"), F.lit(False))
    custom = F.col("format") == "custom"
    rp = F.col("read_path")
    by_ext = F.concat(F.lit("^[^_.].*\\."), F.col("ext"), F.lit("$"))
    other_suffix = F.lit(False)
    for e in EXTENSIONS:
        other_suffix = other_suffix | (rp.endswith(e) & (F.col("ext") != e))
    known_suffix = F.lit(False)
    for e in EXTENSIONS:
        known_suffix = known_suffix | rp.endswith(e)
    parent_k = parent_prefix("k")

    def plan(mode, dir_=None, key=None, pattern=None, error=None):
        return F.struct(F.lit(mode).alias("mode"), (dir_ if dir_ is not None else F.lit(None).cast("string")).alias("dir"),
                        (key if key is not None else F.lit(None).cast("string")).alias("key"),
                        (pattern if pattern is not None else F.lit(None).cast("string")).alias("pattern"),
                        F.lit(error).cast("string").alias("error"))

    local = (F.when(custom & is_folder, plan("one_level", dir_=F.col("k")))
             .when(custom & is_file, plan("exact", key=F.col("k")))
             .when(custom, plan("error", error="not_found"))
             .when(is_folder, plan("direct", dir_=F.col("k"), pattern=by_ext))
             .when(ext_is_file, plan("exact", key=F.col("k_ext")))
             .when(is_file & rp.contains(F.col("ext")), plan("exact", key=F.col("k")))
             .when(is_file, plan("error", error="wrong_extension"))
             .otherwise(plan("error", error="not_found")))
    star = F.col("last").contains("*")
    store = (F.when(F.col("bucket_known").isNull(), plan("error", error="missing_bucket"))
             .when(~rp.contains("/*") & ~is_file & ~is_folder, plan("error", error="not_found"))
             .when(custom & star, plan("direct", dir_=parent_k, pattern=_glob_regex(F.col("last"))))
             .when(custom & known_suffix, plan("exact", key=F.col("k")))
             .when(custom, plan("one_level", dir_=F.col("k")))
             .when(rp.contains(F.concat(F.lit("."), F.col("ext"))) & star,
                   plan("direct", dir_=parent_k, pattern=_glob_regex(F.col("last"))))
             .when(rp.contains(F.concat(F.lit("."), F.col("ext"))), plan("exact", key=F.col("k")))
             .when(other_suffix, plan("error", error="mismatch"))
             .when(rp.endswith("*"), plan("direct", dir_=parent_k,
                                          pattern=_glob_regex(F.concat(F.col("last"), F.lit("."), F.col("ext")))))
             .otherwise(plan("direct", dir_=F.col("k"), pattern=by_ext)))
    return j.select("request_id", "read_path", "store", "b",
                    F.when(F.col("store"), store).otherwise(local).alias("plan"))


def input_files(requests: DataFrame, objects: DataFrame, buckets: DataFrame) -> DataFrame:
    """One row per (valid request, selected file), or one row with the error a request
    raises ('no_files' when its selection is empty).

    The per-request plans and the file table are each used by several branches, so both
    are written once to the shared scratch folder and read back rather than recomputed.
    """
    spark = requests.sparkSession
    work = scratch_folder(spark, "input-files")
    selection_plans(requests, objects, buckets).select(
        "request_id", "store", "b", "plan.*").write.parquet(work + "/plans")
    _listing_keys(objects)[0].write.parquet(work + "/files")
    plans = spark.read.parquet(work + "/plans")
    files = spark.read.parquet(work + "/files")
    visible = _visible(F.col("name"))
    exact = (plans.where(F.col("mode") == "exact")
             .join(files.select("b", F.col("k").alias("key"), "k"), ["b", "key"]))
    direct = (plans.where(F.col("mode") == "direct")
              .join(files.select("b", F.col("parent").alias("dir"), "k", "name"), ["b", "dir"])
              .where(visible & F.expr("name RLIKE pattern")))
    level0 = (plans.where(F.col("mode") == "one_level")
              .join(files.select("b", F.col("parent").alias("dir"), "k", "name"), ["b", "dir"])
              .where(visible))
    level1 = (plans.where(F.col("mode") == "one_level")
              .join(files.select("b", F.col("grand").alias("dir"), "k", "name", "mid", "_depth"),
                    ["b", "dir"])
              .where(visible & _visible(F.col("mid")) & (F.col("_depth") > 0)
                     & ((F.col("dir") != "") | F.col("k").contains("/"))))
    chosen = (exact.select("request_id", "store", "b", "k")
              .unionByName(direct.select("request_id", "store", "b", "k"))
              .unionByName(level0.select("request_id", "store", "b", "k"))
              .unionByName(level1.select("request_id", "store", "b", "k")))
    path = F.concat(F.when(F.col("store"), F.lit("s3a://")).otherwise(F.lit("/data/")),
                    F.col("b"), F.lit("/"), F.col("k"))
    selected = chosen.select("request_id", F.lit("selected").alias("outcome"), path.alias("path"))
    errors = plans.where(F.col("mode") == "error").select(
        "request_id", F.col("error").alias("outcome"), F.lit(None).cast("string").alias("path"))
    empty = (plans.where(F.col("mode") != "error").select("request_id")
             .join(chosen.select("request_id").distinct(), "request_id", "left_anti")
             .select("request_id", F.lit("no_files").alias("outcome"),
                     F.lit(None).cast("string").alias("path")))
    return selected.unionByName(errors).unionByName(empty)


def resolve_input_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return input_files(load_table(spark, tables_dir, "transfer_requests"),
                       load_table(spark, tables_dir, "objects"),
                       load_table(spark, tables_dir, "buckets"))
