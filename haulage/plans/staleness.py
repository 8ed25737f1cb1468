"""Which copies are out of date because their source changed after they were made.

A copy made from an out-of-date copy is out of date too, even if nothing it reads has changed since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.functions.paths import drop_final_slash, drop_glob_segment, has_hidden_segment, location
from haulage.plans.coverage import file_keys, glob_matches, request_keys
from haulage.plans.listing import current_objects
from haulage.plans.requests import format_of, valid_requests
from haulage.scratch import scratch_folder
from haulage.tables import load_table


def latest_copies(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per location written: the latest successful run (by started_at, then run_id) that wrote it,
    what that run read (``path``, ``format``) and the folder it read (``read_loc``)."""
    wrote = valid_requests(requests).select(
        "request_id", drop_final_slash(location("write_path")).alias("location"),
        drop_final_slash(location("read_path")).alias("path"), format_of("file_type").alias("format"))
    done = runs.where(F.upper("status") == "SUCCEEDED").select("request_id", "run_id", "started_at")
    last = F.max(F.struct("started_at", "run_id", "request_id", "path", "format")).alias("last")
    return (wrote.join(done, "request_id").groupBy("location").agg(last).select("location", "last.*")
            .withColumn("read_loc", drop_glob_segment("path")))


def newest_file_read(reads: DataFrame, objects: DataFrame) -> DataFrame:
    """Per read (path, format): when the newest current file it selects was written. A file named outright
    may be hidden; folders and globs select visible files only."""
    files = (current_objects(objects, ["modified_at"])
             .select("object_key", "modified_at", F.concat_ws("/", "bucket_name", "object_key").alias("path"),
                     has_hidden_segment("object_key").alias("hidden")))
    keyed = (files.select("path", "modified_at", "hidden", F.explode(file_keys()).alias("key"))
             .where(~F.col("hidden") | F.col("key.way").isin("file", "unended")))
    # Only a glob has to see each file's path; all other keys need just their newest file.
    newest = (keyed.groupBy("key", F.when(F.col("key.way") == "glob", F.col("path")).alias("file"))
              .agg(F.max("modified_at").alias("newest")))
    asked = (reads.select("path", "format").distinct().withColumn("is_local", F.lit(True))
             .select("path", "format", F.explode(request_keys()).alias("key")))
    # Spark doesn't count the keys of each file and read when it picks a side to broadcast.
    return (asked.join(newest.hint("merge"), "key").where(F.col("file").isNull() | glob_matches(F.col("path"), F.col("file")))
            .groupBy("path", "format").agg(F.max("newest").alias("newest")))


def out_of_date_copies(requests: DataFrame, runs: DataFrame, objects: DataFrame) -> DataFrame:
    """Copies that must be made again. ``hops`` is 0 if something a copy reads, a file or another copy, is
    newer than the copy, else one more than that of the copy it reads.

    Each round takes the copies made from those of the round before, so there are as many rounds as the
    longest chain of copies has steps. A copy reads at most one other, so none is taken twice, and copies
    that read each other in a circle end with their first change.
    """
    spark = requests.sparkSession
    work = scratch_folder(spark, "stale-copies")
    latest_copies(requests, runs).write.parquet(f"{work}/copies")
    copies = spark.read.parquet(f"{work}/copies")
    others = copies.select(F.col("location").alias("read_loc"), F.col("started_at").alias("source_made"))
    changed = F.greatest("newest", F.when(F.col("read_loc") != F.col("location"), F.col("source_made")))
    (copies.join(newest_file_read(copies, objects), ["path", "format"], "left").join(others, "read_loc", "left")
     .select("location", "request_id", "run_id", "read_loc",
             F.coalesce(changed > F.col("started_at"), F.lit(False)).alias("changed"))
     .write.parquet(f"{work}/judged"))
    judged = spark.read.parquet(f"{work}/judged")
    unchanged = judged.where(~F.col("changed")).drop("changed")
    reached = judged.where("changed").select("location", "request_id", "run_id", F.lit(0).alias("hops"))
    rounds: list[str] = []
    while True:
        rounds.append(f"{work}/hops={len(rounds)}")
        reached.write.parquet(rounds[-1])
        last = spark.read.schema(reached.schema).parquet(rounds[-1])
        if last.isEmpty():
            return spark.read.schema(reached.schema).parquet(*rounds)
        reached = (unchanged.join(last.select(F.col("location").alias("read_loc")), "read_loc")
                   .select("location", "request_id", "run_id", F.lit(len(rounds)).alias("hops")))


def stale_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return out_of_date_copies(*(load_table(spark, tables_dir, name)
                                for name in ("transfer_requests", "transfer_runs", "objects")))
