"""Copy jobs that run again and again over a changing store and copy only what is new.

A destination keeps its own state in three folders: ``rows``, the copied rows of each run; ``files``,
the files that each run copied; and ``runs``, the start of every run that succeeded. A run is
recorded last, so one that stops part-way leaves no trace that a reader or the next run would
see, and the next run copies its files again. A file written again is copied whole by a later run,
whose rows then replace the earlier ones; the rows of all other files are not touched.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.operators.sinks import path_exists

FILE = ["bucket_name", "object_key"]


def _succeeded(spark: SparkSession, destination: str) -> DataFrame:
    path = f"{destination}/runs"
    if path_exists(spark, path):
        return spark.read.schema("started_at timestamp_ntz, run string").parquet(path)
    return spark.createDataFrame([], "started_at timestamp_ntz, run string")


def last_success(spark: SparkSession, destination: str) -> dt.datetime | None:
    """When the last successful run into ``destination`` started."""
    return _succeeded(spark, destination).agg(F.max("started_at")).first()[0]


def copy_changed(files: DataFrame, rows_of: Callable[[DataFrame], DataFrame], destination: str,
                 started_at: dt.datetime) -> None:
    """Copy the rows of all ``files`` written since the last successful run started.

    ``files`` is what the store holds when the run starts: bucket_name, object_key, modified_at and
    whatever ``rows_of`` needs to return the rows of the files it is given, with bucket_name and
    object_key. ``started_at`` must be later than the last success. An error leaves the destination as
    it was for readers and for the next run.
    """
    spark = files.sparkSession
    since = last_success(spark, destination)
    if since is not None:
        if started_at <= since:
            raise ValueError(f"a run that started at {since} has already succeeded")
        files = files.where(F.col("modified_at") >= F.lit(since))
    run = f"at{started_at:%Y%m%dT%H%M%S%f}"
    # A stopped run with the same start may have left files here; they are replaced.
    files.select(*FILE).write.mode("overwrite").parquet(f"{destination}/files/run={run}")
    rows_of(files).write.mode("overwrite").parquet(f"{destination}/rows/run={run}")
    (spark.createDataFrame([(started_at, run)], "started_at timestamp_ntz, run string")
     .coalesce(1).write.mode("append").parquet(f"{destination}/runs"))


def read_copied(spark: SparkSession, destination: str) -> DataFrame:
    """The rows that ``destination`` holds, each file's from the last successful run that copied it,
    with ``run_started_at``, that run's start."""
    runs = _succeeded(spark, destination).withColumnRenamed("started_at", "run_started_at")
    started = [row.run for row in runs.select("run").collect()]
    if not started:
        raise ValueError(f"no run into {destination} has succeeded")

    def of_runs(folder: str) -> DataFrame:
        # Only folders of runs that succeeded are opened.
        return (spark.read.option("basePath", f"{destination}/{folder}")
                .parquet(*(f"{destination}/{folder}/run={run}" for run in started)))

    copied = of_runs("files")
    newest = copied.groupBy(*FILE).agg(F.max("run").alias("newest"), F.count(F.lit(1)).alias("times"))
    replaced = (copied.join(newest.where("times > 1"), FILE).where("run <> newest").select(*FILE, "run"))
    return (of_runs("rows").join(replaced, [*FILE, "run"], "left_anti")
            .join(runs, "run").drop("run"))
