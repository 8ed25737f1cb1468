"""Connected components of a graph given as links between integer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.scratch import scratch_folder


def _kept(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    path = scratch_folder(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


def _smallest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))


def _mark(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
                 .first())


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id of ``links`` (columns a, b): the smallest id it reaches.

    Each pass hangs every id's neighbours on the smallest id near it (large star, then small
    star), so chains shorten by half and more; a pass is an aggregate and a join, and its
    result is written to the shared scratch folder. Ids without a link are not returned.
    """
    spark = links.sparkSession
    edges = _kept(spark, links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                      F.least("a", "b").alias("b")).distinct(),
                  "links")
    seen = _mark(edges)
    while seen[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(_smallest(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct())
        low = _smallest(large)
        small = (large.join(low, "a").where("b <> low")
                 .select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(low.select("a", F.col("low").alias("b"))).distinct())
        edges = _kept(spark, small, "links")
        now = _mark(edges)
        if now == seen:
            break
        seen = now
    return (edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component")))
            .distinct())
