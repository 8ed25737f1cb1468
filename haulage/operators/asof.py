"""As-of lookup: for each probe row, the latest build row of the same key strictly before it.

Spark has no as-of join. A window partitioned by the key alone would put every event of a
hot key into one task, and an inequality join would pair each probe with every earlier
build row. Instead time is cut into buckets:

1. the latest build row per (key, bucket), an aggregate combined map-side;
2. the carry-in per (key, bucket): the latest build row of any earlier bucket, a window
   over the small per-bucket table;
3. inside each (key, bucket), a sorted window over that bucket's rows only.

A hot key is spread over its time buckets, so each task sorts one bucket of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 3600

def _bucket(t: Column, bucket_seconds: int) -> Column:
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    micros = F.timestamp_diff("MICROSECOND", epoch, t.cast("timestamp_ntz"))
    return F.floor(micros / F.lit(bucket_seconds * 1_000_000))


def latest_before(probe: DataFrame, build: DataFrame, *, key: str, time: str, probe_id: str,
                  build_id: str, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """``probe`` plus ``match_id``: the ``build_id`` of the build row with the same ``key``
    and the latest ``time`` strictly before the probe's (ties on time go to the highest
    id), or null. ``probe_id`` must be unique in ``probe``."""
    b = (build.where(F.col(key).isNotNull())
         .select(F.col(key).alias("_k"), F.col(time).alias("_t"), F.col(build_id).alias("_id"))
         .withColumn("_b", _bucket(F.col("_t"), bucket_seconds)))
    p = (probe.where(F.col(key).isNotNull())
         .select(F.col(key).alias("_k"), F.col(time).alias("_t"), F.col(probe_id).alias("_pid"))
         .withColumn("_b", _bucket(F.col("_t"), bucket_seconds)))
    winner = F.struct(F.col("_t").alias("t"), F.col("_id").alias("id"))
    winner_type = b.select(winner.alias("w")).schema["w"].dataType

    # 1. latest build row per (key, bucket)
    last_in_bucket = b.groupBy("_k", "_b").agg(F.max(winner).alias("_last"))
    # 2. carry-in from earlier buckets of the same key
    buckets = (last_in_bucket
               .unionByName(p.select("_k", "_b").distinct()
                            .withColumn("_last", F.lit(None).cast(winner_type)))
               .groupBy("_k", "_b").agg(F.max("_last").alias("_last")))
    earlier = Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = buckets.select("_k", "_b", F.max("_last").over(earlier).alias("_carry"))
    # 3. within a bucket; probes sort before builds of the same time, so a probe's frame
    # holds only strictly earlier builds
    events = (b.select("_k", "_b", "_t", F.lit(1).alias("_kind"), winner.alias("_w"),
                       F.lit(None).cast(p.schema["_pid"].dataType).alias("_pid"))
              .unionByName(p.select("_k", "_b", "_t", F.lit(0).alias("_kind"),
                                    F.lit(None).cast(winner_type).alias("_w"), "_pid")))
    before = (Window.partitionBy("_k", "_b").orderBy("_t", "_kind")
              .rowsBetween(Window.unboundedPreceding, -1))
    in_bucket = (events.select("_k", "_b", "_kind", "_pid",
                               F.max("_w").over(before).alias("_inner"))
                 .where(F.col("_kind") == 0))
    matched = (in_bucket.join(carry, ["_k", "_b"], "left")
               .select(F.col("_pid"),
                       F.greatest("_inner", "_carry")["id"].alias("match_id")))
    return probe.join(matched.withColumnRenamed("_pid", probe_id), probe_id, "left")
