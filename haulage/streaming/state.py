"""Running state over feeds: upload notifications and re-sent file lines.

Both feeds may repeat rows (a redelivered notification, a re-sent line), arbitrarily late,
so the repeats are removed by Spark's state store (keyed by the record's identity, kept in
the checkpoint) rather than by a watermark. Aggregates are emitted in update mode; each
micro-batch's changed rows are written to their own batch folder, which a replayed batch
overwrites, so the result -- the latest row per key -- is exact after any restart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def upload_notifications(notifications: DataFrame) -> DataFrame:
    """Per upload (bucket_name, object_key, etag): the object_id and modified_at of its
    earliest notification (ties to the lowest object_id) and how many notifications
    carried it."""
    return (notifications.groupBy("bucket_name", "object_key", "etag")
            .agg(F.min(F.struct("modified_at", "object_id")).alias("first"),
                 F.count(F.lit(1)).alias("notifications"))
            .select("bucket_name", "object_key", "etag", F.col("first.object_id").alias("object_id"),
                    F.col("first.modified_at").alias("modified_at"), "notifications"))


def line_counts(lines: DataFrame) -> DataFrame:
    """Per object: distinct lines, their UTF-8 bytes (line ends excluded) and the last line
    number; a re-sent (object_id, line_no) counts once."""
    return (lines.dropDuplicates(["object_id", "line_no"])
            .groupBy("object_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum(F.octet_length("line")).cast("bigint").alias("bytes"),
                 F.max("line_no").alias("last_line_no")))


def write_changes(stream: DataFrame, table: str, checkpoint: str,
                  available_now: bool = False) -> StreamingQuery:
    """Write each micro-batch's updated rows to ``table``/batch_id=<n>; a replayed batch
    replaces its own folder."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch_id={batch_id}")

    writer = (stream.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_rows(spark: SparkSession, table: str, keys: Sequence[str]) -> DataFrame:
    """The newest row per key across the batch folders of a changes table."""
    changes = spark.read.parquet(table)
    values = [c for c in changes.columns if c not in keys and c != "batch_id"]
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_row")
    return changes.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_row.{v}").alias(v)
                                                              for v in values])
