"""How much of each uploaded text file earlier uploads already hold.

Files are cut into chunks where the text itself says so, not every so many bytes. Lines added at the
start of a file therefore move its later chunks but don't change them, and a copy only has to send the
chunks that are new.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulage.plans.lines import distinct_lines
from haulage.plans.listing import object_versions
from haulage.tables import load_table

# Lines of a file that one window sorts together; longer files are spread over many windows.
BLOCK_LINES = 10_000


def placed_lines(lines: DataFrame) -> DataFrame:
    """Add to each line the byte where its chunk starts (``chunk_start``) and its own first byte counted
    from there (``offset``). Needs object_id, line_no, ``bytes`` and ``cut`` (the chunk ends here).

    Both run through a whole file, so they are first worked out within blocks of lines, then carried from
    block to block by one row per block.
    """
    block = F.floor(F.col("line_no") / BLOCK_LINES).alias("block")
    so_far = Window.partitionBy("object_id", "block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    before = so_far.rowsBetween(Window.unboundedPreceding, -1)
    inside = (lines.select("*", block).withColumn("end", F.sum("bytes").over(so_far))
              .withColumn("last_cut", F.max(F.when(F.col("cut"), F.col("end"))).over(before)))
    earlier = Window.partitionBy("object_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (inside.groupBy("object_id", "block")
              .agg(F.sum("bytes").alias("length"), F.max(F.when(F.col("cut"), F.col("end"))).alias("cut_end"))
              .withColumn("start", F.coalesce(F.sum("length").over(earlier), F.lit(0)))
              .withColumn("open_since", F.coalesce(F.max(F.col("start") + F.col("cut_end")).over(earlier), F.lit(0)))
              .select("object_id", "block", "start", "open_since"))
    return (inside.join(blocks, ["object_id", "block"])
            .withColumn("chunk_start", F.coalesce(F.col("start") + F.col("last_cut"), F.col("open_since")))
            .withColumn("offset", F.col("start") + F.col("end") - F.col("bytes") - F.col("chunk_start"))
            .drop("block", "end", "last_cut", "start", "open_since"))


def _digest(seed: int) -> Column:
    """64 bits for a chunk's lines and their places in it. Lines combine in any order, so a chunk of any
    length is never held as one string."""
    return F.bit_xor(F.xxhash64(F.lit(seed), "offset", "text_hash", "eol"))


def new_bytes_per_upload(file_lines: DataFrame, objects: DataFrame) -> DataFrame:
    """Per upload with lines: its chunks, its bytes, and the bytes of its distinct chunks that no earlier
    upload (by modified_at, then object_id) holds.

    A chunk ends after each line whose SHA-256 starts with the digit 0 (about every 16th) and at the end
    of the file. Two chunks count as equal if their length and 128 bits of hashes are.
    """
    lines = distinct_lines(file_lines, [
        F.sha2("line", 256).alias("text_hash"), "eol",
        (F.octet_length("line") + F.octet_length("eol")).cast("bigint").alias("bytes")])
    # A last line without text or line end adds no byte, so it is no chunk either.
    placed = placed_lines(lines.where(F.col("bytes") > 0).withColumn("cut", F.col("text_hash").startswith("0")))
    chunks = (placed.groupBy("object_id", "chunk_start")
              .agg(F.sum("bytes").alias("bytes"), _digest(1).alias("digest_1"), _digest(2).alias("digest_2")))
    uploads = object_versions(objects).select("object_id", "modified_at")
    held = (chunks.join(uploads, "object_id")
            .groupBy("bytes", "digest_1", "digest_2")
            .agg(F.min(F.struct("modified_at", "object_id")).alias("first")))
    new = held.groupBy(F.col("first.object_id").alias("object_id")).agg(F.sum("bytes").alias("new_bytes"))
    totals = chunks.groupBy("object_id").agg(F.count(F.lit(1)).alias("chunks"), F.sum("bytes").alias("total_bytes"))
    with_lines = file_lines.select("object_id").distinct()
    return (uploads.join(with_lines, "object_id", "left_semi")
            .join(totals, "object_id", "left").join(new, "object_id", "left")
            .select("object_id", *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
                                   for name in ("chunks", "total_bytes", "new_bytes")]))


def plan_delta_transfer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return new_bytes_per_upload(load_table(spark, tables_dir, "file_lines"),
                                load_table(spark, tables_dir, "objects"))
