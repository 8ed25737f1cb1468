"""Ingest files as they land in a folder.

Spark's file stream source records every file it has taken in the checkpoint, so after a
restart each file is read exactly once; the Parquet file sink commits each micro-batch
through its own log, so no batch is written twice. Together the line table holds every
line of every landed file exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from haulage.functions.json_lines import JSON_PARSE_OPTIONS, is_blank, is_json_object


def _file_name() -> F.Column:
    """The landed file's name with URI escapes undone ('+' is kept)."""
    name = F.substring_index(F.col("_metadata.file_path"), "/", -1)
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def landed_text_lines(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None,
                      max_bytes_per_trigger: int | None = None) -> DataFrame:
    """A stream of (file, value): one row per line of each file landing in ``landing``
    (LF, CRLF and CR end lines; blank lines are '').

    A micro-batch takes a second or so whatever it holds, so many small files need a bound in bytes
    rather than in files.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.load(landing).select(_file_name().alias("file"), "value")


def text_lines_by_object(lines: DataFrame) -> DataFrame:
    """(object_id, value) for files named '<object_id>.txt'."""
    return lines.select(F.regexp_extract("file", r"^([0-9]+)\.txt$", 1).cast("bigint")
                        .alias("object_id"), "value")


def json_lines_with_corrupt(lines: DataFrame, schema: str) -> DataFrame:
    """Parse landed JSON Lines with a fixed schema: a line that is one JSON object fills the
    columns (absent keys and values of another type are null); any other non-blank line
    sets only ``_corrupt_record``. ``source`` is the file name."""
    text = F.col("value")
    nonblank = lines.where(~is_blank(text))
    fields = [f.strip().split(" ", 1)[0].strip("`") for f in _split_fields(schema)]
    good = is_json_object(text)
    parsed = nonblank.select(
        F.when(good, F.from_json(text, schema, JSON_PARSE_OPTIONS)).alias("_r"),
        F.when(~good, text).alias("_corrupt_record"), F.col("file").alias("source"))
    return parsed.select(*[F.col("_r")[f].alias(f) for f in fields], "_corrupt_record", "source")


def _split_fields(schema: str) -> list[str]:
    """Top-level 'name type' parts of a DDL schema string (commas inside <> are kept)."""
    parts, depth, cur = [], 0, []
    for ch in schema:
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    if "".join(cur).strip():
        parts.append("".join(cur))
    return parts


def append_to_parquet(stream: DataFrame, table: str, checkpoint: str,
                      trigger_once: bool = False) -> StreamingQuery:
    """Append a stream to a Parquet table, restartable from ``checkpoint``."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start(table)
