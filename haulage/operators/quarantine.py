"""Loading JSON Lines with a quarantine: well-formed lines go to a clean table, every
malformed line is set aside with its file, and the load never fails on bad input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.functions.json_lines import JSON_PARSE_OPTIONS, is_blank, is_json_object
from haulage.operators.sinks import write_parquet
from haulage.sources.files import read_parquet, read_text


def split_json_lines(lines: DataFrame, schema: str, column: str = "value",
                     keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): clean rows parsed with ``schema`` from lines that are one JSON
    object; quarantine rows are the other non-blank lines. Blank lines go nowhere."""
    text = F.col(column)
    nonblank = lines.where(~is_blank(text))
    good = is_json_object(text)
    clean = (nonblank.where(good)
             .select(F.from_json(text, schema, JSON_PARSE_OPTIONS).alias("_r"), *keep)
             .select("_r.*", *keep))
    quarantine = nonblank.where(~good).select(*keep, text.alias("line"))
    return clean, quarantine


def load_with_quarantine(spark: SparkSession, files: Sequence[str], schema: str, clean_path: str,
                         quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Write the clean table and the quarantine (with each line's file path) as Parquet and
    return both read back."""
    lines = read_text(spark, list(files), with_path=True)
    clean, bad = split_json_lines(lines, schema, keep=["path"])
    write_parquet(clean, clean_path)
    write_parquet(bad, quarantine_path)
    return read_parquet(spark, clean_path), read_parquet(spark, quarantine_path)
