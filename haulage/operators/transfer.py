"""The copy job: scan a dataset, report its schema and a preview, and write it back in the
same format to another location (local folder or object store, in any direction).

It copies rows, not bytes: output file names and boundaries are Spark's. The scan feeds
the write in one stage with no shuffle, so the copy scales with the number of input
splits. Schema inference (CSV, JSON) is one extra pass; pass ``schema`` to skip it.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulage.formats import get_format
from haulage.functions.inspect import preview, schema_rows
from haulage.operators.sinks import write_dataset
from haulage.sources.files import read_format
from haulage.sources.selection import read_dataset

log = logging.getLogger(__name__)


@dataclass
class CopyReport:
    """What a copy saw and did: the source's schema (path, type, nullable), up to 20
    preview rows and where the rows went."""
    fmt: str
    source: list[str]
    destination: str
    schema: list[tuple[str, str, bool]] = field(default_factory=list)
    preview: list = field(default_factory=list)


def report_dataset(df: DataFrame, n: int = 20, order_by=None) -> tuple[list, list]:
    """The schema as rows and the first ``n`` rows (one small job)."""
    rows = schema_rows(df.schema)
    first = preview(df, n, order_by).collect()
    for path, type_, nullable in rows:
        log.info("schema %s: %s%s", path, type_, "" if nullable else " not null")
    for row in first:
        log.info("preview %s", row)
    return rows, first


def copy_dataset(spark: SparkSession, fmt: str, source: str | list[str], destination: str, *,
                 multiline: bool | None = None, schema=None, backup_path: str | None = None,
                 preview_rows: int = 20, report: CopyReport | None = None,
                 read_options: dict | None = None, write_options: dict | None = None
                 ) -> DataFrame:
    """Copy ``source`` (paths selected by the file selection rules) to ``destination`` in
    the same format, replacing it, and return the copy read back with the source schema.

    JSON is written as JSON Lines whatever the input shape, so the copy is read back line
    by line. A CopyReport passed in is filled with the schema and preview.
    """
    f = get_format(fmt)
    df = read_dataset(spark, f.name, source, multiline=multiline, schema=schema,
                      **(read_options or {}))
    rows, first = report_dataset(df, preview_rows) if preview_rows else (schema_rows(df.schema), [])
    if report is not None:
        report.fmt, report.destination = f.name, destination
        report.source = [source] if isinstance(source, str) else list(source)
        report.schema, report.preview = rows, first
    write_dataset(df, f.name, destination, mode="overwrite", backup_path=backup_path,
                  **(write_options or {}))
    return read_copy(spark, f.name, destination, df.schema)


def copy_merged_parquet(spark: SparkSession, source: str | list[str], destination: str, *,
                        required: StructType | None = None) -> DataFrame:
    """Copy Parquet files whose columns differ to ``destination``, replacing it, and return the copy
    read back with every column that any file has; it is null where a row's file lacks it.

    The schemas of all files are united first, whatever their order, and a column with types that
    don't fit together is refused before anything is written. Columns of ``required`` that no file has
    are added as nulls.
    """
    df = read_dataset(spark, "parquet", source, mergeSchema=True)
    missing = [f for f in required or [] if f.name not in df.columns]
    df = df.withColumns({f.name: F.lit(None).cast(f.dataType) for f in missing})
    write_dataset(df, "parquet", destination, mode="overwrite")
    return read_copy(spark, "parquet", destination, df.schema)


def read_copy(spark: SparkSession, fmt: str, destination: str, schema) -> DataFrame:
    """Read a folder this library wrote, with the schema the rows had."""
    f = get_format(fmt)
    if f.name == "custom" and schema is not None and schema.fieldNames() != ["Value"]:
        return read_format(spark, f.name, destination, schema=schema)
    if f.name in ("text", "custom"):
        return read_format(spark, f.name, destination)
    if f.name == "json":
        # The copy holds _corrupt_record as an ordinary field, so another name is given
        # to Spark's own corrupt-record column while reading it back.
        return read_format(spark, f.name, destination, multiline=False, schema=schema,
                           columnNameOfCorruptRecord="_unparsed_copy_line")
    options = {"lineSep": "\n"} if f.name == "csv" else {}
    return read_format(spark, f.name, destination, schema=schema, **options)
