"""Sinks for every supported format, and the guarded write used by the copy job.

Writers keep values intact on a round trip with the matching reader:

* CSV: no header, RFC 4180 quoting (a quote inside a value is doubled), no trimming of
  leading or trailing blanks, a null as an unquoted empty field and '' as ``""``, and
  microsecond timestamps;
* JSON: one object per line (JSON Lines), null fields omitted, microsecond timestamps;
* text: exactly one string column, one line per row;
* custom: any table as '|'-joined text lines with nulls as ``\\N`` (no quoting).

``write_dataset`` adds the checks a copy needs before it replaces anything: a destination
that is an existing file is refused, a destination at or above a file the rows are read
from is refused (overwriting it would delete the input first), and an optional backup of
the old destination is written -- and must succeed -- before the overwrite starts.
"""

from __future__ import annotations

import logging
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from haulage.formats import AVRO_SOURCE, get_format
from haulage.functions.delimited import to_delimited
from haulage.sources.files import TIMESTAMP_NTZ_PATTERN, TIMESTAMP_PATTERN

log = logging.getLogger(__name__)

CSV_WRITE_OPTIONS = {
    "header": "false",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_NTZ_PATTERN,
    "timestampFormat": TIMESTAMP_PATTERN,
}

JSON_WRITE_OPTIONS = {
    "timestampNTZFormat": TIMESTAMP_NTZ_PATTERN,
    "timestampFormat": TIMESTAMP_PATTERN,
}

SAVE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")


class DestinationIsFileError(FileExistsError):
    """The destination is an existing file, not a folder."""


class OverlapError(ValueError):
    """The destination (or backup) is at or above a file being read."""


class BackupError(RuntimeError):
    """The old destination could not be backed up; nothing was overwritten."""


def _writer(df: DataFrame, mode: str, options: dict):
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}")
    return df.write.mode(mode).options(**options)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", **options) -> None:
    _writer(df, mode, {**CSV_WRITE_OPTIONS, **options}).csv(path)


def write_json(df: DataFrame, path: str, mode: str = "overwrite", **options) -> None:
    _writer(df, mode, {**JSON_WRITE_OPTIONS, **options}).json(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", **options) -> None:
    _writer(df, mode, options).parquet(path)


def write_orc(df: DataFrame, path: str, mode: str = "overwrite", **options) -> None:
    _writer(df, mode, options).orc(path)


def write_avro(df: DataFrame, path: str, mode: str = "overwrite", **options) -> None:
    _writer(df, mode, options).format(AVRO_SOURCE).save(path)


def write_text(df: DataFrame, path: str, mode: str = "overwrite", **options) -> None:
    """Write a single string column, one line per row, each ending in LF."""
    fields = df.schema.fields
    if len(fields) != 1 or not isinstance(fields[0].dataType, StringType):
        raise TypeError("text output needs exactly one string column, got "
                        + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields))
    _writer(df, mode, options).text(path)


def write_custom(df: DataFrame, path: str, mode: str = "overwrite", **options) -> None:
    """Write any table in the custom format: one '|'-joined line per row, nulls as \\N."""
    _writer(to_delimited(df, name="value"), mode, options).text(path)


WRITERS = {
    "csv": write_csv, "json": write_json, "parquet": write_parquet, "orc": write_orc,
    "avro": write_avro, "text": write_text, "custom": write_custom,
}


def write_format(df: DataFrame, fmt: str, path: str, mode: str = "overwrite", **options) -> None:
    WRITERS[get_format(fmt).name](df, path, mode, **options)


# --- checks before replacing a destination ------------------------------------------------

def _qualify(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(p)


def _norm(uri: str) -> str:
    return uri.rstrip("/")


def _at_or_under(inner: str, outer: str) -> bool:
    inner, outer = _norm(inner), _norm(outer)
    return inner == outer or inner.startswith(outer + "/")


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, q = _qualify(spark, path)
    return bool(fs.exists(q))


def _uri_text(path: str) -> str:
    """A qualified path in one spelling: URI escapes undone, 'file:///a' as 'file:/a'."""
    return unquote(path).replace("file:///", "file:/", 1)


def check_destination(spark: SparkSession, path: str, input_files: list[str]) -> None:
    """Refuse a destination that is an existing file or that is at or above an input.

    ``input_files`` are the qualified paths Spark reports for a scan (``inputFiles()``), so
    they are compared as text, with no file-system call per input file."""
    fs, q = _qualify(spark, path)
    if fs.exists(q) and fs.getFileStatus(q).isFile():
        raise DestinationIsFileError(f"destination {path} is an existing file")
    dest = _uri_text(q.toString())
    for f in input_files:
        if _at_or_under(_uri_text(f), dest):
            raise OverlapError(f"destination {path} holds input file {f}")


def write_dataset(df: DataFrame, fmt: str, path: str, *, mode: str = "overwrite",
                  backup_path: str | None = None, backup_schema=None, **options) -> None:
    """Write ``df`` in ``fmt`` to ``path`` after the destination checks.

    With ``backup_path``, an existing destination's rows are first copied to the backup
    folder in the same format; if that fails the destination is left untouched. A backup
    path at or under the destination, inside a source folder, or above an input file is
    refused.
    """
    spark = df.sparkSession
    inputs = list(df.inputFiles())
    check_destination(spark, path, inputs)
    if backup_path is not None:
        _, bq = _qualify(spark, backup_path)
        _, dq = _qualify(spark, path)
        if _at_or_under(bq.toString(), dq.toString()):
            raise OverlapError(f"backup {backup_path} is at or under destination {path}")
        backup = _uri_text(bq.toString())
        for f in inputs:
            if _at_or_under(backup, _uri_text(f).rsplit("/", 1)[0]):
                raise OverlapError(f"backup {backup_path} is inside the source folder of {f}")
        check_destination(spark, backup_path, inputs)
        if path_exists(spark, path):
            backup_dataset(spark, fmt, path, backup_path, schema=backup_schema)
    write_format(df, fmt, path, mode, **options)


def backup_dataset(spark: SparkSession, fmt: str, path: str, backup_path: str,
                   schema=None) -> None:
    """Copy the rows at ``path`` to ``backup_path`` in the same format (a distributed copy,
    not a download to the driver). Raises BackupError when it cannot be completed."""
    from haulage.sources.files import read_format
    try:
        old = read_format(spark, fmt, path, schema=schema)
        write_format(old, fmt, backup_path, "overwrite")
    except Exception as exc:  # any failure stops the overwrite that would follow
        raise BackupError(f"could not back up {path} to {backup_path}: {exc}") from exc
    log.info("backed up %s to %s", path, backup_path)
