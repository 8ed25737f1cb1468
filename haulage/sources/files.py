"""Readers for every supported format.

Each reader takes a path or a list of paths (files, folders or globs) and returns a lazy
DataFrame; nothing is collected. Options default to a faithful reading of the data:

* CSV is read headerless, multi-line, RFC 4180 quoting (a doubled quote is one quote),
  without trimming, with an unquoted empty field as null and a quoted empty field as ''.
* JSON Lines is the default JSON shape; ``multiline=True`` reads one JSON value per file.
  Malformed input is kept in ``_corrupt_record`` (Spark's permissive mode).
* Text and the custom format give one row per line; LF, CRLF and a bare CR end a line.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import itemgetter
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulage.formats import AVRO_SOURCE, get_format
from haulage.functions.delimited import parse_delimited
from haulage.functions.json_lines import is_blank

Paths = str | Sequence[str]

# An unquoted empty CSV field reads as null, a quoted empty field as ''. Spark compares
# every field against ``nullValue`` after unquoting, so the null marker must be a string
# that never occurs in text: the NUL character.
CSV_NULL_MARKER = "\u0000"

# Microsecond timestamp patterns for the text formats, so values survive a round trip.
TIMESTAMP_NTZ_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
TIMESTAMP_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

CSV_READ_OPTIONS = {
    "header": "false",
    "multiLine": "true",
    "escape": '"',
    "nullValue": CSV_NULL_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_NTZ_PATTERN,
    "timestampFormat": TIMESTAMP_PATTERN,
}

JSON_READ_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "timestampNTZFormat": TIMESTAMP_NTZ_PATTERN,
    "timestampFormat": TIMESTAMP_PATTERN,
}

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING = Lock()
_BEFORE: list[str] = []  # the session's own value, once for each reader at work


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Meanwhile, many paths are listed by a few tasks per core.

    Spark would start a task for each path, up to 10,000, and that takes far longer than the listing.
    """
    with _LISTING:
        _BEFORE.append(_BEFORE[0] if _BEFORE else spark.conf.get(LISTING_TASKS))
        spark.conf.set(LISTING_TASKS, min(int(_BEFORE[0]), 4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        with _LISTING:
            before = _BEFORE.pop()
            if not _BEFORE:
                spark.conf.set(LISTING_TASKS, before)


def file_path_column() -> Column:
    """The path of the file a row was read from, with URI escapes undone ('+' is kept)."""
    raw = F.col("_metadata.file_path")
    return F.url_decode(F.replace(raw, F.lit("+"), F.lit("%2B")))


def _with_path(df: DataFrame, with_path: bool) -> DataFrame:
    return df.withColumn("path", file_path_column()) if with_path else df


def _as_list(paths: Paths) -> list[str]:
    if isinstance(paths, str):
        return [paths]
    out = list(paths)
    if not out:
        raise ValueError("no input paths given")
    return out


def _reader(spark: SparkSession, schema: StructType | str | None, options: dict):
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.options(**{k: str(v) if isinstance(v, bool) else v for k, v in options.items()})


def _scan(spark: SparkSession, source: str, paths: list[str], schema: StructType | str | None,
          options: dict) -> DataFrame:
    with few_listing_tasks(spark):
        return _reader(spark, schema, options).format(source).load(paths)


def _line_ends(spark: SparkSession, paths: list[str]) -> dict[str, list[str]]:
    """The files of ``paths`` by their line end, if some file's is not LF; else nothing."""
    lines = _scan(spark, "text", paths, None, {"lineSep": "\n"})
    if not lines.agg(F.bool_or(F.contains("value", F.lit("\r")))).first()[0]:
        return {}
    value, returns = F.col("value"), F.length("value") - F.length(F.replace("value", F.lit("\r")))
    per_file = (lines.select(file_path_column().alias("path"), F.col("_metadata.file_size").alias("size"),
                             F.octet_length("value").alias("bytes"), returns.alias("returns"),
                             value.endswith("\r").cast("long").alias("last"))
                .groupBy("path", "size").agg(F.count(F.lit(1)).alias("lines"), F.sum("bytes").alias("bytes"),
                                             F.sum("returns").alias("returns"), F.sum("last").alias("last")))
    # A file of bare CRs does not end in LF. The size of a compressed file does not tell.
    ends_in_lf = ~F.col("path").endswith(".gz") & (F.col("size") > F.col("bytes") + F.col("lines") - 1)
    bare = ~ends_in_lf & ((F.col("returns") - F.col("last") >= F.col("lines"))
                          | ~F.col("path").endswith(".gz") & (F.col("lines") == 1) & (F.col("last") == 1))
    end = F.when(bare, "\r").when(2 * F.col("last") > F.col("lines"), "\r\n").otherwise("\n")
    files = {row.end: sorted(row.paths) for row in
             per_file.groupBy(end.alias("end")).agg(F.collect_list("path").alias("paths")).collect()}
    return files if set(files) != {"\n"} else {}


def read_csv(spark: SparkSession, paths: Paths, *, multiline: bool = True,
             schema: StructType | str | None = None, with_path: bool = False,
             **options) -> DataFrame:
    """Headerless CSV; without a schema the columns are _c0.._cN, all strings.

    Line breaks inside quoted values stay as they are. The reader takes one line end for all files, so
    unless ``lineSep`` names it, a first pass finds out which files end lines in CRLF or CR.
    """
    opts = {**CSV_READ_OPTIONS, "multiLine": str(multiline).lower(), **options}
    paths = _as_list(paths)
    ends = _line_ends(spark, paths) if multiline and "lineSep" not in options else {}
    if not ends:
        if multiline:
            opts.setdefault("lineSep", "\n")
        return _with_path(_scan(spark, "csv", paths, schema, opts), with_path)
    schema = schema or _scan(spark, "csv", paths, None, opts).schema
    return reduce(DataFrame.unionByName, (
        _with_path(_scan(spark, "csv", files, schema, {**opts, "lineSep": end}), with_path)
        for end, files in sorted(ends.items())))


def _document_schema(spark: SparkSession, paths: list[str], options: dict) -> StructType | None:
    """The schema of files that hold one JSON value each, or None if their text is not all UTF-8.

    Spark infers it from such files in a few tasks, whose time grows with the square of their number.
    The same inference over texts is spread like any other scan.
    """
    texts = read_text(spark, paths, **{**options, "wholetext": "true"}).select("value")
    if not texts.where(~F.is_valid_utf8("value")).isEmpty():
        return None
    return _reader(spark, None, options).json(texts.rdd.map(itemgetter(0))).schema


def read_json(spark: SparkSession, paths: Paths, *, multiline: bool = False,
              schema: StructType | str | None = None, with_path: bool = False,
              **options) -> DataFrame:
    """JSON Lines by default; ``multiline=True`` reads one JSON value per file, where an
    object is one row and a top-level array one row per element."""
    opts = {**JSON_READ_OPTIONS, "multiLine": str(multiline).lower(), **options}
    paths = _as_list(paths)
    inferred = _document_schema(spark, paths, opts) if multiline and schema is None and "encoding" not in opts else None
    df = _scan(spark, "json", paths, inferred or schema, opts)
    corrupt = opts["columnNameOfCorruptRecord"]
    if schema is None and df.columns == [corrupt]:
        # Nothing parsed, so every record is corrupt. Spark refuses queries that read only
        # the corrupt-record column from raw files; the same rows come from a text scan.
        text = read_text(spark, paths, with_path=with_path, wholetext=str(multiline).lower())
        keep = ["path"] if with_path else []
        return (text.where(~is_blank("value"))
                .select(F.col("value").alias(corrupt), *keep))
    return _with_path(df, with_path)


def read_parquet(spark: SparkSession, paths: Paths, *, schema=None, with_path: bool = False,
                 **options) -> DataFrame:
    return _with_path(_scan(spark, "parquet", _as_list(paths), schema, options), with_path)


def read_orc(spark: SparkSession, paths: Paths, *, schema=None, with_path: bool = False,
             **options) -> DataFrame:
    return _with_path(_scan(spark, "orc", _as_list(paths), schema, options), with_path)


def read_avro(spark: SparkSession, paths: Paths, *, schema=None, with_path: bool = False,
              **options) -> DataFrame:
    return _with_path(_scan(spark, AVRO_SOURCE, _as_list(paths), schema, options), with_path)


def read_text(spark: SparkSession, paths: Paths, *, with_path: bool = False,
              **options) -> DataFrame:
    """One ``value`` row per line; LF, CRLF and a bare CR end a line; blank lines are
    kept as ''."""
    return _with_path(_scan(spark, "text", _as_list(paths), None, options), with_path)


def read_custom(spark: SparkSession, paths: Paths, *, schema: StructType | str | None = None,
                with_path: bool = False, **options) -> DataFrame:
    """The custom line format.

    Without a schema: one ``Value`` row per line, nothing split. With a schema: each line
    is split at '|' into at most as many fields as the schema has (the last keeps later
    pipes); a missing field or the token ``\\N`` is null and a field that does not convert
    to its column's type is null.
    """
    lines = read_text(spark, paths, with_path=with_path, **options)
    extra = ["path"] if with_path else []
    if schema is None:
        return lines.select(F.col("value").alias("Value"), *extra)
    return parse_delimited(lines, "value", schema, keep=extra)


def read_format(spark: SparkSession, fmt: str, paths: Paths, *, multiline: bool | None = None,
                schema: StructType | str | None = None, with_path: bool = False,
                **options) -> DataFrame:
    """Read ``paths`` in the named format (case-insensitive). ``multiline`` None means the
    format's default: on for CSV, off for JSON."""
    f = get_format(fmt)
    kw = {"with_path": with_path, **options}
    if f.name == "csv":
        return read_csv(spark, paths, multiline=True if multiline is None else multiline,
                        schema=schema, **kw)
    if f.name == "json":
        return read_json(spark, paths, multiline=bool(multiline), schema=schema, **kw)
    if f.name == "parquet":
        return read_parquet(spark, paths, schema=schema, **kw)
    if f.name == "orc":
        return read_orc(spark, paths, schema=schema, **kw)
    if f.name == "avro":
        return read_avro(spark, paths, schema=schema, **kw)
    if f.name == "text":
        return read_text(spark, paths, **kw)
    return read_custom(spark, paths, schema=schema, **kw)
