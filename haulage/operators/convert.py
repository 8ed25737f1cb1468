"""Format conversion: text datasets of catalog records to typed tables.

A copy keeps the format; a conversion reads one format, types the values with column
expressions and writes another (Parquet by default), replacing the destination.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulage.functions.json_lines import JSON_PARSE_OPTIONS, is_json_object
from haulage.operators.sinks import write_csv, write_dataset
from haulage.sources.files import read_csv, read_format

# The catalog record fields, in the order of the catalog CSV header.
CATALOG_FIELDS = ["id", "cat", "name", "author", "series_t", "sequence_i", "genre_s",
                  "inStock", "price", "pages_i"]

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _trim_spaces(c: Column) -> Column:
    return F.trim(c, F.lit(" "))


def integer_of_text(c: Column) -> Column:
    """An integer literal (leading zeros allowed, surrounding spaces ignored), else null."""
    t = _trim_spaces(c)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def decimal_of_text(c: Column) -> Column:
    """A plain decimal number (surrounding spaces ignored), else null."""
    t = _trim_spaces(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def boolean_of_text(c: Column) -> Column:
    t = F.lower(_trim_spaces(c))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


def is_header(columns: list[Column], header: list[str]) -> Column:
    cond = F.lit(True)
    for c, h in zip(columns, header):
        cond = cond & F.coalesce(c == F.lit(h), F.lit(False))
    return cond


def catalog_from_csv_fields(df: DataFrame) -> DataFrame:
    """Type headerless catalog CSV rows (string columns in header order): header records
    are dropped; numbers and booleans are converted, anything else becomes null."""
    cols = [F.col(c) for c in df.columns[:len(CATALOG_FIELDS)]]
    named = dict(zip(CATALOG_FIELDS, cols))
    return df.where(~is_header(cols, CATALOG_FIELDS)).select(
        named["id"].alias("id"), named["cat"].alias("cat"), named["name"].alias("name"),
        named["author"].alias("author"), named["series_t"].alias("series_t"),
        integer_of_text(named["sequence_i"]).alias("sequence_i"),
        named["genre_s"].alias("genre_s"),
        boolean_of_text(named["inStock"]).alias("in_stock"),
        decimal_of_text(named["price"]).alias("price"),
        integer_of_text(named["pages_i"]).alias("pages_i"))


CATALOG_JSON_SCHEMA = (
    "id string, cat string, name string, author string, series_t string, sequence_i variant, "
    "genre_s string, inStock variant, price variant, pages_i variant, notes_t string, "
    "tags array<string>")


def _json_integer(v: Column) -> Column:
    return F.when(F.schema_of_variant(v) == "BIGINT", F.try_variant_get(v, "$", "bigint"))


def _json_price(v: Column) -> Column:
    kind = F.schema_of_variant(v)
    as_text = F.try_variant_get(v, "$", "string")
    return (F.when(kind == "STRING", F.when(as_text.rlike(DECIMAL_TEXT), as_text.try_cast("double")))
            .when(kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL"),
                  F.try_variant_get(v, "$", "double")))


def catalog_from_json_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Type catalog JSON Lines: one row per line that is one JSON object; malformed and
    blank lines give none. Text prices that are decimal numbers become numbers; integer
    columns take only JSON integers; inStock becomes in_stock."""
    good = lines.where(is_json_object(column))
    r = F.from_json(F.col(column), CATALOG_JSON_SCHEMA, JSON_PARSE_OPTIONS).alias("r")
    return good.select(r).select(
        "r.id", "r.cat", "r.name", "r.author", "r.series_t",
        _json_integer(F.col("r.sequence_i")).alias("sequence_i"), "r.genre_s",
        F.when(F.schema_of_variant("r.inStock") == "BOOLEAN",
               F.try_variant_get("r.inStock", "$", "boolean")).alias("in_stock"),
        _json_price(F.col("r.price")).alias("price"),
        _json_integer(F.col("r.pages_i")).alias("pages_i"), "r.notes_t", "r.tags")


def numbered_tokens(lines: DataFrame, column: str = "Value") -> DataFrame:
    """'<integer>,<token>' lines: n is the integer before the first comma (null when it is
    not one or there is no comma), token the rest after it (null without a comma). Empty
    lines give no row."""
    v = F.col(column)
    has_comma = F.instr(v, ",") > 0
    before = F.substring_index(v, ",", 1)
    after = F.substr(v, F.instr(v, ",") + 1)
    return lines.where(v != "").select(
        F.when(has_comma, F.when(before.rlike(INTEGER_TEXT), before.try_cast("bigint")))
        .alias("n"),
        F.when(has_comma, after).alias("token"))


def convert_to(df: DataFrame, destination: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` in ``fmt`` to ``destination``, replacing it, and read it back."""
    write_dataset(df, fmt, destination, mode="overwrite")
    return read_format(df.sparkSession, fmt, destination)


def merge_with_single_header(records: DataFrame, header: list[str], destination: str) -> DataFrame:
    """Write headerless CSV records, dropping every record equal to ``header``, as one CSV
    dataset whose files each start with the header once; read it back by that header (all
    strings)."""
    cols = [F.col(c) for c in records.columns[:len(header)]]
    kept = records.where(~is_header(cols, header)).select(
        *[c.alias(h) for c, h in zip(cols, header)])
    write_csv(kept, destination, header="true")
    schema = ", ".join(f"`{h}` string" for h in header)
    return read_csv(records.sparkSession, destination, schema=schema, header="true",
                    lineSep="\n")
