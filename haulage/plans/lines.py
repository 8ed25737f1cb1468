"""Jobs over the text lines of stored objects (``file_lines``).

A line is identified by (object_id, line_no); a repeated row is a re-delivery and counts
once. One object (a shared feed) may hold a large share of all lines, so every job
aggregates with map-side combining (sum, count, min/max over structs) and never groups an
object's lines into one list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.functions.json_lines import (
    canonical_json,
    is_blank,
    is_json_object,
    json_object_map,
    variant_kind,
)
from haulage.functions.paths import nth_segment
from haulage.plans.listing import current_objects, object_versions
from haulage.tables import load_table

LINE_KEY = ["object_id", "line_no"]

# 2^64, for sums of unsigned 64-bit values.
TWO_POW_64 = 18446744073709551616


def distinct_lines(file_lines: DataFrame, columns=("line", "eol")) -> DataFrame:
    """Each (object_id, line_no) once, with the given columns. Repeated rows are identical
    copies, so a distinct over the pruned columns is a hash aggregate on its keys."""
    return file_lines.select(*LINE_KEY, *columns).distinct()


def object_line_counts(file_lines: DataFrame, objects: DataFrame) -> DataFrame:
    """Per object: lines, blank lines (empty or spaces and tabs only) and content bytes
    (UTF-8 line bytes plus line-end bytes), with its bucket and key from the listing."""
    # Repeated rows are identical, so the text shrinks to its size before the shuffle.
    per_object = (distinct_lines(file_lines, [
        F.col("line").rlike("^[ \\t]*$").alias("blank"),
        (F.octet_length("line") + F.octet_length("eol")).alias("bytes")])
        .groupBy("object_id").agg(
            F.count(F.lit(1)).alias("lines"), F.count_if("blank").alias("blank_lines"),
            F.sum("bytes").alias("content_bytes")))
    names = object_versions(objects).select("object_id", "bucket_name", "object_key")
    return (per_object.join(names, "object_id", "left")
            .select("object_id", "bucket_name", "object_key", "lines", "blank_lines",
                    "content_bytes"))


def count_rows_per_object(spark: SparkSession, tables_dir: str) -> DataFrame:
    return object_line_counts(load_table(spark, tables_dir, "file_lines"),
                              load_table(spark, tables_dir, "objects"))


def line_fingerprints(file_lines: DataFrame) -> DataFrame:
    """Per object: line count and an order-independent fingerprint, the sum modulo 2^64 of
    the first 8 bytes (unsigned, big-endian) of each line's SHA-256, as 16 hex digits.

    A sum is associative, so Spark adds partial sums per task before the shuffle.
    """
    head = F.conv(F.substring(F.sha2(F.col("line"), 256), 1, 16), 16, 10).cast("decimal(20,0)")
    total = F.pmod(F.sum("head"), F.expr(f"CAST('{TWO_POW_64}' AS DECIMAL(20,0))"))
    hex_sum = F.lower(F.lpad(F.conv(total.cast("decimal(20,0)").cast("string"), 10, 16), 16, "0"))
    return (distinct_lines(file_lines, [head.alias("head")]).groupBy("object_id")
            .agg(F.count(F.lit(1)).alias("lines"), hex_sum.alias("fingerprint")))


def dataset_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_fingerprints(load_table(spark, tables_dir, "file_lines"))


def _listed_ids(objects: DataFrame, keep) -> DataFrame:
    """object_ids with any listing row matching ``keep``."""
    return objects.where(keep).select("object_id").distinct()


def json_line_health(file_lines: DataFrame, objects: DataFrame) -> DataFrame:
    """Per JSON Lines object of the catalog and swatch areas: blank, good and bad lines and
    the first bad line number."""
    key = F.col("object_key")
    keep = ((key.endswith(".json") | key.endswith(".JSON") | key.endswith(".jsonl")
             | key.endswith(".json.gz"))
            & nth_segment(key, 1).isin("catalog", "swatches"))
    state = (F.when(is_blank("line"), "blank").when(is_json_object("line"), "good").otherwise("bad"))
    # The inner join stays above the projection, so no exchange carries the text.
    lines = (distinct_lines(file_lines, [state.alias("state")])
             .join(_listed_ids(objects, keep), "object_id"))
    blank, good, bad = (F.col("state") == name for name in ("blank", "good", "bad"))
    return lines.groupBy("object_id").agg(
        F.count_if(blank).alias("blank"),
        F.count_if(good).alias("good"),
        F.count_if(bad).alias("bad"),
        F.min(F.when(bad, F.col("line_no"))).alias("first_bad_line"))


def corrupt_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return json_line_health(load_table(spark, tables_dir, "file_lines"),
                            load_table(spark, tables_dir, "objects"))


def catalog_json_lines(file_lines: DataFrame, objects: DataFrame, *, current_only: bool) -> DataFrame:
    """Distinct lines of the catalog JSON Lines objects ('.json' keys whose second segment
    is 'catalog'), from the current objects or from any listed object."""
    key = F.col("object_key")
    keep = key.endswith(".json") & (nth_segment(key, 1) == "catalog")
    listing = current_objects(objects, ["object_id"]) if current_only else objects
    return distinct_lines(file_lines.join(_listed_ids(listing, keep), "object_id", "left_semi"),
                          ["line"])


def exact_line_copies(file_lines: DataFrame, objects: DataFrame) -> DataFrame:
    """One row per distinct trimmed catalog line: copies and the first (object, line)."""
    trimmed = F.regexp_replace("line", "^\\s+|\\s+$", "")
    lines = (catalog_json_lines(file_lines, objects, current_only=False)
             .select(trimmed.alias("line"), "object_id", "line_no")
             .where(F.col("line") != ""))
    return (lines.groupBy("line").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("object_id", "line_no")).alias("first"))
        .select("line", "copies", F.col("first.object_id").alias("first_object_id"),
                F.col("first.line_no").alias("first_line_no")))


def dedupe_exact_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exact_line_copies(load_table(spark, tables_dir, "file_lines"),
                             load_table(spark, tables_dir, "objects"))


def records_repeated_under_new_ids(file_lines: DataFrame, objects: DataFrame) -> DataFrame:
    """Groups of catalog JSON records equal in every field but ``id`` (an absent key equal
    to null, values compared as parsed JSON, key order ignored) that carry two or more
    distinct ids."""
    parsed = (catalog_json_lines(file_lines, objects, current_only=False)
              .select(json_object_map("line").alias("m"))
              .where(F.col("m").isNotNull()))
    rest = F.map_filter("m", lambda k, v: (k != "id") & ~F.is_variant_null(v))
    records = parsed.select(
        canonical_json(rest).alias("record"),
        F.variant_get(F.col("m")["id"], "$", "string").alias("id"),
        F.variant_get(F.col("m")["author"], "$", "string").alias("author"),
        F.variant_get(F.col("m")["name"], "$", "string").alias("name"))
    # Distinct ids per record first, so the id list of a hot record holds each id once.
    per_id = records.groupBy("record", "id").agg(
        F.count(F.lit(1)).alias("n"), F.first("author").alias("author"),
        F.first("name").alias("name"))
    groups = per_id.groupBy("record").agg(
        F.first("author", ignorenulls=True).alias("author"),
        F.first("name", ignorenulls=True).alias("name"),
        F.array_sort(F.collect_list("id")).alias("ids"),
        F.sum("n").alias("lines"))
    return (groups.where(F.size("ids") >= 2)
            .select("author", "name", "ids", F.col("lines").cast("bigint").alias("lines")))


def dedupe_records_ignoring_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records_repeated_under_new_ids(load_table(spark, tables_dir, "file_lines"),
                                          load_table(spark, tables_dir, "objects"))


SWATCH_SCHEMA = ("color string, category string, type string, "
                 "code struct<hex: string, rgba: array<bigint>>, other struct<type: string>")


def flat_swatches(file_lines: DataFrame, objects: DataFrame) -> DataFrame:
    """One row per well-formed swatch record line with nested fields as plain columns."""
    key = F.col("object_key")
    keep = ((key.endswith(".json") | key.endswith(".json.gz"))
            & (nth_segment(key, 1) == "swatches"))
    lines = distinct_lines(file_lines.join(_listed_ids(current_objects(objects, ["object_id"]), keep),
                                           "object_id", "left_semi"), ["line"])
    rec = F.from_json("line", SWATCH_SCHEMA, {"allowSingleQuotes": "true"})
    rgba = F.col("r.code.rgba")
    return (lines.where(is_json_object("line"))
            .select("object_id", "line_no", rec.alias("r"))
            .select("object_id", "line_no",
                    F.col("r.color").alias("color"), F.col("r.category").alias("category"),
                    F.col("r.type").alias("type"), F.col("r.code.hex").alias("hex"),
                    F.get(rgba, 0).alias("r"), F.get(rgba, 1).alias("g"),
                    F.get(rgba, 2).alias("b"), F.get(rgba, 3).alias("a"),
                    F.col("r.other.type").alias("other_type")))


def flatten_nested_swatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flat_swatches(load_table(spark, tables_dir, "file_lines"),
                         load_table(spark, tables_dir, "objects"))


def json_key_report(file_lines: DataFrame, objects: DataFrame) -> DataFrame:
    """Per top-level key of the catalog JSON Lines: files and lines holding it and the
    sorted JSON kinds of its values (at most six, so the kind set stays tiny)."""
    lines = catalog_json_lines(file_lines, objects, current_only=True)
    entries = (lines.select("object_id", "line_no",
                            F.explode(json_object_map("line")).alias("key_name", "value"))
               .select("object_id", "line_no", "key_name",
                       variant_kind(F.col("value")).alias("kind")))
    # Lines are distinct and a parsed map holds each key once, so rows per key are lines.
    return entries.groupBy("key_name").agg(
        F.count_distinct("object_id").alias("files"),
        F.count(F.lit(1)).alias("lines"),
        F.array_join(F.array_sort(F.collect_set("kind")), ",").alias("kinds"))


def json_schema_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return json_key_report(load_table(spark, tables_dir, "file_lines"),
                           load_table(spark, tables_dir, "objects"))


def sample_file_lines(file_lines: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each row of a Parquet table with probability ``fraction``. The draw is a hash of the
    seed and the row's place in its file, so it does not depend on how files are split."""
    place = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    return file_lines.where(F.pmod(place, F.lit(1_000_000)) < fraction * 1_000_000)


def sample_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sample_file_lines(load_table(spark, tables_dir, "file_lines"))
