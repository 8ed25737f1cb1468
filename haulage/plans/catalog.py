"""Jobs over typed catalog records held in columnar files (``catalog_records``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from haulage.plans.listing import current_objects
from haulage.tables import load_table


def comparable(df: DataFrame, column: str) -> Column:
    """A value usable for grouping and distinct: maps become their entries sorted by key
    (Spark cannot compare maps); other types compare as they are."""
    c = F.col(f"`{column}`")
    if isinstance(df.schema[column].dataType, MapType):
        return F.array_sort(F.map_entries(c))
    return c


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, nulls and distinct non-null values, in one pass over the data."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, name in enumerate(df.columns):
        aggs.append(F.count_if(F.col(f"`{name}`").isNull()).alias(f"_n{i}"))
        aggs.append(F.count_distinct(comparable(df, name)).alias(f"_d{i}"))
    one = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(f"_n{i}").alias("nulls"),
                              F.col(f"_d{i}").alias("distinct_values"))
                     for i, name in enumerate(df.columns)])
    return (one.select("_rows", F.inline(rows))
            .select("column_name", F.col("_rows").alias("rows"), "nulls", "distinct_values"))


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return null_profile(load_table(spark, tables_dir, "catalog_records"))


def distinct_ids_per_genre(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per genre: an estimate of distinct ids (HyperLogLog++, relative standard deviation
    ``rsd``, fixed memory per group whatever its size) and the exact row count."""
    return records.groupBy("genre_s").agg(
        F.approx_count_distinct("id", rsd).alias("distinct_ids"),
        F.count(F.lit(1)).alias("rows"))


def approx_distinct_ids_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_ids_per_genre(load_table(spark, tables_dir, "catalog_records"))


COLUMNAR_SUFFIXES = (".parquet", ".orc", ".avro")


def _columnar(key: Column, suffixes) -> Column:
    keep = F.lit(False)
    for s in suffixes:
        keep = keep | key.endswith(s)
    return keep


def records_of(records: DataFrame, objects: DataFrame, bucket: str,
               suffixes: tuple[str, ...] = COLUMNAR_SUFFIXES) -> DataFrame:
    """Catalog rows, without object_id, of the current objects of ``bucket`` whose key
    ends in one of ``suffixes``."""
    ids = (current_objects(objects, ["object_id"])
           .where((F.col("bucket_name") == bucket) & _columnar(F.col("object_key"), suffixes))
           .select("object_id"))
    return records.join(ids, "object_id", "left_semi").drop("object_id")


def multiset_difference(source: DataFrame, target: DataFrame) -> DataFrame:
    """Rows whose count differs between ``source`` and ``target``: side 'missing' (more
    in source) or 'extra' (more in target) with the difference n. Nulls equal nulls and
    maps compare by their entries. One aggregation over the union, no join."""
    tagged = (source.withColumn("_in_source", F.lit(True))
              .unionByName(target.withColumn("_in_source", F.lit(False))))
    return tagged_difference(tagged, "_in_source")


def tagged_difference(rows: DataFrame, in_source: str) -> DataFrame:
    """``multiset_difference`` over one DataFrame whose boolean column ``in_source`` tells
    the two sides apart."""
    cols = [c for c in rows.columns if c != in_source]
    maps = {c for c in cols if isinstance(rows.schema[c].dataType, MapType)}
    side = F.col(in_source)
    tagged = rows.select(*[comparable(rows, c).alias(c) for c in cols],
                         side.cast("int").alias("_s"), (~side).cast("int").alias("_t"))
    counts = tagged.groupBy(*cols).agg(F.sum("_s").alias("s"), F.sum("_t").alias("t"))
    diff = counts.where(F.col("s") != F.col("t"))
    restored = [F.map_from_entries(F.col(f"`{c}`")).alias(c) if c in maps else F.col(f"`{c}`")
                for c in cols]
    return diff.select(
        F.when(F.col("s") > F.col("t"), "missing").otherwise("extra").alias("side"),
        F.abs(F.col("s") - F.col("t")).cast("bigint").alias("n"), *restored)


def copies_difference(records: DataFrame, objects: DataFrame, source_bucket: str,
                      target_bucket: str) -> DataFrame:
    """Multiset difference between the columnar catalog files of two buckets: one scan of
    the records, one join to the current objects of both buckets, one aggregation."""
    ids = (current_objects(objects, ["object_id"])
           .where(F.col("bucket_name").isin(source_bucket, target_bucket)
                  & _columnar(F.col("object_key"), COLUMNAR_SUFFIXES))
           .select("object_id", (F.col("bucket_name") == source_bucket).alias("_in_source")))
    return tagged_difference(records.join(ids, "object_id").drop("object_id"), "_in_source")


def verify_copy_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return copies_difference(load_table(spark, tables_dir, "catalog_records"),
                             load_table(spark, tables_dir, "objects"), "landing", "archive")
