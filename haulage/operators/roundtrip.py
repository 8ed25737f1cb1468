"""Round trips: write a table in one format to a new folder and read it back.

Each job proves a sink and its scan keep every value: nulls, empty strings, padded and
multi-line text, decimals, dates, microsecond timestamps, binary and nested columns. The
output folder is a new folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.operators.sinks import (
    write_avro,
    write_csv,
    write_custom,
    write_json,
    write_orc,
    write_parquet,
    write_text,
)
from haulage.scratch import scratch_folder
from haulage.sources.files import (
    read_avro,
    read_csv,
    read_custom,
    read_json,
    read_orc,
    read_parquet,
    read_text,
)
from haulage.tables import load_table

# The catalog columns written by the custom-format job, in output order.
CUSTOM_COLUMNS = ["object_id", "id", "name", "author", "series_t", "sequence_i", "pages_i",
                  "in_stock", "published", "updated_at"]


def csv_round_trip(df: DataFrame, folder: str) -> DataFrame:
    write_csv(df, folder)
    # The writer ends records with LF; naming it keeps CR and CRLF inside quoted values.
    return read_csv(df.sparkSession, folder, schema=df.schema, lineSep="\n")


def json_round_trip(df: DataFrame, folder: str) -> DataFrame:
    write_json(df, folder)
    return read_json(df.sparkSession, folder, schema=df.schema)


def parquet_round_trip(df: DataFrame, folder: str) -> DataFrame:
    write_parquet(df, folder)
    return read_parquet(df.sparkSession, folder)


def orc_round_trip(df: DataFrame, folder: str) -> DataFrame:
    write_orc(df, folder)
    return read_orc(df.sparkSession, folder)


def avro_round_trip(df: DataFrame, folder: str) -> DataFrame:
    write_avro(df, folder)
    return read_avro(df.sparkSession, folder)


def text_round_trip(df: DataFrame, folder: str) -> DataFrame:
    write_text(df, folder)
    return read_text(df.sparkSession, folder)


def custom_round_trip(df: DataFrame, folder: str) -> DataFrame:
    write_custom(df, folder)
    return read_custom(df.sparkSession, folder)


def partitioned_by_day(df: DataFrame, folder: str, time_column: str = "started_at") -> DataFrame:
    """Write ``df`` as Parquet under one day=YYYY-MM-DD folder per date of
    ``time_column`` and read the tree back with ``day`` discovered as a date column."""
    with_day = df.withColumn("day", F.to_date(time_column))
    # Each day's folder gets files from few tasks, and Spark may split a large day.
    with_day.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def write_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run log through headerless CSV and back, with its own schema."""
    return csv_round_trip(load_table(spark, tables_dir, "transfer_runs"),
                          scratch_folder(spark, "csv"))


def write_json_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request log through JSON Lines and back, with its own schema."""
    return json_round_trip(load_table(spark, tables_dir, "transfer_requests"),
                           scratch_folder(spark, "json"))


def write_parquet_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parquet_round_trip(load_table(spark, tables_dir, "catalog_records"),
                              scratch_folder(spark, "parquet"))


def write_orc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orc_round_trip(load_table(spark, tables_dir, "catalog_records"),
                          scratch_folder(spark, "orc"))


def write_avro_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return avro_round_trip(load_table(spark, tables_dir, "catalog_records"),
                           scratch_folder(spark, "avro"))


def write_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct line of the line table through text files and back."""
    lines = (load_table(spark, tables_dir, "file_lines")
             .select("object_id", "line_no", "line").distinct().select("line"))
    return text_round_trip(lines, scratch_folder(spark, "text"))


def write_custom_delimited_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = load_table(spark, tables_dir, "catalog_records").select(*CUSTOM_COLUMNS)
    return custom_round_trip(records, scratch_folder(spark, "custom"))


def write_partitioned_by_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return partitioned_by_day(load_table(spark, tables_dir, "transfer_runs"),
                              scratch_folder(spark, "runs-by-day"))
