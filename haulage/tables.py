"""Loading the landing-zone tables: the store listing, file lines, typed records and the
transfer logs. Each table is one Parquet dataset named ``<name>.parquet`` in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
