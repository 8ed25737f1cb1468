"""Inspection: a dataset's schema as rows and an ordered preview."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def schema_rows(schema: StructType, prefix: str = "") -> list[tuple[str, str, bool]]:
    """(path, type, nullable) for every field at every depth: struct children as
    parent.child, array elements get no row of their own."""
    rows = []
    for field in schema.fields:
        path = f"{prefix}{field.name}"
        rows.append((path, field.dataType.simpleString(), field.nullable))
        if isinstance(field.dataType, StructType):
            rows.extend(schema_rows(field.dataType, path + "."))
    return rows


def describe_schema(df: DataFrame) -> DataFrame:
    """The schema of ``df`` as a small DataFrame of (path, type, nullable).

    Only the schema travels: for file sources it is what Spark's inference job found over
    the data, and the result has one row per field, whatever the data size.
    """
    spark = df.sparkSession
    return spark.createDataFrame(schema_rows(df.schema),
                                 "path string, type string, nullable boolean")


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order_by`` order when given (a top-n sort that keeps
    only n rows per task), else in scan order."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)
