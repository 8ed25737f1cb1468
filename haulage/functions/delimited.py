"""The custom delimited line format: one line per row, values joined by '|'.

Values are rendered with Spark's string cast (integers in decimal, booleans as
true/false, dates as YYYY-MM-DD, timestamps as 'YYYY-MM-DD HH:MM:SS' with up to six
fraction digits and trailing zeros dropped). A null becomes the token ``\\N``. There is no
quoting or escaping, so a separator inside a value shifts the later fields on reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, StringType, StructType

from haulage.formats import CUSTOM_SEPARATOR, NULL_TOKEN


def delimited_line(columns: list[Column | str], sep: str = CUSTOM_SEPARATOR,
                   null_token: str = NULL_TOKEN) -> Column:
    """One text line from the given columns; nulls become ``null_token``.

    ``concat_ws`` alone would skip nulls and shift later fields, so every value is
    coalesced to the token first.
    """
    parts = [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"),
                        F.lit(null_token)) for c in columns]
    return F.concat_ws(sep, *parts)


def to_delimited(df: DataFrame, sep: str = CUSTOM_SEPARATOR, null_token: str = NULL_TOKEN,
                 name: str = "line") -> DataFrame:
    """Turn each row into one line of its values, in column order."""
    return df.select(delimited_line([F.col(f"`{c}`") for c in df.columns], sep, null_token)
                     .alias(name))


def _field_value(raw: Column, data_type) -> Column:
    value = F.when(raw == F.lit(NULL_TOKEN), F.lit(None)).otherwise(raw)
    if isinstance(data_type, StringType):
        return value
    if isinstance(data_type, BooleanType):
        low = F.lower(value)
        return (F.when(low == "true", F.lit(True))
                .when(low == "false", F.lit(False))
                .otherwise(F.lit(None).cast("boolean")))
    return value.try_cast(data_type)


def parse_delimited(df: DataFrame, column: str, schema: StructType | str,
                    sep: str = CUSTOM_SEPARATOR, keep: list[str] | None = None) -> DataFrame:
    """Split ``column`` into the fields of ``schema``.

    The line is split into at most ``len(schema)`` parts, so the last field keeps any later
    separators. Missing fields and ``\\N`` are null; a value that is not a valid literal of
    its column's type is null; booleans accept 'true' and 'false' in any case.
    """
    if isinstance(schema, str):
        schema = DataType.fromDDL(schema)
    n = len(schema.fields)
    parts = F.split(F.col(column), "\\" + sep if sep in ".|()[]{}^$*+?\\" else sep, n)
    return df.select(*[
        _field_value(F.get(parts, i), field.dataType).alias(field.name)
        for i, field in enumerate(schema.fields)
    ], *(keep or []))
