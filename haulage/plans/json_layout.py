"""How a stored JSON file is laid out: one record per line, or one document over many lines.

Reading a file with the wrong setting loses records without an error: with multiline on, all
lines after the first record are ignored; with it off, a document over many lines gives none.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.functions.json_lines import is_blank
from haulage.functions.json_outline import joined_outline, objects_in_first_value, outline_of_text
from haulage.functions.paths import has_hidden_segment, last_segment
from haulage.plans.lines import distinct_lines
from haulage.plans.listing import current_objects
from haulage.tables import load_table

# Outlines joined in one step. Two steps by line number bring a billion lines down to a thousand outlines.
FAN_IN = 1000


def _on_texts(function: Callable[[str], object], result: str) -> Callable[..., Column]:
    """A function of one text as a column function that works on Arrow batches."""
    def batch(texts: pd.Series) -> pd.Series:
        return texts.map(function)
    return F.pandas_udf(batch, result)


def json_record_counts(file_lines: DataFrame, objects: DataFrame) -> DataFrame:
    """Per current, visible JSON file with content: the records found with multiline on (``rows_on``)
    and off (``rows_off``), and which setting finds more (``multiline``, null if both find as many).

    Each line shrinks to an outline where it is read. Outlines are then joined in line order,
    ``FAN_IN`` neighbours at a time, so a very large file is spread over tasks like many small ones.
    """
    outline = _on_texts(outline_of_text, "string")
    join = _on_texts(joined_outline, "string")
    records = _on_texts(objects_in_first_value, "bigint")
    key = F.col("object_key")
    files = (current_objects(objects, ["object_id"])
             .where(F.contains(F.lower(last_segment(key)), F.lit(".json")) & ~has_hidden_segment(key))
             .select("object_id"))
    rows = distinct_lines(file_lines.join(files, "object_id", "left_semi"),
                          [outline("line").alias("outline"), (~is_blank("line")).alias("filled")])
    part = rows.select("object_id", F.col("line_no").alias("place"), "outline", "filled",
                       (F.col("outline") == "o").cast("bigint").alias("rows_off"))
    in_order = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "outline"))),
                                        lambda piece: piece["outline"]), " ")
    for step in (F.floor(F.col("place") / FAN_IN), F.floor(F.col("place") / FAN_IN), F.lit(0).cast("bigint")):
        part = (part.withColumn("next", step).groupBy("object_id", "next")
                .agg(in_order.alias("outlines"), F.bool_or("filled").alias("filled"),
                     F.sum("rows_off").alias("rows_off"))
                .select("object_id", F.col("next").alias("place"), join("outlines").alias("outline"),
                        "filled", "rows_off"))
    on, off = F.col("rows_on"), F.col("rows_off")
    return (part.where("filled")
            .select("object_id", records("outline").alias("rows_on"), "rows_off")
            .withColumn("multiline", F.when(on != off, on > off)))


def json_multiline_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return json_record_counts(load_table(spark, tables_dir, "file_lines"),
                              load_table(spark, tables_dir, "objects"))
