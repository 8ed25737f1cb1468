"""From raw documents to packed training sequences, in four stages.

Each stage takes the session, the documents its predecessor kept and the folder of the tables.
All but the last return the documents that go on, with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.llm.decontamination import benchmark_spans
from haulage.llm.language_id import UNKNOWN, fit_languages, identify_languages
from haulage.llm.near_duplicates import near_duplicates
from haulage.llm.packing import default_tokenizer, pack_documents
from haulage.scratch import scratch_folder
from haulage.tables import load_table

#: Documents so similar, in percent, are copies of one another.
COPY_PERCENT = 80
_ROW = "_row_key"


def _with_row_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a key for every row, as ids can be missing or repeated. They are written once,
    so that each later read finds the same keys."""
    path = scratch_folder(spark, "keyed-documents")
    docs.withColumn(_ROW, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no language: those without text or without a letter.

    If no document names its language, none can be learned, and all texts with a letter go on.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, model, *docs.columns)
    return found.where(found.lang_pred != UNKNOWN).select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of every group of near duplicates: the one with the smallest id, if any has one."""
    keyed = _with_row_keys(spark, docs)
    path = scratch_folder(spark, "groups")
    (near_duplicates(keyed.select(F.col(_ROW).alias("doc_id"), "text"), COPY_PERCENT)
     .select(F.col("doc_id").alias(_ROW), "component_id")
     .join(keyed.select(_ROW, "doc_id"), _ROW).write.parquet(path))
    groups = spark.read.parquet(path)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", _ROW)).getField(_ROW)
    kept = groups.groupBy("component_id").agg(first.alias(_ROW))
    copies = groups.join(kept, _ROW, "left_anti").select(_ROW)
    return keyed.join(copies, _ROW, "left_anti").select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat a span of a benchmark item."""
    keyed = _with_row_keys(spark, docs)
    spans = benchmark_spans(keyed.select(F.col(_ROW).alias("doc_id"), "text"),
                            load_table(spark, tables_dir, "benchmark"))
    leaked = spans.where("n_hit > 0").select(F.col("doc_id").alias(_ROW))
    return keyed.join(leaked, _ROW, "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of power-of-two lengths, none of which crosses documents."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("language ID", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written to the shared scratch folder
    and read back, so a lost executor never costs more than one stage."""
    docs = load_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, start=1):
        path = scratch_folder(spark, f"corpus-stage-{number}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
