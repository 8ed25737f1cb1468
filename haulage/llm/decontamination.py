"""Benchmark decontamination by winnowing.

A *span* is ``SPAN_WORDS`` consecutive words of a benchmark item, or a whole item of fewer
words. Winnowing keeps, of every ``SPAN_WORDS - GRAM_WORDS + 1`` consecutive word k-grams, the
one with the smallest hash. Equal spans hold equal k-grams and so keep the same one: a join on
the kept fingerprints meets every shared span. A hit is then extended to the words around it,
by comparing the hashes of all spans that hold the fingerprint. Items of fewer words have one
fingerprint, the whole item, and documents are searched for each such length that occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.llm import key_filter, words
from haulage.llm.arrow_batches import in_small_batches
from haulage.scratch import scratch_folder
from haulage.tables import load_table

SPAN_WORDS = 10
GRAM_WORDS = 6

_HIT = pa.struct([("print", pa.int64()), ("at", pa.int64()), ("length", pa.int64()),
                  ("spans", pa.list_(pa.int64()))])
_SCHEMA = ("id long, n_words long, "
           "hits array<struct<print: long, at: long, length: long, spans: array<long>>>")


def _winnow(grams: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Positions of the smallest of ``width`` grams from each start on; the last one if tied."""
    best, at = grams[starts], starts.copy()
    for j in range(1, width):
        other = grams[starts + j]
        smaller = other <= best
        best = np.where(smaller, other, best)
        at = np.where(smaller, starts + j, at)
    return np.unique(at)


def _prints(found: words.Words, length: int, outside: int) -> tuple:
    """Fingerprints of all spans of a length: text number, word position in all words, hash,
    and for each the hashes of the spans that may hold it (``outside`` where there is none)."""
    sizes = np.diff(found.first)
    owner = np.repeat(np.arange(sizes.size), sizes)
    spans = words.shingles(found.hashes, length)
    whole = owner[: spans.size] == owner[length - 1:] if spans.size else np.zeros(0, bool)
    starts = np.flatnonzero(whole)
    if starts.size == 0:
        return starts, starts, np.zeros(0, np.int64), np.zeros((0, 1), np.int64)
    gram = GRAM_WORDS if length == SPAN_WORDS else length
    width = length - gram + 1
    grams = words.shingles(found.hashes, gram)
    at = _winnow(grams, starts, width)
    around = np.full((at.size, width), outside, np.int64)
    for j in range(width):
        start = at - j
        inside = (start >= 0) & (start < spans.size)
        inside[inside] = whole[start[inside]] & (owner[start[inside]] == owner[at[inside]])
        around[inside, j] = spans[start[inside]].view(np.int64)
    prints = words.mix(grams[at] + np.uint64(length)).view(np.int64)
    return owner[at], at, prints, around


def _fingerprints(lengths: list[int], bitmap=None, whole_items: bool = False):
    """A task that turns (id, text) batches into fingerprint rows of the given span lengths.

    ``bitmap`` keeps only fingerprints that may be among those of the benchmark;
    ``whole_items`` takes a shorter length only from texts of exactly so many words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = None if bitmap is None else np.frombuffer(bitmap.value, np.int64)
        for batch in batches:
            for part in words.slices(batch, "text", 1 << 19):
                found = words.hash_words(part["text"], words.ALPHANUMERIC)
                sizes = np.diff(found.first)
                hits: list[list] = [[] for _ in range(part.num_rows)]
                for length in lengths:
                    owner, at, prints, around = _prints(found, length, -2 if whole_items else -1)
                    keep = np.ones(at.size, bool)
                    if known is not None:
                        keep = key_filter.contains(known, prints)
                    if whole_items and length < SPAN_WORDS:
                        keep &= sizes[owner] == length
                    for i in np.flatnonzero(keep):
                        hits[owner[i]].append({"print": prints[i], "length": length,
                                               "at": at[i] - found.first[owner[i]],
                                               "spans": around[i]})
                yield pa.record_batch({"id": part["id"], "n_words": pa.array(sizes, pa.int64()),
                                       "hits": pa.array(hits, pa.list_(_HIT))})
    return run


def benchmark_spans(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Where the texts of ``docs`` (doc_id, text) repeat spans of ``items`` (item_id, text).

    Words are runs of ASCII letters and digits and of non-ASCII characters, after lower-casing
    A-Z. Returns one row per row of ``docs``: doc_id, n_words, n_hit (words inside some
    repeated span), hits (their word ranges [start, stop), sorted, which may overlap) and items (the ids of the items with a
    repeated span, as strings in order). Null and empty texts have no words and no hits; items
    without words or without an id match nothing; repeated rows each get their own result;
    other columns are ignored.
    """
    spark = docs.sparkSession
    every = list(range(1, SPAN_WORDS + 1))
    bench = scratch_folder(spark, "benchmark-prints")
    (items.where("item_id is not null").select(F.col("item_id").cast("long").alias("id"), "text")
     .mapInArrow(_fingerprints(every, whole_items=True), _SCHEMA)
     .select("id", F.explode("hits").alias("hit"))
     .select(F.col("id").cast("string").alias("item"), "hit.print", "hit.length",
             F.col("hit.spans").alias("item_spans")).write.parquet(bench))
    prints = spark.read.parquet(bench)
    lengths = sorted(r.length for r in prints.select("length").distinct().collect())
    bitmap = spark.sparkContext.broadcast(key_filter.build(prints, F.col("print")))

    found = scratch_folder(spark, "document-prints")
    (in_small_batches(docs).select(F.col("doc_id").cast("long").alias("id"), "text")
     .mapInArrow(_fingerprints(lengths, bitmap), _SCHEMA)
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(found))
    rows = spark.read.parquet(found)

    shared = F.expr("filter(sequence(0, size(spans) - 1), j -> spans[j] = item_spans[j])")
    matched = (rows.where(F.size("hits") > 0).select("row", F.explode("hits").alias("hit"))
               .select("row", "hit.print", "hit.at", "hit.spans")
               .join(prints, "print")
               .select("row", "item", "at", "length", shared.alias("back"))
               .where(F.size("back") > 0)
               .select("row", "item", F.struct(
                   (F.col("at") - F.array_max("back")).alias("start"),
                   (F.col("at") - F.array_min("back") + F.col("length")).alias("stop")).alias("hit")))
    n_hit = F.expr("""
        aggregate(ranges, struct(0L as words, 0L as stop),
          (sum, r) -> struct(sum.words + greatest(r.stop - greatest(r.start, sum.stop), 0L) as words,
                             greatest(r.stop, sum.stop) as stop),
          sum -> sum.words)""")
    per_row = (matched.groupBy("row")
               .agg(F.sort_array(F.collect_set("hit")).alias("ranges"),
                    F.sort_array(F.collect_set("item")).alias("items"))
               .select("row", n_hit.alias("n_hit"), "ranges", "items"))
    none = F.array().cast("array<struct<start: bigint, stop: bigint>>")
    return (rows.select("row", "id", "n_words").join(per_row, "row", "left")
            .select(F.col("id").alias("doc_id"), "n_words",
                    F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("ranges", none).alias("hits"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats the benchmark, and a digest of the items it repeats."""
    spans = benchmark_spans(load_table(spark, tables_dir, "documents"),
                            load_table(spark, tables_dir, "benchmark"))
    return spans.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
