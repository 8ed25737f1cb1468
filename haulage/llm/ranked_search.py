"""Ranked lexical search, one term at a time, with a limit on accumulators.

Tasks hold the postings of some documents each. For every query the terms are taken rarest first,
and each adds its gain to the accumulators of the documents that hold it. Once the terms that
remain could not lift a new document to the k-th partial score, no accumulator is created any
more; those that exist are still updated by every term, so their scores are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulage.llm import words
from haulage.llm.arrow_batches import in_small_batches
from haulage.scratch import scratch_folder
from haulage.tables import load_table

RESULTS = 50
#: Query terms that are searched for together; more of them are searched in several blocks.
BLOCK_TERMS = 1 << 19
#: Postings and documents that a task holds at a time.
SHARD_POSTINGS = 1 << 21
SHARD_DOCUMENTS = 1 << 16


class Queries(NamedTuple):
    """A block of queries. Query i has the terms numbered ``terms[i]``, rarest first."""

    ids: np.ndarray
    terms: list[np.ndarray]
    weights: np.ndarray
    texts: int
    length: int


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = words.hash_words(batch["text"], words.ALPHANUMERIC)
        terms = [np.unique(found.hashes[a:b]).view(np.int64)
                 for a, b in zip(found.first[:-1], found.first[1:])]
        yield pa.record_batch({"query_id": batch["query_id"],
                               "terms": pa.array(terms, pa.list_(pa.int64()))})


def _postings(vocabulary):
    """A task that counts the terms of ``vocabulary`` (sorted hashes) in each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for batch in batches:
            for part in words.slices(batch, "text", 2 << 20):
                found = words.hash_words(part["text"], words.ALPHANUMERIC)
                sizes = np.diff(found.first)
                at = np.minimum(np.searchsorted(known, found.hashes), known.size - 1)
                hit = known[at] == found.hashes
                owner = np.repeat(np.arange(sizes.size), sizes)[hit]
                pairs, times = np.unique(owner * known.size + at[hit], return_counts=True)
                first = pa.array(np.searchsorted(pairs, np.arange(sizes.size + 1) * known.size), pa.int32())
                yield pa.record_batch({
                    "doc_id": part["doc_id"], "words": pa.array(sizes, pa.int64()),
                    "terms": pa.ListArray.from_arrays(first, pa.array(pairs % known.size, pa.int32())),
                    "times": pa.ListArray.from_arrays(first, pa.array(times, pa.int32()))})
    return run


class _Shard:
    """The postings of some documents, by term, with what each adds to a score."""

    def __init__(self, rows: pa.Table, queries: Queries):
        rows = rows.combine_chunks()
        self.doc_ids = rows["doc_id"]
        # Rows without an id come after all others with the same score.
        order = self.doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy()
        self.place = np.empty(order.size, np.int64)
        self.place[np.argsort(order, kind="stable")] = np.arange(order.size)
        terms = rows["terms"].combine_chunks()
        owner = np.repeat(np.arange(order.size), np.diff(terms.offsets.to_numpy()))
        term = terms.flatten().to_numpy()
        times = rows["times"].combine_chunks().flatten().to_numpy().astype(np.int64)
        length = 50 + 50 * rows["words"].to_numpy() * queries.texts // max(queries.length, 1)
        gain = queries.weights[term] * (1_000_000_000 * times // (1000 * times + 20 * length[owner]))
        by_term = np.argsort(term, kind="stable")
        self.owner, self.gain = owner[by_term], gain[by_term]
        self.first = np.searchsorted(term[by_term], np.arange(queries.weights.size + 1))
        self.most = np.zeros(queries.weights.size, np.int64)
        np.maximum.at(self.most, term, gain)

    def best(self, terms: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best documents for ``terms`` that score ``floor`` or more, and their scores."""
        scores = np.zeros(self.place.size, np.int64)
        remaining = np.cumsum(self.most[terms][::-1])[::-1]
        creating = True
        for term, bound in zip(terms, remaining):
            span = slice(self.first[term], self.first[term + 1])
            owner, gain = self.owner[span], self.gain[span]
            if creating and bound < floor:
                creating = False
            if not creating:
                live = scores[owner] > 0
                owner, gain = owner[live], gain[live]
            scores[owner] += gain
            if creating and scores.size > k:
                floor = max(floor, int(np.partition(scores, scores.size - k)[scores.size - k]))
        found = np.flatnonzero(scores >= max(floor, 1))
        found = found[np.lexsort((self.place[found], -scores[found]))][:k]
        return found, scores[found]


def _search(sent, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries: Queries = sent.value
        floors = np.zeros(len(queries.terms), np.int64)

        def results(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shard = _Shard(pa.Table.from_batches(held), queries)
            for i, terms in enumerate(queries.terms):
                found, scores = shard.best(terms, k, int(floors[i]))
                if found.size == k:
                    floors[i] = scores[-1]
                if found.size:
                    yield pa.record_batch({
                        "query_id": pa.array(np.full(found.size, queries.ids[i])),
                        "doc_id": shard.doc_ids.take(pa.array(found)).combine_chunks(),
                        "score": pa.array(scores)})

        held, postings, documents = [], 0, 0
        for batch in batches:
            held.append(batch)
            postings += len(batch["terms"].flatten())
            documents += batch.num_rows
            if postings >= SHARD_POSTINGS or documents >= SHARD_DOCUMENTS:
                yield from results(held)
                held, postings, documents = [], 0, 0
        if held:
            yield from results(held)
    return run


def _search_block(docs: DataFrame, asked: pa.Table, k: int) -> DataFrame:
    spark = docs.sparkSession
    lists = asked["terms"].combine_chunks()
    hashes = lists.flatten().to_numpy().view(np.uint64)
    vocabulary = np.unique(hashes)
    path = scratch_folder(spark, "postings")
    (in_small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .mapInArrow(_postings(spark.sparkContext.broadcast(vocabulary)),
                 "doc_id long, words long, terms array<int>, times array<int>")
     .where("words > 0").write.parquet(path))
    postings = spark.read.parquet(path)
    texts, length = postings.agg(F.count(F.lit(1)), F.coalesce(F.sum("words"), F.lit(0))).first()
    holding = np.zeros(vocabulary.size, np.int64)
    counts = postings.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    holding[counts["term"].to_numpy()] = counts["count"].to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * n + 1))) for n in holding.tolist()],
                       np.int64)
    number = np.searchsorted(vocabulary, hashes)
    offsets = lists.offsets.to_numpy()
    terms = []
    for a, b in zip(offsets[:-1], offsets[1:]):
        own = number[a - offsets[0]: b - offsets[0]]
        own = own[(weights[own] > 0) & (holding[own] > 0)]
        terms.append(own[np.argsort(holding[own], kind="stable")])
    queries = Queries(asked["query_id"].to_numpy(), terms, weights, texts, length)
    return postings.mapInArrow(_search(spark.sparkContext.broadcast(queries), k),
                               "query_id long, doc_id long, score long")


def search_texts(docs: DataFrame, queries: DataFrame, k: int = RESULTS) -> DataFrame:
    """The ``k`` rows of ``docs`` (doc_id, text) that match each text of ``queries`` (query_id, text) best.

    Terms are runs of ASCII letters and digits and of non-ASCII characters, after lower-casing A-Z.
    A score is a sum over the query's distinct terms, in whole numbers: a weight that falls with
    the number of documents that hold the term, times a part that grows with its occurrences and
    falls with the document's length. Returns query_id, rank (from 1), doc_id and score, for scores
    above 0; equal scores go to the smaller doc_id.

    Null and empty texts match nothing and do not count as documents. Rows that repeat an id are
    found each on its own; those without one come last among equal scores. Queries that repeat an id
    are one query with the terms of all its texts; those without an id are left out. Other columns
    are ignored, and an empty table on either side gives no rows.
    """
    spark = docs.sparkSession
    path = scratch_folder(spark, "query-terms")
    (queries.where("query_id is not null").select(F.col("query_id").cast("long").alias("query_id"), "text")
     .mapInArrow(_query_terms, "query_id long, terms array<long>")
     .select("query_id", F.explode("terms").alias("term"))
     .groupBy("query_id").agg(F.collect_set("term").alias("terms")).write.parquet(path))
    asked = spark.read.parquet(path)
    total = asked.agg(F.sum(F.size("terms"))).first()[0] or 0
    blocks = -(-total // BLOCK_TERMS)
    if not blocks:
        return spark.createDataFrame([], "query_id long, rank int, doc_id long, score long")
    part = F.pmod(F.xxhash64("query_id"), F.lit(blocks))
    found = [_search_block(docs, rows, k) for rows in
             (asked.where(part == block).orderBy("query_id").toArrow() for block in range(blocks)) if rows.num_rows]
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    items = load_table(spark, tables_dir, "benchmark").withColumnRenamed("item_id", "query_id")
    return (search_texts(load_table(spark, tables_dir, "documents"), items)
            .withColumnRenamed("query_id", "item_id"))
