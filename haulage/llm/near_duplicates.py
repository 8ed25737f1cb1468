"""Near-duplicate documents by MinHash, with an inverted join on signature coordinates.

A document is its set of distinct five-word shingles. The steps:

1. Documents with equal sets collapse to one representative, the smallest id.
2. Every representative gets a MinHash signature. A coordinate with its value is a *posting
   key*; two sets of Jaccard similarity s agree in each coordinate with probability s.
3. Two signatures that agree in at least ``matches`` of ``COORDINATES`` keys share a key among
   the first ``COORDINATES - matches + 1`` of each, in any common order. With the rarest keys
   first, keys of widely repeated passages are hardly ever posted.
4. Within a posting list, every document meets the list's most central one. Pairs that collide in
   enough coordinates are confirmed on their full shingle sets. Lists that are not connected
   by then do so once more, with the middle taken from full sets. Documents that are connected
   need no further comparison; the others of a list meet all that they are not yet
   connected with and share a rare shingle with. So a large group of copies costs a few pairs
   per copy, not all pairs.

``matches`` follows from the threshold, so that a pair at exactly the threshold is missed with a
probability of at most ``MISSED``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.llm import key_filter, words
from haulage.llm.arrow_batches import in_small_batches
from haulage.llm.components import connected_components
from haulage.scratch import scratch_folder
from haulage.tables import load_table

SHINGLE_WORDS = 5
COORDINATES = 32
PERCENT = 85
MISSED = 4e-6

_FACTORS = (np.random.default_rng(11).integers(0, 1 << 63, COORDINATES, dtype=np.uint64)
            * np.uint64(2) + np.uint64(1))


class Limit(NamedTuple):
    """The least similarity of a link in percent, and the matching coordinates that it asks for."""

    percent: int
    matches: int


def limit_of(percent: int) -> Limit:
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    share, missed, matches = percent / 100, 0.0, 0
    while matches < COORDINATES:
        missed += comb(COORDINATES, matches) * share**matches * (1 - share)**(COORDINATES - matches)
        if missed > MISSED:
            break
        matches += 1
    if not matches:
        raise ValueError(f"{COORDINATES} coordinates are too few for {percent} percent")
    return Limit(percent, matches)


def _sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes; a text of fewer words is one shingle."""
    found = words.hash_words(texts, words.NON_SPACE)
    for start, end in zip(found.first[:-1], found.first[1:]):
        own = found.hashes[start:end]
        yield np.unique(words.shingles(own, max(1, min(SHINGLE_WORDS, own.size))))


def _keys(sets: list[np.ndarray]) -> np.ndarray:
    """Posting keys, one row of COORDINATES per non-empty set: the value above its number."""
    flat = np.concatenate(sets)
    starts = np.cumsum([0, *(s.size for s in sets[:-1])])
    out = np.empty((len(sets), COORDINATES), np.int64)
    for j, factor in enumerate(_FACTORS):
        low = np.minimum.reduceat(flat * factor, starts)
        out[:, j] = ((low >> np.uint64(16)) * np.uint64(COORDINATES) + np.uint64(j)).view(np.int64)
    return out


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in words.slices(batch, "text", 1 << 19):
            sets = list(_sets(part.column("text")))
            full = [s for s in sets if s.size]
            keys = iter(_keys(full)) if full else iter(())
            yield pa.record_batch({
                "doc_id": part.column("doc_id"),
                "n_shingles": pa.array([s.size for s in sets], pa.int64()),
                "set_key": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest()
                                     if s.size else None for s in sets], pa.binary()),
                "keys": pa.array([next(keys) if s.size else None for s in sets],
                                 pa.list_(pa.int64())),
            })


def _postings(sets: DataFrame, limit: Limit) -> DataFrame:
    """(key, doc, n, keys, reach): each representative under the rarest keys of its signature.

    ``reach`` adds up how many documents have each of its keys: the nearer a document is to the
    middle of a group of copies, the higher.
    """
    keys = sets.select("doc", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("docs")).where("docs > 1")
    rare = (keys.join(shared, "key").groupBy("doc")
            .agg(F.sort_array(F.collect_list(F.struct("docs", "key"))).alias("ranked")))
    prefix = F.size("ranked") - (limit.matches - 1)
    return (rare.where(prefix > 0)
            .select("doc", F.explode(F.slice("ranked", F.lit(1), prefix)).alias("rank"),
                    F.aggregate("ranked.docs", F.lit(0).cast("long"), lambda x, y: x + y).alias("reach"))
            .join(sets.select("doc", "n", "keys"), "doc")
            .select(F.col("rank.key").alias("key"), "doc", "n", "keys", "reach"))


def _collide(a: str, b: str, limit: Limit) -> F.Column:
    """Whether two postings may be similar enough, by set size and matching coordinates."""
    return ((F.col(f"{a}.n") * 100 >= F.col(f"{b}.n") * limit.percent)
            & (F.col(f"{b}.n") * 100 >= F.col(f"{a}.n") * limit.percent)
            & (F.size(F.array_intersect(f"{a}.keys", f"{b}.keys")) >= limit.matches))


def _first_pairs(postings: DataFrame, limit: Limit) -> DataFrame:
    """Every document of a posting list with the list's most central one."""
    middle = (postings.groupBy("key")
              .agg(F.max(F.struct("reach", "doc", "n", "keys")).alias("y"),
                   F.count(F.lit(1)).alias("docs")).where("docs > 1"))
    return (postings.alias("x").join(middle, "key").where(F.col("x.doc") != F.col("y.doc"))
            .where(_collide("x", "y", limit))
            .select(F.least("x.doc", "y.doc").alias("a"), F.greatest("x.doc", "y.doc").alias("b"))
            .distinct())


def _open_lists(postings: DataFrame, components: DataFrame) -> DataFrame:
    """The posting lists whose documents are not all connected yet, with each one's component."""
    placed = (postings.join(components.withColumnRenamed("id", "doc"), "doc", "left")
              .withColumn("component", F.coalesce("component", "doc")))
    mixed = (placed.groupBy("key")
             .agg(F.max(F.struct("reach", "doc", "component")).getField("component").alias("main"),
                  F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("key", "main"))
    return placed.join(mixed, "key")


def _rarest_shingles(full: DataFrame, limit: Limit) -> DataFrame:
    """(doc, rare, reach): hashes of each document's rarest shingles, rarest first.

    As many as a partner of any size may need, see ``_share_rare``. ``reach`` is how many of the
    documents hold a shingle of this one on average; the unedited text of a group has the most.
    """
    shingles = full.select("doc", F.explode("shingles").alias("shingle"))
    docs = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("docs"))
    ranked = (shingles.join(docs, "shingle").groupBy("doc")
              .agg(F.sort_array(F.collect_list(F.struct("docs", "shingle"))).alias("ranked")))
    size = F.size("ranked")
    rare = F.slice("ranked", F.lit(1), size - F.ceil(size * limit.percent / 100).cast("int") + 1)
    total = F.aggregate("ranked.docs", F.lit(0).cast("long"), lambda x, y: x + y)
    return ranked.select("doc", F.transform(rare, lambda r: F.hash(r["shingle"])).alias("rare"),
                         (total / size).alias("reach"))


def _share_rare(a: str, b: str, limit: Limit) -> F.Column:
    """Whether two sets have one of their rarest shingles in common, as similar sets must.

    Similar sets share at least ``least`` shingles. In one order for all documents, the first
    of those is among the first n - least + 1 of either set.
    """
    least = F.ceil((F.col(f"{a}.n") + F.col(f"{b}.n")) * limit.percent / (100 + limit.percent))

    def first(x: str) -> F.Column:
        return F.slice(f"{x}.rare", F.lit(1),
                       F.greatest(F.col(f"{x}.n") - least + 1, F.lit(0)).cast("int"))

    return F.arrays_overlap(first(a), first(b))


def _other_pairs(lists: DataFrame, limit: Limit) -> DataFrame:
    """Pairs within an open list whose documents are not connected yet.

    Copies of one text that were each edited in several places have their edits as rarest
    shingles, so a large group of them costs few pairs.
    """
    return (lists.where("component <> main").alias("x")
            .join(lists.alias("y"), "key")
            .where("x.component <> y.component")
            .where((F.col("x.doc") < F.col("y.doc")) | (F.col("y.component") == F.col("y.main")))
            .where(_share_rare("x", "y", limit)).where(_collide("x", "y", limit))
            .select(F.least("x.doc", "y.doc").alias("a"), F.greatest("x.doc", "y.doc").alias("b"))
            .distinct())


def _full_sets(docs: DataFrame, needed: DataFrame) -> DataFrame:
    """(doc, shingles): the whole shingle set of every document named in ``needed`` (doc).

    A few other documents may come along.
    """
    spark = docs.sparkSession
    bitmap = spark.sparkContext.broadcast(key_filter.build(needed, F.xxhash64("doc")))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.frombuffer(bitmap.value, np.int64)
        for batch in batches:
            batch = batch.filter(pa.array(key_filter.contains(wanted, batch["hash"].to_numpy())))
            for part in words.slices(batch, "text", 1 << 19):
                yield pa.record_batch({
                    "doc": part["doc_id"],
                    "shingles": pa.array([s.view(np.int64) for s in _sets(part["text"])],
                                         pa.list_(pa.int64()))})

    return (docs.where("doc_id is not null").select("doc_id", "text", F.xxhash64("doc_id").alias("hash"))
            .mapInArrow(sets, "doc long, shingles array<long>").dropDuplicates(["doc"]))


def _confirmed(pairs: DataFrame, full: DataFrame, limit: Limit) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    percent = limit.percent

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = x.values.to_numpy(), y.values.to_numpy()
                both = np.intersect1d(x, y, assume_unique=True).size
                keep.append(100 * both >= percent * (x.size + y.size - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(full.select(F.col("doc").alias("a"), F.col("shingles").alias("x")), "a")
            .join(full.select(F.col("doc").alias("b"), F.col("shingles").alias("y")), "b")
            .select("a", "b", "x", "y").mapInArrow(similar, "a long, b long"))


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The near-duplicate group of every document of ``docs`` (doc_id long, text string).

    Documents link if their sets' Jaccard similarity is ``percent`` or more.
    Returns doc_id, n_shingles, component_id (the smallest id reachable over links) and kept
    (whether the document is that one). Texts without words, null or empty, have no shingles
    and link with nothing. A row without an id takes no part: its component is null and it is
    kept. Rows repeated under one id must repeat its text; each gets the same result. Other
    columns are ignored, and an empty table gives an empty result.
    """
    spark, limit = docs.sparkSession, limit_of(percent)
    docs = in_small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def kept(df: DataFrame, label: str) -> DataFrame:
        path = scratch_folder(spark, label)
        df.write.parquet(path)
        return spark.read.parquet(path)

    signed = kept(docs.mapInArrow(
        _signatures, "doc_id long, n_shingles long, set_key binary, keys array<long>"), "signatures")
    sets = (signed.where("set_key is not null and doc_id is not null").groupBy("set_key")
            .agg(F.min("doc_id").alias("doc"), F.first("n_shingles").alias("n"),
                 F.first("keys").alias("keys")))
    postings = kept(_postings(sets, limit), "postings")
    pairs = kept(_first_pairs(postings, limit), "pairs")
    paired = pairs.select(F.explode(F.array("a", "b")).alias("doc"))
    links = kept(_confirmed(pairs, _full_sets(docs, paired), limit), "links")
    lists = kept(_open_lists(postings, connected_components(links)), "lists")
    full = kept(_full_sets(docs, lists.select("doc")).join(lists, "doc", "left_semi"), "sets")
    ranked = kept(lists.select("key", "doc", "n", "keys").join(_rarest_shingles(full, limit), "doc"), "lists")
    links = links.unionByName(kept(_confirmed(_first_pairs(ranked, limit), full, limit), "links"))
    lists = kept(_open_lists(ranked, connected_components(links)), "lists")
    rest = kept(_other_pairs(lists, limit), "pairs")
    groups = connected_components(links.unionByName(_confirmed(rest, full, limit)))
    classes = (sets.select("set_key", "doc").join(groups.withColumnRenamed("id", "doc"), "doc", "left")
               .select("set_key", F.coalesce("component", "doc").alias("component")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (signed.join(classes, "set_key", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every row of the documents table."""
    return near_duplicates(load_table(spark, tables_dir, "documents"))
