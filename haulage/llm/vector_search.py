"""Nearest neighbours by inner product over randomly rotated one-bit codes.

Every vector is scaled to length 1, rotated at random into ``CODE_BITS`` dimensions and kept as
the signs of its coordinates, with its length and its inner product with its own code. From
these, a query's inner product with the vector is estimated without bias, and the error stays
below a known bound with high probability. A vector is compared exactly only if its upper bound
reaches the k-th largest lower bound.

All queries meet all vectors, in blocks: a block of queries and a block of vectors are one task's
work, and only the nearest of each block go on.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulage.scratch import scratch_folder
from haulage.tables import load_table

CODE_BITS = 256
#: Standard deviations of the estimate that the error bound allows for.
CONFIDENCE = 3.0
VECTOR_BLOCK = 8192
QUERY_BLOCK = 2048
QUERY_STEP = 20
NEIGHBOURS = 20


def rotation(dimensions: int) -> np.ndarray:
    """A random map into at least CODE_BITS dimensions that keeps lengths and angles."""
    bits = max(CODE_BITS, -(-dimensions // 8) * 8)
    random = np.random.default_rng(dimensions).standard_normal((bits, dimensions))
    return np.linalg.qr(random)[0]


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rotations: dict[int, np.ndarray] = {}
    for batch in batches:
        rows = []
        for vec_id, values in zip(batch["vec_id"].to_pylist(), batch["embedding"]):
            if vec_id is None or not values.is_valid or values.values.null_count:
                continue
            vector = values.values.to_numpy(zero_copy_only=False).astype(np.float64)
            largest = np.abs(vector).max(initial=0)
            if not 0 < largest < np.inf:
                continue
            length = largest * np.linalg.norm(vector / largest)
            turn = rotations.setdefault(vector.size, None)
            if turn is None:
                turn = rotations[vector.size] = rotation(vector.size)
            turned = turn @ (vector / length)
            own = np.abs(turned).sum() / math.sqrt(turned.size)
            rows.append((vec_id, vector.size, vector.tobytes(),
                         np.packbits(turned > 0).tobytes(), length, own))
        columns = zip(*rows) if rows else [[]] * 6
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (
            pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.float64(), pa.float64()))],
            ["vec_id", "size", "vector", "code", "length", "own"])


def _floats(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _search(k: int):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if vectors.num_rows and queries.num_rows:
            ids, exact = vectors["vec_id"].to_numpy(), _floats(vectors["vector"], np.float64)
            signs = np.unpackbits(_floats(vectors["code"], np.uint8), axis=1)
            signs = (signs.astype(np.float32) * 2 - 1).T
            bits = signs.shape[0]
            length, own = vectors["length"].to_numpy(), vectors["own"].to_numpy()
            scale = (length / own / math.sqrt(bits)).astype(np.float32)
            error = (length * np.sqrt(np.maximum(0, 1 - own**2)) / own
                     * CONFIDENCE / math.sqrt(bits - 1)).astype(np.float32)
            wanted, asked = _floats(queries["vector"], np.float64), queries["vec_id"].to_numpy()
            turned = (wanted @ rotation(wanted.shape[1]).T).astype(np.float32)
            size = np.linalg.norm(wanted, axis=1).astype(np.float32)
            for start in range(0, asked.size, 64):
                part = slice(start, start + 64)
                estimate = (turned[part] @ signs) * scale
                bound = size[part, None] * error
                low = estimate - bound
                # One more than k, for the query's own row may be among them.
                rank = max(0, ids.size - k - 1)
                least = np.partition(low, rank, axis=1)[:, rank] if rank else np.full(len(low), -np.inf)
                for i, query in enumerate(asked[part]):
                    near = np.flatnonzero((estimate[i] + bound[i] >= least[i]) & (ids != query))
                    score = (exact[near] * wanted[start + i]).sum(axis=1)
                    best = np.lexsort((ids[near], -score))[:k]
                    found.append((np.full(best.size, query), ids[near][best], score[best]))
        query, vec, score = (map(np.concatenate, zip(*found)) if found
                             else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)))
        return pa.table({"query_id": query, "vec_id": vec, "score": score})
    return run


def nearest_vectors(vectors: DataFrame, query: F.Column, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` rows of ``vectors`` (vec_id long, embedding array) nearest to each query row.

    ``query`` is the condition on vec_id that makes a row a query. Returns query_id, rank (from
    1), vec_id and score, the inner product in double precision; ties go to the smaller id. A
    query's own id is left out. Vectors that are null, empty or zero or hold a null or
    non-finite component take no part, nor do rows without an id; vectors of different sizes
    don't meet. Ids should be unique: of rows that repeat one, each is searched for and found.
    Other columns are ignored.
    """
    spark = vectors.sparkSession
    path = scratch_folder(spark, "vector-codes")
    (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
     .mapInArrow(_encode, "vec_id long, size int, vector binary, code binary, length double, own double")
     .write.parquet(path))
    codes = spark.read.parquet(path)
    queries = codes.where(query).select("vec_id", "size", "vector")
    vector_blocks = -(-codes.count() // VECTOR_BLOCK) or 1
    query_blocks = -(-queries.count() // QUERY_BLOCK) or 1

    def block(count: int) -> F.Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def every(count: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    left = codes.withColumn("block", block(vector_blocks)).withColumn("part", every(query_blocks))
    right = queries.withColumn("part", block(query_blocks)).withColumn("block", every(vector_blocks))
    keys = ["size", "block", "part"]
    near = (left.groupBy(*keys).cogroup(right.groupBy(*keys))
            .applyInArrow(_search(k), "query_id long, vec_id long, score double"))
    order = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.select("query_id", order.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose id is divisible by 20."""
    return nearest_vectors(load_table(spark, tables_dir, "embeddings"),
                           F.col("vec_id") % QUERY_STEP == 0)
