"""Exact nearest vectors by inner product with the threshold algorithm.

Vectors are dealt into buckets of bounded size. In a bucket every dimension has
a list of its vectors sorted by that component. A query walks all lists from
their best end at once and scores each vector it meets. What stands at the
current depth of the lists bounds the score of every vector not met yet, and the
walk ends as soon as that bound is below the k-th best score so far. The best of
each bucket are then ranked across buckets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windowtally.llm.tables import stored
from windowtally.plans.common import read_table

BUCKET_VECTORS = 8192
BUCKET_QUERIES = 2048
FIRST_DEPTH = 32
#: Largest sum that floating point holds exactly.
EXACT = 2.0**53


def best_of(vectors: np.ndarray, ids: np.ndarray, lists: np.ndarray, query: np.ndarray, own: int,
            k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best vectors for ``query``, ties to the smaller id; ``own`` takes no part.

    ``lists[:, d]`` are the rows of ``vectors`` by rising component ``d``.
    """
    walk = np.where(query < 0, lists, lists[::-1])
    met = ids == own
    rows, scores = np.empty(0, np.int64), np.empty(0, vectors.dtype)
    depth, before = FIRST_DEPTH, 0
    while True:
        new = np.unique(walk[before:depth])
        new = new[~met[new]]
        met[new] = True
        rows, scores = np.concatenate([rows, new]), np.concatenate([scores, vectors[new] @ query])
        best = np.lexsort((ids[rows], -scores))[:k]
        rows, scores = rows[best], scores[best]
        if depth >= len(vectors):
            break
        bound = vectors[walk[depth], np.arange(len(query))] @ query
        if len(rows) == k and scores[-1] > bound:
            break
        before, depth = depth, depth * 2
    return ids[rows], scores


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows; whole numbers in floating point, or as Python integers if sums could be inexact."""
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    matrix = flat.reshape(len(column), -1)
    if matrix.size and np.abs(matrix).max() ** 2 * matrix.shape[1] >= EXACT:
        return np.array([[int(x) for x in row] for row in matrix], object)
    return matrix


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` vectors of highest inner product for each query.

    Both sides hold ``vec_id`` and ``embedding``; each component x counts as
    floor(``scale`` * x). Returns ``query_id, rank, vec_id, score``, from rank 1,
    ties to the smaller vec_id. A query's own id is never in its results, and
    there are fewer than ``k`` if there are fewer other vectors.

    Null ids, null vectors and vectors with null or non-finite components take
    no part. Only vectors of the same length are compared. Rows that repeat an id
    count once, with the smallest of their vectors. Scores beyond 64 bits are
    null.
    """
    usable = (F.col("vec_id").isNotNull() & (F.size("embedding") > 0)
              & F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))))

    def whole(side: DataFrame) -> DataFrame:
        return (side.where(usable).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("embedding").alias("embedding"))
                .select("vec_id", F.size("embedding").alias("dims"),
                        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector")))

    queries, vectors = stored(whole(queries), "queries"), stored(whole(vectors), "vectors")
    buckets = vectors.count() // BUCKET_VECTORS + 1
    blocks = queries.count() // BUCKET_QUERIES + 1
    place = F.xxhash64("vec_id")
    numbers = lambda count: F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))
    asked = queries.select("*", F.pmod(place, F.lit(blocks)).alias("block"),
                           F.explode(numbers(buckets)).alias("bucket"))
    held = vectors.select("*", F.pmod(place, F.lit(buckets)).alias("bucket"),
                          F.explode(numbers(blocks)).alias("block"))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if len(asked) and len(held):
            wanted, rows, ids = _matrix(asked["vector"]), _matrix(held["vector"]), held["vec_id"].to_numpy()
            if wanted.dtype == object or rows.dtype == object or max(
                    np.abs(wanted).max(), np.abs(rows).max()) ** 2 * rows.shape[1] >= EXACT:
                wanted, rows = wanted.astype(object), rows.astype(object)
            lists = np.argsort(rows, axis=0, kind="stable")
            for own, query in zip(asked["vec_id"].to_pylist(), wanted):
                found += [(own, int(i), int(score) if abs(score) < 2**63 else None)
                          for i, score in zip(*best_of(rows, ids, lists, query, own, k))]
        return pa.table({name: pa.array([row[i] for row in found], pa.int64())
                         for i, name in enumerate(("query_id", "vec_id", "score"))})

    keys = ("dims", "bucket", "block")
    best = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest of all embeddings for every hundredth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors.where("vec_id % 100 = 0"), vectors)
