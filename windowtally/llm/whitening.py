"""Whitening of embeddings: their main directions, each scaled to unit variance.

The scatter of the vectors about their mean is summed by Spark, one small matrix
for each task. The driver factors the total by Cholesky decomposition with
pivoting, then turns the columns of the triangular factor until they are
orthogonal. Their squared lengths are the eigenvalues of the scatter and their
directions its eigenvectors. No square of the factor is formed, so small
eigenvalues keep their precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from windowtally.llm.tables import stored
from windowtally.plans.common import read_table

LARGEST_LONG = 2**63 - 1


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor whose product with its transpose is ``matrix``; rows stay in place, columns end at the rank.

    With its rows in the order of the pivots, the factor is lower triangular.
    """
    rest = matrix.diagonal().copy()
    least = np.finfo(float).eps * len(matrix) * rest.max(initial=0.0)
    factor = np.zeros_like(matrix)
    for rank in range(len(matrix)):
        pivot = rest.argmax()
        if rest[pivot] <= least:
            return factor[:, :rank]
        column = (matrix[:, pivot] - factor[:, :rank] @ factor[pivot, :rank]) / np.sqrt(rest[pivot])
        column[rest == -np.inf] = 0
        factor[:, rank] = column
        rest -= column**2
        rest[pivot] = -np.inf
    return factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """``factor`` with its columns rotated in pairs until all are orthogonal (one-sided Jacobi).

    Each round turns disjoint pairs at once; after as many rounds as columns, all pairs have met.
    """
    count = factor.shape[1] + factor.shape[1] % 2
    columns = np.zeros((count, len(factor)))
    columns[:factor.shape[1]] = factor.T
    tolerance = np.finfo(float).eps * max(len(factor), 8)
    seats = np.arange(count)
    while True:
        worst = 0.0
        for _ in range(count - 1):
            left, right = seats[:count // 2], seats[count // 2:][::-1]
            a, b = columns[left], columns[right]
            aa, bb, ab = (a * a).sum(axis=1), (b * b).sum(axis=1), (a * b).sum(axis=1)
            scale = np.sqrt(aa * bb)
            turned = np.abs(ab) > tolerance * scale
            worst = max(worst, np.divide(np.abs(ab), scale, out=np.zeros_like(ab), where=scale > 0).max())
            slope = np.divide(bb - aa, 2 * ab, out=np.zeros_like(ab), where=turned)
            tangent = np.where(turned, np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope)), 0)
            cosine = 1 / np.hypot(1, tangent)
            sine = cosine * tangent
            columns[left] = cosine[:, None] * a - sine[:, None] * b
            columns[right] = sine[:, None] * a + cosine[:, None] * b
            seats = np.concatenate([seats[:1], np.roll(seats[1:], 1)])
        if worst <= tolerance:
            return columns[:factor.shape[1]].T


def principal_components(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a scatter matrix above 0, falling, and their unit eigenvectors as columns."""
    columns = orthogonal_columns(pivoted_cholesky(scatter))
    lengths = np.sqrt((columns**2).sum(axis=0))
    order = np.argsort(-lengths, kind="stable")
    order = order[lengths[order] > 0]
    return lengths[order]**2, columns[:, order] / lengths[order]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _from_mean(vectors: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """``count`` times the difference of whole vectors from their mean, exactly."""
    far = count * int(np.abs(vectors).max(initial=0)) + max(map(abs, sums.tolist()), default=0)
    kind = np.int64 if far**2 * max(len(sums), 1) <= LARGEST_LONG else object
    return count * vectors.astype(kind) - sums.astype(kind)


def scatter_matrix(vectors: DataFrame, count: int, sums: np.ndarray) -> np.ndarray:
    """Sum over ``vectors`` (column ``x``) of the outer product of each one's difference from the mean."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(sums), len(sums)))
        for batch in batches:
            apart = (_from_mean(_matrix(batch.column("x"), len(sums)), count, sums) / count).astype(float)
            total += apart.T @ apart
        yield pa.RecordBatch.from_arrays([pa.array(range(len(sums)), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))],
                                         ["place", "line"])

    def merge(part: pa.Table) -> pa.Table:
        return pa.table({"place": part["place"][:1], "line": pa.array(
            [_matrix(part["line"].combine_chunks(), len(sums)).sum(axis=0)], pa.list_(pa.float64()))})

    lines = vectors.select("x").mapInArrow(add, "place int, line array<double>").groupBy("place").applyInArrow(
        merge, "place int, line array<double>")
    total = np.array([line for _, line in sorted(tuple(row) for row in lines.collect())])
    return (total + total.T) / 2


def projected(vectors: DataFrame, count: int, sums: np.ndarray, directions: np.ndarray) -> DataFrame:
    """The columns of ``vectors`` but ``x``, its exact ``deviation`` from the mean, and its ``places`` along ``directions``."""
    names = [name for name in vectors.columns if name != "x"]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = _from_mean(_matrix(batch.column("x"), len(sums)), count, sums)
            squares = [int(v) if v <= LARGEST_LONG else None for v in (apart * apart).sum(axis=1)]
            places = (apart / count).astype(float) @ directions
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in names), pa.array(squares, pa.int64()),
                 pa.array(list(places), pa.list_(pa.float64()))], [*names, "deviation", "places"])

    schema = vectors.select(*names).schema.add("deviation", "long").add("places", ArrayType(DoubleType()))
    return vectors.mapInArrow(project, schema)


def identity_error(vectors: DataFrame, count: int, sums: np.ndarray, directions: np.ndarray) -> float:
    """How far the covariance of the whitened vectors is from the identity matrix, at its worst entry."""
    size = directions.shape[1]
    places = projected(vectors, count, sums, directions)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    found = places.agg(*[F.covar_pop(F.col("places")[i], F.col("places")[j]) for i, j in pairs]).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs))


def whiten(embeddings: DataFrame, components: int = 4, scale: int = 256) -> DataFrame:
    """Place every vector on the main axes of the distinct ones, scaled to unit variance.

    ``embeddings`` holds ``vec_id`` and ``embedding``; other columns are ignored.
    Each entry c counts as the whole number floor(``scale`` * c). Mean, variance and
    axes are those of the distinct vectors, so copies don't pull them. Returns for
    each row and axis: ``vec_id``, ``component`` (from 1, by falling variance), ``n``
    (distinct vectors), ``deviation`` (squared length of n times the vector's
    difference from the mean, null beyond 64 bits), ``whitened``, ``explained`` (the
    axis's share of the variance) and ``identity_error``, which tells for all rows
    how exact the result is.

    Vectors that are null, empty, or hold null or non-finite entries are left out.
    So are vectors of another length than most distinct ones have. There are fewer axes if the
    vectors span fewer, and no rows if all are equal. Repeated rows are all returned.
    """
    finite = F.forall("embedding", lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale).cast("long"))
    rows = embeddings.where((F.size("embedding") > 0) & finite).select("vec_id", whole.alias("x"))
    fitted = stored(rows.select("x").distinct(), "distinct-vectors")
    usual = fitted.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    dims = usual.dims if usual else 0
    rows, fitted = rows.where(F.size("x") == dims), fitted.where(F.size("x") == dims)
    count, *sums = fitted.agg(F.count(F.lit(1)), *[F.sum(F.col("x")[i].cast("decimal(20)")) for i in range(dims)]).first()
    sums = np.array([int(total) for total in sums], object)
    scatter = scatter_matrix(fitted, count, sums) if count else np.zeros((0, 0))
    variances, axes = principal_components(scatter)
    shares = (variances / max(scatter.trace(), 1e-300))[:components].tolist()
    directions = axes[:, :components] * np.sqrt(count / variances[:components])
    error = identity_error(fitted, count, sums, directions) if shares else 0.0
    placed = projected(rows, count, sums, directions)
    return placed.select("vec_id", "deviation", F.posexplode("places").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(count).cast("long").alias("n"), "deviation", "whitened",
        F.element_at(F.array(*map(F.lit, shares or [0.0])), F.col("place") + 1).alias("explained"),
        F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings on their four main axes."""
    return whiten(read_table(spark, tables_dir, "embeddings"))
