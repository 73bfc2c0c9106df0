import math

import numpy as np
import pytest

from windowtally.llm.whitening import pivoted_cholesky, principal_components, whiten, whitened_embeddings


def check_whitened(result, rows, components=4, scale=256):
    """Compare with eigenvectors found by numpy, up to their signs."""
    usable = [(i, [math.floor(scale * float(c)) for c in v]) for i, v in rows
              if v and all(c is not None and math.isfinite(c) for c in v)]
    lengths = [len(v) for v in {tuple(v) for _, v in usable}]
    dims = min(set(lengths), key=lambda n: (-lengths.count(n), n))
    usable = [(i, v) for i, v in usable if len(v) == dims]
    fitted = np.array(sorted({tuple(v) for _, v in usable}), float)
    n, mean = len(fitted), fitted.mean(axis=0)
    variance = (fitted - mean).T @ (fitted - mean) / n
    values, vectors = np.linalg.eigh(variance)
    values, vectors = values[::-1], vectors[:, ::-1]
    count = min(components, int((values > 1e-9 * values[0]).sum()))
    found = sorted(result.collect(), key=lambda row: (row.vec_id is None, row.vec_id, row.deviation, row.component))
    expected = sorted(((i, v) for i, v in usable), key=lambda r: (
        r[0] is None, r[0], sum((n * x - s) ** 2 for x, s in zip(r[1], fitted.sum(axis=0).astype(int).tolist()))))
    assert len(found) == count * len(expected)
    sums, signs = [int(s) for s in fitted.sum(axis=0)], {}
    for place, row in enumerate(found):
        vec_id, x = expected[place // count]
        k = row.component - 1
        assert (row.vec_id, k, row.n) == (vec_id, place % count, n)
        assert row.deviation == sum((n * a - s) ** 2 for a, s in zip(x, sums))
        whitened = (np.array(x) - mean) @ vectors[:, k] / math.sqrt(values[k])
        if abs(whitened) > 1e-3:
            signs.setdefault(k, math.copysign(1, whitened * row.whitened))
        assert row.whitened == pytest.approx(signs.get(k, 1) * whitened, abs=1e-6)
        assert row.explained == pytest.approx(values[k] / values.sum(), rel=1e-9)
        assert 0 <= row.identity_error < 1e-9


def test_whitening_with_odd_vectors(spark):
    rng = np.random.default_rng(5)
    spread = np.diag([9.0, 5, 3, 2, 1, 0.5, 0.1])
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(300, 7)) @ spread)]
    rows += [(i, rows[7][1]) for i in range(400, 460)] + [(7, rows[9][1]), (None, rows[8][1]), (500, None), (501, []), (502, [1.0, 2.0]),
             (503, [None] + [1.0] * 6), (504, [float("nan")] * 7), (505, [float("inf")] * 7), (506, [-0.0] * 7)]
    frame = spark.createDataFrame([(*row, 1, 2) for row in rows], "vec_id long, embedding array<double>, x int, places int")
    check_whitened(whiten(frame), rows)
    check_whitened(whiten(frame, components=7), rows, components=7)


def test_fewer_axes_where_vectors_span_fewer(spark):
    rows = [(i, [float(i % 5), 2.0 * (i % 5), float(i % 3)]) for i in range(30)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    check_whitened(whiten(frame), rows)
    assert {row.component for row in whiten(frame).collect()} == {1, 2}
    assert sorted(map(tuple, whiten(frame.union(frame)).collect())) == sorted([*map(tuple, whiten(frame).collect())] * 2)
    assert whiten(frame.where("vec_id = 3")).count() == 0
    assert whiten(frame.where("vec_id < 0")).count() == 0


def test_deviations_beyond_64_bits_are_null(spark):
    frame = spark.createDataFrame([(0, [1e15, 0.0]), (1, [-1e15, 1.0]), (2, [3.0, 1e300])], "vec_id long, embedding array<double>")
    rows = whiten(frame).collect()
    assert rows and all(row.deviation is None for row in rows)


def test_small_eigenvalues_keep_their_precision():
    """A matrix of known determinant, with eigenvalues over twelve orders of magnitude."""
    rng = np.random.default_rng(1)
    scales = 10.0 ** -np.arange(7)
    scatter = np.outer(scales, scales) * (np.eye(7) + 0.1)
    values, vectors = principal_components(scatter)
    factor = pivoted_cholesky(scatter)
    assert np.allclose(factor @ factor.T, scatter, rtol=1e-13, atol=0)
    assert np.allclose((vectors * values) @ vectors.T, scatter, rtol=1e-12, atol=1e-24)
    assert np.prod(values / scales**2) == pytest.approx(np.linalg.det(np.eye(7) + 0.1), rel=1e-9)


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_whitening_on_tables(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()]
    check_whitened(whitened_embeddings(spark, folder), rows)
