import math

import pytest

from tests.llm.conftest import rows_of
from windowtally.llm import vector_search
from windowtally.llm.vector_search import nearest_embeddings, nearest_vectors


def brute_force(queries, vectors, k=10):
    def whole(rows):
        found = {}
        for i, vector in rows:
            if i is not None and vector and all(x is not None and math.isfinite(x) for x in vector):
                found[i] = min(found.get(i, vector), vector)
        return {i: [math.floor(1024 * x) for x in vector] for i, vector in found.items()}

    vectors = whole(vectors)
    for own, query in whole(queries).items():
        scores = sorted((-sum(a * b for a, b in zip(query, vector)), i) for i, vector in vectors.items()
                        if i != own and len(vector) == len(query))
        yield from ((own, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1))


def test_results_match_brute_force_with_ties_and_odd_vectors(spark, rng, monkeypatch):
    monkeypatch.setattr(vector_search, "BUCKET_VECTORS", 150)
    monkeypatch.setattr(vector_search, "BUCKET_QUERIES", 20)
    vectors = [(i, [rng.gauss(0, 1) for _ in range(6)]) for i in range(400)]
    vectors += [(i, vectors[5][1]) for i in range(400, 440)] + [(5, vectors[5][1]), (6, vectors[7][1])]
    vectors += [(500, None), (501, []), (502, [1.0, None]), (503, [float("nan")] * 6), (504, [float("inf")] * 6),
                (None, vectors[0][1]), (505, [1.0, 2.0]), (506, [3.0, 1.0]), (507, [1e7, -1e7])]
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    wanted = "vec_id % 9 = 0 or vec_id > 480"
    queries = [(i, v) for i, v in vectors if i is not None and (i % 9 == 0 or i > 480)]
    assert rows_of(nearest_vectors(frame.where(wanted), frame)) == sorted(brute_force(queries, vectors), key=repr)


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_results_match_brute_force_on_tables(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()]
    queries = [(i, v) for i, v in rows if i is not None and i % 100 == 0]
    assert rows_of(nearest_embeddings(spark, folder)) == sorted(brute_force(queries, rows), key=repr)


def test_no_vectors(spark):
    nothing = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_vectors(nothing, nothing).count() == 0
