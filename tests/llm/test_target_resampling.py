import hashlib
import math
import re
import zlib

import pytest

from tests.llm.conftest import prose, rows_of
from windowtally.llm.target_resampling import benchmark_like_sample, resample


def features(text, longest_run):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-/:-`{-\x7f]+", lower)
    runs = [" ".join(words[i:i + n]) for n in range(1, longest_run + 1) for i in range(len(words) - n + 1)]
    return len(words), runs


def brute_force(documents, target, percent=10, least_words=20, longest_run=1, buckets=10_000, seed=2024):
    def bucket(feature):
        return zlib.crc32(feature.encode()) % buckets

    found = [(doc_id, *features(text, longest_run)) for doc_id, text in documents]
    corpus, wanted = [0] * buckets, [0] * buckets
    for _, _, runs in found:
        for run in runs:
            corpus[bucket(run)] += 1
    for text in target:
        for run in features(text, longest_run)[1]:
            wanted[bucket(run)] += 1
    gains = [math.floor(1000 * math.log((t + 1) * (sum(corpus) + buckets) / ((s + 1) * (sum(wanted) + buckets))))
             for s, t in zip(corpus, wanted)]
    rows, eligible = [], []
    for doc_id, n_words, runs in found:
        weight = sum(gains[bucket(run)] for run in runs) // len(runs) if runs else 0
        score = None
        if doc_id is not None:
            h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
            if n_words >= least_words:
                eligible.append((-score, doc_id, len(rows)))
        rows.append([doc_id, len(runs), weight, score, None])
    for rank, (_, _, place) in enumerate(sorted(eligible)[:len(eligible) * percent // 100], 1):
        rows[place][4] = rank
    return sorted(map(tuple, rows), key=repr)


@pytest.mark.parametrize("options", [{}, {"percent": 45, "longest_run": 3, "buckets": 97}, {"percent": 100}, {"percent": 0}])
def test_draw_matches_brute_force_with_odd_documents(spark, rng, options):
    documents = [(i, prose(rng, rng.randrange(5, 60), " -\n")) for i in range(150)]
    documents += [(200, None), (201, ""), (202, "?!"), (None, documents[3][1]), (203, "ÉA" + "x" * 70 + " Zé " * 30),
                  (-5, prose(rng, 30)), (204, "y" * 64 + " " + "y" * 65 + " " + "y" * 63), (205, prose(rng, 9000))]
    target = ["lo lo LOba, mi " * 9, None, "", "ka", prose(rng, 50)]
    frame = spark.createDataFrame([(*row, 1, 2) for row in documents], "doc_id long, text string, score int, row int")
    wanted = spark.createDataFrame([(text,) for text in target], "text string")
    assert rows_of(resample(frame, wanted, **options)) == brute_force(documents, target, **options)


def test_repeated_rows_are_drawn_one_by_one(spark, rng):
    text = prose(rng, 30)
    frame = spark.createDataFrame([(7, text)] * 40 + [(8, text)] * 2, "doc_id long, text string")
    drawn = resample(frame, frame.select("text"), percent=50).where("rank is not null").collect()
    assert sorted(row["rank"] for row in drawn) == list(range(1, 22))


def test_no_documents(spark):
    frame = spark.createDataFrame([], "doc_id long, text string")
    assert resample(frame, frame).count() == 0


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_draw_matches_brute_force_on_tables(spark, request, tables):
    folder = request.getfixturevalue(tables)
    documents = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    target = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("text").collect()]
    assert rows_of(benchmark_like_sample(spark, folder)) == brute_force(documents, target)
