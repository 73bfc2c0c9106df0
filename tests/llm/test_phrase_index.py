import re

import pytest

from tests.llm.conftest import prose, rows_of
from windowtally.llm import phrase_index
from windowtally.llm.phrase_index import find_benchmark_passages


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(documents, benchmark, window=13):
    windows = {}
    for item, text in benchmark:
        words = words_of(text)
        size = min(window, len(words))
        for i in range(len(words) - size + 1) if size and item is not None else ():
            windows.setdefault(tuple(words[i:i + size]), set()).add(str(item))
    sizes = {len(w) for w in windows}
    for doc_id, text in documents:
        words, hit, items = words_of(text), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if owners := windows.get(tuple(words[i:i + size])):
                    hit.update(range(i, i + size))
                    items |= owners
        yield doc_id, len(words), len(hit), sorted(items), bool(hit) and 20 * len(hit) >= len(words)


def found(spark, documents, benchmark, **options):
    return find_benchmark_passages(spark.createDataFrame(documents, "doc_id long, text string"),
                                   spark.createDataFrame(benchmark, "item_id long, text string"), **options)


def made_up_corpus(rng):
    benchmark = [(i, prose(rng, n, [" ", ", ", "\n"])) for i, n in enumerate((13, 30, 12, 1, 40, 3, 14))]
    benchmark += [(10, benchmark[1][1]), (7, None), (8, ""), (9, "..."), (None, prose(rng, 20)), (1, prose(rng, 15))]
    documents = [(i, prose(rng, rng.randrange(300)) + " " + (rng.choice(benchmark)[1] or "").upper())
                 for i in range(80)]
    documents += [(80, None), (81, ""), (82, benchmark[4][1]), (82, benchmark[4][1]), (None, benchmark[0][1]),
                  (83, " ".join(benchmark[4][1].split()[5:25])), (84, prose(rng, 20000))]
    return documents, benchmark


def test_hits_match_brute_force_on_invented_texts(spark, rng):
    documents, benchmark = made_up_corpus(rng)
    rows = found(spark, documents, benchmark).drop("near_items")
    assert rows_of(rows) == sorted(brute_force(documents, benchmark), key=repr)


def test_a_benchmark_searched_in_blocks_gives_the_same_result(spark, rng, monkeypatch):
    documents, benchmark = made_up_corpus(rng)
    whole = rows_of(found(spark, documents, benchmark))
    monkeypatch.setattr(phrase_index, "BLOCK_CHARS", 400)
    assert rows_of(found(spark, documents, benchmark)) == whole


def test_proximity_finds_a_phrase_with_an_inserted_word(spark):
    item = "one two three four five six seven eight nine ten eleven twelve thirteen"
    documents = [(1, item.replace("six", "six extra")), (2, item), (3, item.replace("six", "a b c six"))]
    rows = found(spark, documents, [(5, item)]).select("doc_id", "items", "near_items")
    assert rows_of(rows) == [(1, [], ["5"]), (2, ["5"], []), (3, [], [])]


def test_empty_tables(spark):
    assert found(spark, [], [(1, "a b")]).count() == 0
    assert rows_of(found(spark, [(1, "a b")], []).select("n_words", "n_hit", "contaminated")) == [(2, 0, False)]


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_hits_match_brute_force_on_tables(spark, request, tables):
    folder = request.getfixturevalue(tables)
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    documents, benchmark = read("documents").select("doc_id", "text"), read("benchmark").select("item_id", "text")
    rows = find_benchmark_passages(documents, benchmark).drop("near_items")
    expected = brute_force([tuple(r) for r in documents.collect()], [tuple(r) for r in benchmark.collect()])
    assert rows_of(rows) == sorted(expected, key=repr)
