import itertools
import re

import pyarrow as pa
import pytest

from tests.llm.conftest import prose, rows_of
from windowtally.llm.components import connected_components
from windowtally.llm.near_duplicates import _compared, near_duplicate_groups
from windowtally.llm.words import SLICE_BYTES


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def smallest_reachable(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def brute_force(rows, size):
    sets = [(d, shingles(text, size)) for d, text in rows]
    links = [(a, b) for (a, x), (b, y) in itertools.combinations([s for s in sets if s[0] is not None], 2)
             if x and y and 100 * len(x & y) >= 80 * len(x | y)]
    component = smallest_reachable({d for d, _ in rows if d is not None}, links) | {None: None}
    return sorted(((d, len(s), component[d], component[d] == d) for d, s in sets), key=repr)


def edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = prose(rng, 1)
    return " ".join(words)


def test_groups_match_brute_force_on_invented_texts(spark, rng):
    families = [prose(rng, n) for n in (12, 60, 150, 400)]
    texts = [edited(rng, rng.choice(families), rng.randrange(6)) for _ in range(120)]
    rows = [(1000 - i, text) for i, text in enumerate(texts)]
    rows += [(5, texts[0]), (6, texts[0].upper()), (5, texts[0]), (7, None), (8, " \n"), (9, "one two"),
             (10, "ONE  two"), (None, texts[0]), (11, prose(rng, 8000))]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=3)
    assert rows_of(found) == brute_force(rows, 3)


def test_pairs_are_compared_in_pieces_of_bounded_text(rng):
    text = prose(rng, 2000)
    pairs = 3 * SLICE_BYTES // len(text.encode())
    ids = list(range(pairs))
    batch = pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids), pa.array([text] * pairs), pa.array([text] * pairs)],
                                       ["a", "b", "text_a", "text_b"])
    found = list(_compared(iter([batch]), 5, 80))
    assert [a for piece in found for a in piece["a"].to_pylist()] == ids and all(all(piece["linked"].to_pylist()) for piece in found)
    assert max(piece.num_rows for piece in found) * 2 * len(text.encode()) <= SLICE_BYTES + 2 * len(text.encode())


def test_no_documents(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains_and_stars(spark, rng):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 60, 3)] + [(3, 3), (2, 1), (1, 2)]
    links += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    expected = smallest_reachable({n for link in links for n in link}, links)
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert rows_of(found) == sorted(((n, c) for n, c in expected.items() if n != c), key=repr)


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_groups_match_brute_force_on_tables(spark, request, tables):
    from windowtally.llm.near_duplicates import near_duplicate_documents

    folder = request.getfixturevalue(tables)
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    assert rows_of(near_duplicate_documents(spark, folder)) == brute_force(rows, 4)
