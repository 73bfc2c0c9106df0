import hashlib

import pytest

from tests.llm.conftest import prose, rows_of
from windowtally.llm.repeats import remove_repeated_passages


def brute_force(rows, window=50):
    """Words kept, by looking up every window among those of all smaller document ids."""
    split = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    earliest = {}
    for doc_id, words in split:
        for i in range(len(words) - window + 1) if doc_id is not None else ():
            key = tuple(words[i:i + window])
            earliest[key] = min(earliest.get(key, doc_id), doc_id)
    for doc_id, words in split:
        gone = set()
        for i in range(len(words) - window + 1) if doc_id is not None else ():
            if earliest[tuple(words[i:i + window])] < doc_id:
                gone.update(range(i, i + window))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        yield doc_id, len(words), len(gone), kept.decode()


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_repeats_match_brute_force_on_invented_texts(spark, rng):
    passages = [prose(rng, n, " \n\t") for n in (49, 50, 51, 90, 200)]
    rows = [(i, prose(rng, rng.randrange(80)) + " " + rng.choice(passages) + " " + prose(rng, rng.randrange(80)))
            for i in range(60)]
    rows += [(60, rows[3][1]), (61, rows[3][1]), (2, rows[5][1]), (62, None), (63, ""), (64, passages[4]),
             (None, passages[4]), (65, passages[3] + "\n" + passages[3]), (65, passages[2]), (66, prose(rng, 9000))]
    assert rows_of(remove_repeated_passages(documents(spark, rows))) == sorted(brute_force(rows), key=repr)


def test_no_documents(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_repeats_match_brute_force_on_tables(spark, request, tables):
    from windowtally.llm.repeats import repeated_passage_removal

    folder = request.getfixturevalue(tables)
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    expected = [(d, n, gone, hashlib.sha256(kept.encode()).hexdigest()) for d, n, gone, kept in brute_force(rows)]
    assert rows_of(repeated_passage_removal(spark, folder)) == sorted(expected, key=repr)
