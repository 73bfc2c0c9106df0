import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import rows_of
from windowtally.llm.language_id import document_languages, identify_languages, train_on

#: Made-up languages with syllables of their own.
SYLLABLES = {"xa": ("ka", "lo", "mi"), "xb": ("sch", "ung", "er"), "xc": ("ção", "ñe", "í")}


def text_in(rng, language, words):
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randrange(1, 4))) for _ in range(words))


def test_languages_of_odd_and_made_up_texts(spark, rng):
    labelled = [(text_in(rng, language, 80), language) for language in SYLLABLES for _ in range(40)] + [(None, "xa"), ("x", None)]
    network = train_on(spark.createDataFrame(labelled, "text string, lang string"), per_language=30)
    assert network.languages == sorted(SYLLABLES)
    texts = [(text_in(rng, language, n), language) for language in SYLLABLES for n in (10, 90, 9000)]
    texts += [(text.upper(), language) for text, language in texts[:3]] + [(None, "und"), ("", "und"), ("12 - !?", "und")]
    found = identify_languages(spark.createDataFrame(texts, "text string, score string"), network, keep_text=True)
    expected = dict(texts)
    assert all(row.lang_pred == expected[row.text] and 0 <= row.score <= 1 for row in found.collect())


def test_without_labels_nothing_is_known(spark):
    nothing = spark.createDataFrame([], "text string, lang string")
    assert train_on(nothing) is None
    assert rows_of(identify_languages(spark.createDataFrame([("abc",)], "text string"), None)) == [("und", 0.0)]


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_held_out_documents_are_told_apart(spark, request, tables):
    folder = request.getfixturevalue(tables)
    labels = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").distinct()
    found = document_languages(spark, folder).where("held_out and lang_pred <> 'und'").join(labels, "doc_id")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.93
