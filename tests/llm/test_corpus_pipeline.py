from corpus_pipeline import keep_known_languages
from tests.llm.test_language_id import SYLLABLES, text_in

COLUMNS = "doc_id long, text string, lang string"


def test_junk_and_unknown_languages_are_dropped(spark, rng):
    clean = [(i, text_in(rng, language, 80), language) for i, language in enumerate(sorted(SYLLABLES) * 40)]
    # Made-up junk: symbols with few letters, and a language without labels.
    junk = ["".join(rng.choices("0123456789|-=_#*/.;:%&{}[]<>x", k=500)) for _ in range(5)]
    junk += [" ".join("".join(rng.choices("оеаинтсрвл", k=6)) for _ in range(80)) for _ in range(5)] + ["12 - !?", "", None]
    rows = clean + [(1000 + i, text, None) for i, text in enumerate(junk)]
    kept = keep_known_languages(spark, spark.createDataFrame(rows, COLUMNS), "")
    assert sorted(row.doc_id for row in kept.collect()) == [row[0] for row in clean]


def test_documents_with_letters_stay_without_labels(spark):
    rows = [(1, "some words", None), (2, "123", None), (3, None, None)]
    assert [row.doc_id for row in keep_known_languages(spark, spark.createDataFrame(rows, COLUMNS), "").collect()] == [1]
