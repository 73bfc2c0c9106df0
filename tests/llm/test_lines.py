from tests.llm.conftest import prose, rows_of
from windowtally.llm import lines
from windowtally.llm.lines import MIN_CHARACTERS, MIN_WORDS, remove_repeated_lines


def within_one_word(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def near(words, other):
    if max(len(words), len(other)) >= MIN_WORDS:
        return within_one_word(words, other)
    a, b = " ".join(words), " ".join(other)
    return max(len(a), len(b)) >= MIN_CHARACTERS and within_one_word(a, b)


def brute_force(rows):
    split = [(doc_id, i, line.split()) for doc_id, text in dict.fromkeys(rows) if doc_id is not None and text
             for i, line in enumerate(text.split("\n"))]
    for doc_id, text in rows:
        kept, seen = [], []
        for i, line in enumerate((text or "").split("\n")):
            words = line.split()
            gone = words and (words in seen or doc_id is not None and any(
                (d, j) < (doc_id, i) and (d != doc_id and words == other or near(words, other))
                for d, j, other in split))
            seen.append(words)
            if not gone:
                kept.append(line)
        total = len((text or "").split("\n"))
        yield doc_id, None if text is None else "\n".join(kept), total, total - len(kept)


def test_removed_lines_match_brute_force(spark, rng):
    pool = [prose(rng, n).split() for n in (1, 3, 7, 7, 8, 8, 9, 15, 16, 17, 31, 32, 33, 60)]

    def line():
        words = list(rng.choice(pool))
        edit, at = rng.choice(["none", "none", "drop", "add", "swap", "two"]), rng.randrange(len(words))
        if edit == "drop":
            del words[at]
        elif edit == "add":
            words.insert(at, prose(rng, 1))
        elif edit in ("swap", "two"):
            words[at] = prose(rng, 1)
            words[0] = prose(rng, 1) if edit == "two" else words[0]
        return rng.choice([" ", "  "]).join(words)

    rows = [(i, "\n".join(line() for _ in range(rng.randrange(1, 8)))) for i in range(60)]
    rows += [(60, None), (61, ""), (62, "\n \n"), (3, rows[3][1]), (None, rows[4][1]), (63, prose(rng, 5000))]
    found = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert rows_of(found.select("document.doc_id", "text", "n_lines", "n_removed")) == sorted(brute_force(rows), key=repr)


def test_short_lines_go_if_one_character_differs(spark):
    lines = ["Copyright 2023 Example Ltd", "Copyright 2024 Example Ltd", "Home Products About Contact",
             "Home Prodcts About Contact", "Chapter 1", "Chapter 2", "Copyright 2035 Example Ltd"]
    rows = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    found = {row.doc_id for row in remove_repeated_lines(rows).where("n_removed = 1").select("document.doc_id").collect()}
    assert found == {1, 3}


def test_lines_are_compared_across_the_limits_of_length(spark):
    """Made-up lines: one of 7 words and one of 8, one of 19 characters and one of 20, and two too short to compare."""
    lines = ["one two three four five six seven", "one two three four new five six seven", "one two three four five six other",
             "Contact us and mora", "Contact us and moral", "Contact us and morb"]
    rows = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    found = {row.doc_id for row in remove_repeated_lines(rows).where("n_removed = 1").select("document.doc_id").collect()}
    assert found == {1, 4}


def test_other_columns_are_carried_even_if_named_like_new_ones(spark):
    rows = [(1, "a b", 7, "x"), (2, "a b\nc", None, "y")]
    found = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, n_lines int, text_id string"))
    assert rows_of(found.select("document.n_lines", "document.text_id", "text")) == [(7, "x", "a b"), (None, "y", "c")]


def test_only_lines_near_another_are_spelled_out(spark, rng, monkeypatch):
    """Made-up lines: 300 unlike each other, and two that differ in their last word."""
    sizes, keep = {}, lines.stored

    def counted(rows, name):
        table = keep(rows, name)
        sizes[name] = table.count()
        return table

    monkeypatch.setattr(lines, "stored", counted)
    texts = [" ".join(f"{i}-{j}" for j in range(20)) for i in range(300)] + ["a b c d e f g h i j", "a b c d e f g h i k"]
    found = remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [row.doc_id for row in found.where("n_removed > 0").select("document.doc_id").collect()] == [301]
    # As the two share their first half, each gets 6 places for a word left out and 6 gaps from there on.
    assert sizes["line-variants"] <= 2 * 12


def test_a_full_filter_loses_no_line(spark, rng, monkeypatch):
    monkeypatch.setattr(lines, "FILTER_BITS", 64)
    test_removed_lines_match_brute_force(spark, rng)


def test_no_documents(spark):
    assert remove_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
