import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import prose, rows_of
from windowtally.llm.licences import default_templates, scan_licences
from windowtally.llm.mixing import balanced_sample, calibrated_probabilities

SCHEMA = "doc_id long, source string, lang string, topic string, n_tokens long, probability string"


def test_expected_tokens_follow_all_targets(spark, rng):
    rows = [(i, rng.choice(["s1", "s1", "s1", "s2"]), rng.choice(["en", "en", None]), rng.choice("tu"), rng.randrange(1, 90), "x")
            for i in range(500)]
    shares = [(0, "=s1", 0.5), (0, "=s2", 0.5), (1, "=en", 0.7), (1, "", 0.3), (2, "=t", 0.2), (2, "=u", 0.8)]
    targets = spark.createDataFrame(shares, "margin int, value string, share double")
    found = calibrated_probabilities(spark.createDataFrame(rows, SCHEMA), targets).cache()
    expected = found.agg(F.sum(F.col("n_tokens") * F.col("probability"))).first()[0]
    for margin, name in enumerate(("source", "lang", "topic")):
        for value, tokens in found.groupBy(name).agg(F.sum(F.col("n_tokens") * F.col("probability"))).collect():
            share = next(s for m, v, s in shares if (m, v) == (margin, "" if value is None else f"={value}"))
            assert tokens / expected == pytest.approx(share, abs=0.002)
    assert found.agg(F.max("probability")).first()[0] == pytest.approx(1)


def test_a_tiny_combination_does_not_thin_out_the_corpus(spark):
    rows = [(i, "common", "en", "t", 100, None) for i in range(4000)] + [(4000, "rare", "xx", "t", 20, None)]
    shares = [(0, "=common", 0.99), (0, "=rare", 0.01), (1, "=en", 0.99), (1, "=xx", 0.01), (2, "=t", 1.0)]
    targets = spark.createDataFrame(shares, "margin int, value string, share double")
    found = calibrated_probabilities(spark.createDataFrame(rows, SCHEMA), targets, share=0.5).cache()
    assert found.agg(F.sum(F.col("n_tokens") * F.col("probability"))).first()[0] == pytest.approx(200_010)
    assert found.where("source = 'rare'").first()["probability"] == 1


def test_mixing_odd_tables(spark, odd_tables):
    found = balanced_sample(spark, odd_tables)
    assert found.count() == spark.read.parquet(f"{odd_tables}/documents.parquet").count()
    assert found.where("probability is null or probability < 0 or probability > 1.000001 or sampled is null").count() == 0
    assert calibrated_probabilities(spark.createDataFrame([], SCHEMA)).count() == 0


def test_licences_in_lines_and_paragraphs(spark, rng):
    texts = [
        (1, f"{prose(rng, 300)}\nReleased under the MIT License.\n{prose(rng, 3000)}", ["MIT"]),
        (2, "This program is free software: you can redistribute it and/or modify it\nunder the terms of the GNU General "
            "Public License as published by the Free\nSoftware Foundation, either version 3 of the License, or (at your "
            "option)\nany later version.\n\nmore", ["GPL-3.0"]),
        (3, "LICENSED UNDER CC BY-NC 4.0.\n\nLicensed under the Apache License, Version 2.0", ["Apache-2.0", "CC-BY-NC-4.0"]),
        (4, "the license of the version under the terms", []), (5, None, []), (6, "", []), (7, "MIT", []), (7, "MIT", []),
    ]
    rows = spark.createDataFrame([(i, text, 0.5) for i, text, _ in texts], "doc_id long, text string, similarity double")
    assert rows_of(scan_licences(rows).select("doc_id", "licences")) == [(i, names) for i, _, names in texts]
    assert rows_of(scan_licences(rows, []).select("licence").distinct()) == [(None,)]


def test_standard_texts_and_notices_within_a_line(spark, rng):
    texts = [(f"{prose(rng, 50)}\n{text}\n{prose(rng, 50)}", [name]) for name, text in default_templates()]
    texts += [("Copyright 2024 Example Ltd. All rights reserved. Licensed under the Apache License, Version 2.0.", ["Apache-2.0"])]
    rows = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(texts)], "doc_id long, text string")
    found = {row.doc_id: row.licences for row in scan_licences(rows).collect()}
    assert found == {i: names for i, (_, names) in enumerate(texts)}


def test_licences_of_one_family_are_told_apart(spark):
    texts = [
        ("GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\nCopyright (C) 2007 Free Software Foundation, Inc.", "LGPL-3.0"),
        ("This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
         "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) "
         "any later version.", "LGPL-3.0"),
        ("Licensed under the GNU Lesser General Public License, version 3.", "LGPL-3.0"),
        ("This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.", "CC-BY-ND-4.0"),
        ("// SPDX-License-Identifier: Apache-2.0\nint main();", "Apache-2.0"), ("name: x\nLicense: MIT\nauthor: y", "MIT"),
        ("SPDX-License-Identifier: GPL-2.0-only", "GPL-2.0"), ("an article on the license of a driver", None),
    ]
    rows = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(texts)], "doc_id long, text string")
    assert rows_of(scan_licences(rows).select("doc_id", "licence")) == [(i, name) for i, (_, name) in enumerate(texts)]
