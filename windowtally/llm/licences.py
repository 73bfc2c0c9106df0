"""Licence notices in texts, found by comparing passages with templates.

Passages are lines, paragraphs, and for each template the word windows of its
length. Where several licences match in one place, the most similar one counts.

Texts and templates are reduced to lower-case words. The similarity of a passage
and a template is the Dice coefficient of their sets of word pairs. Only templates
whose size can still reach the threshold are compared with a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from windowtally.llm.words import NOT_ALPHANUMERIC, slices, split_words, window_hashes
from windowtally.plans.common import read_table

#: GNU licences: name, version and the start of the full text after the title.
GNU_LICENCES = {
    "GPL-2.0": ("GNU General Public License", "2", "June 1991 Copyright (C) 1989, 1991"),
    "GPL-3.0": ("GNU General Public License", "3", "29 June 2007 Copyright (C) 2007"),
    "AGPL-3.0": ("GNU Affero General Public License", "3", "19 November 2007 Copyright (C) 2007"),
    "LGPL-2.0": ("GNU Library General Public License", "2", "June 1991 Copyright (C) 1991"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1", "February 1999 Copyright (C) 1991, 1999"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3", "29 June 2007 Copyright (C) 2007"),
}
#: Creative Commons licences by the letters in their short names.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
#: Ways to name the other licences in a one-line notice.
LICENCE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Apache-2.0": ["the Apache License, Version 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
}
NOTICES = ["Licensed under {}", "Released under {}", "Distributed under {}", "This work is licensed under {}",
           "This project is licensed under the terms of {}"]
#: Notices that give a licence by its identifier.
IDENTIFIER_NOTICES = ["SPDX-License-Identifier: {}", "License: {}", "Licensed under {}"]
GNU_HEADER = """This {subject} is free software; you can redistribute it and/or modify it under the terms of the {name} as
    published by the Free Software Foundation; either version {version} of the License, or (at your option) any later
    version."""
CREATIVE_COMMONS_PASSAGE = """By exercising the Licensed Rights (defined below), You accept and agree to be bound by the
    terms and conditions of this Creative Commons {name} 4.0 International Public License ("Public License")."""
#: Standard file headers, and the passages by which full licence texts are told apart.
PASSAGES = {
    "MIT": [
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to
        the following conditions:""",
    ],
    "ISC": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all
        copies.""",
    ],
    "Apache-2.0": [
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0""",
        """Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE,
        REPRODUCTION, AND DISTRIBUTION""",
    ],
    "BSD-2-Clause": [
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: 1. Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must
        reproduce the above copyright notice, this list of conditions and the following disclaimer in the
        documentation and/or other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY
        THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES""",
    ],
    "BSD-3-Clause": [
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: 1. Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must
        reproduce the above copyright notice, this list of conditions and the following disclaimer in the
        documentation and/or other materials provided with the distribution. 3. Neither the name of the
        copyright holder nor the names of its contributors may be used to endorse or promote products
        derived from this software without specific prior written permission. THIS SOFTWARE IS PROVIDED BY
        THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES""",
    ],
    "MPL-2.0": [
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
        """Mozilla Public License Version 2.0 1. Definitions 1.1. "Contributor" means each individual or legal entity
        that creates, contributes to the creation of, or owns Covered Software.""",
    ],
}

#: Word pairs up to which a template counts as short.
SHORT_TEMPLATE = 4


def default_templates() -> list[tuple[str, str]]:
    """Licence identifiers with the notices, file headers and passages that state them."""
    names, passages = dict(LICENCE_NAMES), [(licence, text) for licence, texts in PASSAGES.items() for text in texts]
    for licence, (name, version, edition) in GNU_LICENCES.items():
        names[licence] = [f"the {name}, version {version}"]
        passages.append((licence, f"{name} Version {version}, {edition} Free Software Foundation, Inc."))
        passages += [(licence, GNU_HEADER.format(subject=subject, name=name, version=version))
                     for subject in ("program", "library")]
    for letters, name in CREATIVE_COMMONS.items():
        names[f"CC-{letters}-4.0"] = [f"CC {letters} 4.0", f"a Creative Commons {name} 4.0 International License"]
        passages.append((f"CC-{letters}-4.0", CREATIVE_COMMONS_PASSAGE.format(name=name)))
    notices = [(licence, notice.format(name)) for licence, known in names.items() for name in known for notice in NOTICES]
    return notices + [(licence, notice.format(licence)) for licence in names for notice in IDENTIFIER_NOTICES] + passages


def _passages(lines: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """First and last word of each line and of each paragraph: lines of one text without an empty one between."""
    full = np.flatnonzero(ends > starts)
    if not len(full):
        return np.empty((0, 2), np.int64)
    new = np.append(True, (np.diff(full) > 1) | (np.diff(lines[full]) != 0))
    first = full[new]
    last = full[np.append(np.flatnonzero(new)[1:] - 1, len(full) - 1)]
    paragraphs = np.stack([starts[first], ends[last]], 1)[last > first]
    return np.concatenate([np.stack([starts[full], ends[full]], 1), paragraphs])


def _windows(places: np.ndarray, text_of: np.ndarray, first: np.ndarray, size: int, fewest: float) -> np.ndarray:
    """First and last word of windows of ``size`` words that hold at least ``fewest`` of a template's pairs.

    ``places`` are those of the template's pairs, ``text_of`` their texts, which start at the words ``first``.
    """
    held = np.searchsorted(places, places + size - 1) - np.arange(len(places))
    enough = held >= fewest
    text = text_of[enough]
    starts = np.maximum(np.minimum(places[enough], first[text + 1] - size), first[text])
    return np.unique(np.stack([starts, np.minimum(starts + size, first[text + 1])], 1), axis=0)


def _best_in_place(matches: list[tuple[float, str, int, int]]) -> dict[str, float]:
    """Similarity by licence, without matches that share most of their words with a better one of another licence."""
    kept: list[tuple[float, str, int, int]] = []
    for match in sorted(set(matches), key=lambda m: (-m[0], m[2] - m[3], m[1])):
        _, name, start, end = match
        if not any(other != name and 2 * (min(end, e) - max(start, s)) > min(end - start, e - s) for _, other, s, e in kept):
            kept.append(match)
    return {name: dice for dice, name, _, _ in reversed(kept)}


def scan_licences(documents: DataFrame, templates: list[tuple[str, str]] | None = None,
                  threshold: float = 0.8) -> DataFrame:
    """Licences stated in each document.

    Returns ``doc_id, licences`` (names found in any line or paragraph, sorted),
    ``licence`` (the best match, ties to the first name) and ``similarity``, one
    row per input row. Texts without a match, empty and null ones have no
    licences and a null best match. Repeated rows are judged one by one, and texts
    are read whole, however long. Templates need at least two words.
    """
    templates = default_templates() if templates is None else templates
    words = split_words([text for _, text in templates], NOT_ALPHANUMERIC, lower=True)
    pairs = window_hashes(words.hashes, 2)
    known = [(name, set(pairs[start:end - 1].tolist()))
             for (name, _), start, end in zip(templates, words.first[:-1], words.first[1:]) if end - start > 1]
    vocabulary = np.array(sorted(set().union(*(pairs for _, pairs in known))), np.uint64)
    least = threshold / (2 - threshold)
    sizes = [int(end - start) for start, end in zip(words.first[:-1], words.first[1:]) if end - start > 1]
    member = np.array([np.isin(vocabulary, np.array(list(template), np.uint64)) for _, template in known], bool)
    # Short templates are sought in word windows only: their few pairs occur in too many passages.
    long_enough = [(name, template) for name, template in known if len(template) > SHORT_TEMPLATE]
    fewest = least * min((len(template) for _, template in long_enough), default=1)

    def best_match(passage: set[int]) -> Iterator[tuple[float, str]]:
        for name, template in long_enough:
            if least * len(template) <= len(passage) <= len(template) / least:
                dice = 2 * len(passage & template) / (len(passage) + len(template))
                if dice >= threshold:
                    yield dice, name

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            parts = [(text or "").split("\n") for text in batch.column("text").to_pylist()]
            owner = np.repeat(np.arange(len(parts)), [len(part) for part in parts])
            words = split_words([line for part in parts for line in part], NOT_ALPHANUMERIC, lower=True)
            pairs = np.append(window_hashes(words.hashes, 2), np.uint64(0))
            at = np.searchsorted(vocabulary, pairs).clip(max=len(vocabulary) - 1)
            hit = vocabulary[at] == pairs if known else pairs < 0
            hits = np.concatenate([[0], np.cumsum(hit)])
            passages = _passages(owner, words.first[:-1], words.first[1:])
            passages = passages[(passages[:, 1] - passages[:, 0] > 1)]
            passages = passages[hits[passages[:, 1] - 1] - hits[passages[:, 0]] >= fewest]
            texts = owner[np.searchsorted(words.first, passages[:, 0], "right") - 1]
            matches: list[list[tuple[float, str, int, int]]] = [[] for _ in parts]
            for text, (start, end) in zip(texts, passages.tolist()):
                for dice, name in best_match(set(pairs[start:end - 1].tolist())):
                    matches[text].append((dice, name, start, end))
            first = words.first[np.concatenate([[0], np.cumsum([len(part) for part in parts])])]
            places = np.flatnonzero(hit)
            text_of = np.searchsorted(first, places, "right") - 1
            inside = places + 1 < first[text_of + 1]
            places, text_of = places[inside], text_of[inside]
            for (name, template), size, members in zip(known, sizes, member):
                own = members[at[places]]
                for start, end in _windows(places[own], text_of[own], first, size, least * len(template)).tolist():
                    window = set(pairs[start:end - 1].tolist())
                    dice = 2 * len(window & template) / (len(window) + len(template))
                    if dice >= threshold:
                        matches[np.searchsorted(first, start, "right") - 1].append((dice, name, start, end))
            found = [_best_in_place(of_text) for of_text in matches]
            best = [min(names, key=lambda name: (-names[name], name)) if names else None for names in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([sorted(names) for names in found], pa.list_(pa.string())),
                 pa.array(best, pa.string()), pa.array([names.get(name) for names, name in zip(found, best)], pa.float64())],
                ["doc_id", "licences", "licence", "similarity"])

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {doc_id}, licences array<string>, licence string, similarity double")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return scan_licences(read_table(spark, tables_dir, "documents"))
