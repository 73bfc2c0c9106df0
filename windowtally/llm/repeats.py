"""Removal of long word passages that an earlier document already holds.

Seed and extend. Every text leaves anchors: the smallest hash of ``seed_words``
consecutive words in each window of ``window`` words (winnowing), so that two
texts sharing a whole window share its anchor. Anchors found in different
texts are seeds. Around a seed the match is extended both ways: each window
that holds the seed, from the one ending with it to the one starting with it,
is compared with the equal windows of all other texts at once, by grouping on
the window's words. Overlapping repeated windows join into maximal repeats,
and only those are cut out. No pairs of documents are formed, so a passage
that a third of all documents share costs one row per document and window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windowtally.llm.words import slices, split_words, window_hashes, window_minima
from windowtally.plans.common import read_table

WHOLE_TEXT = -1


def _anchored_windows(texts: list[str | None], window: int, seed_words: int):
    """Per text of at least one window: its index, its windows' hashes and each window's anchor."""
    words = split_words(texts)
    anchors = window_minima(window_hashes(words.hashes, seed_words), window - seed_words + 1)
    windows = window_hashes(words.hashes, window)
    for i, (start, end) in enumerate(zip(words.first[:-1], words.first[1:])):
        if end - start >= window:
            yield i, windows[start:end - window + 1], anchors[start:end - window + 1]


def _anchor_rows(batches: Iterator[pa.RecordBatch], window: int, seed_words: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        ids = batch.column("text_id").to_numpy()
        found = [(ids[i], np.unique(anchors))
                 for i, _, anchors in _anchored_windows(batch.column("text").to_pylist(), window, seed_words)]
        if found:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat([i for i, _ in found], [len(a) for _, a in found])),
                 pa.array(np.concatenate([a for _, a in found]).view(np.int64))], ["text_id", "anchor"])


def _window_rows(batches: Iterator[pa.RecordBatch], window: int, seed_words: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        ids, text_ids = batch.column("doc_id").to_numpy(), batch.column("text_id").to_numpy()
        seeds = batch.column("seeds")
        for i, windows, anchors in _anchored_windows(batch.column("text").to_pylist(), window, seed_words):
            at = np.flatnonzero(np.isin(anchors.view(np.int64), seeds[i].values.to_numpy()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(at), ids[i])), pa.array(np.full(len(at), text_ids[i])),
                 pa.array(windows[at].view(np.int64)), pa.array(at.astype(np.int32))],
                ["doc_id", "text_id", "words", "start"])


def _cut_rows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        counts, removed, kept = [], [], []
        for text, starts in zip(batch.column("text").to_pylist(), batch.column("starts")):
            words = (text or "").encode("utf-8", "surrogatepass").split()
            keep = words
            if starts.is_valid and len(words) >= window:
                at = starts.values.to_numpy()
                steps = np.zeros(len(words) + 1, np.int64)
                if at.min() != WHOLE_TEXT:
                    np.add.at(steps, at, 1)
                    np.add.at(steps, at + window, -1)
                    keep = [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0)]
                else:
                    keep = []
            counts.append(len(words))
            removed.append(len(words) - len(keep))
            kept.append(b" ".join(keep))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(documents: DataFrame, window: int = 50, seed_words: int = 16) -> DataFrame:
    """Texts without the passages of ``window`` words or more that a smaller doc_id already holds.

    Words are runs without ASCII white space, compared as written. A word goes
    if any window covering it also starts in a document with a smaller doc_id;
    windows are judged on the input. Returns ``doc_id, n_words, n_removed,
    kept_text``, one row per input row, the kept words joined by one space.

    Null and short texts lose nothing. Rows without a doc_id lose nothing and
    count for no other row. Rows repeating a doc_id don't count against each other.
    Windows are compared by 64-bit hashes of their words.
    """
    docs = documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_id"),
                            F.octet_length("text").alias("size"))
    known = docs.where("doc_id is not null and text is not null")
    first_of_text = known.groupBy("text_id", "size").agg(F.min("doc_id").alias("first_id"))

    anchors = known.select("text_id", "text").mapInArrow(
        lambda batches: _anchor_rows(batches, window, seed_words), "text_id long, anchor long")
    seeds = (anchors.groupBy("anchor").agg(F.min("text_id").alias("low"), F.max("text_id").alias("high"))
             .where("low < high").select("anchor"))
    seeded = (anchors.join(seeds, "anchor").groupBy("text_id").agg(F.collect_set("anchor").alias("seeds"))
              .join(first_of_text, "text_id")
              .select(F.col("first_id").alias("doc_id"), "text_id", "seeds"))

    windows = (known.select("doc_id", "text_id", "text").join(seeded, ["doc_id", "text_id"]).mapInArrow(
        lambda batches: _window_rows(batches, window, seed_words),
        "doc_id long, text_id long, words long, start int"))
    earliest = (windows.groupBy("words").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                .where("low < high").select("words", "low"))
    repeated = windows.join(earliest, "words").where("doc_id > low").select("doc_id", "text_id", "start")
    copies = (known.select("doc_id", "text_id", "size").join(first_of_text, ["text_id", "size"])
              .where("doc_id > first_id").select("doc_id", "text_id", F.lit(WHOLE_TEXT).alias("start")))
    marks = repeated.unionByName(copies).groupBy("doc_id", "text_id").agg(F.collect_list("start").alias("starts"))
    return docs.select("doc_id", "text_id", "text").join(marks, ["doc_id", "text_id"], "left").mapInArrow(
        lambda batches: _cut_rows(batches, window), "doc_id long, n_words long, n_removed long, kept_text string")


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many a 50-word repeat removes, and a digest of the kept words."""
    return remove_repeated_passages(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
