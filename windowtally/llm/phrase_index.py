"""Positional inverted index over a corpus, and the search for benchmark passages in it.

The index is split by documents: each segment is one row of a stored table and
holds the sorted terms of some documents, every position of each term and the
documents' first positions. Benchmark items are cut into windows of ``window``
words. In a segment, a window whose terms don't all occur is out at once; for
the others the positions of the rarest term are intersected with the offset
lists of the next rarest, until none is left or a phrase is found.

The corpus is read once. Each block of benchmark items reads the index, so the
items in memory are bounded however large the benchmark is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windowtally.llm.tables import stored
from windowtally.llm.words import NOT_ALPHANUMERIC, slices, split_words
from windowtally.plans.common import read_table

#: Characters of benchmark text searched for in one pass over the index.
BLOCK_CHARS = 8_000_000
#: Unused positions between two documents of a segment, so that no match spans both.
GAP = 16
SEGMENT_SCHEMA = "segment long, doc_ids array<long>, first array<int>, terms binary, ends binary, steps binary"
MATCH_SCHEMA = ("segment long, place int, doc_id long, n_words long, hits array<int>, "
                "items array<string>, near_items array<string>")


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for batch in slices(batches):
        words = split_words(batch.column("text").to_pylist(), NOT_ALPHANUMERIC, lower=True)
        place = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
        order = np.argsort(words.hashes, kind="stable")
        ranked = words.hashes[order]
        ends = np.append(np.flatnonzero(ranked[1:] != ranked[:-1]) + 1, len(ranked)) if len(ranked) else order
        yield pa.RecordBatch.from_arrays(
            [pa.array([number]), pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
             pa.array([(words.first + GAP * np.arange(len(words.first))).astype(np.int32)], pa.list_(pa.int32())),
             pa.array([ranked[ends - 1].tobytes()], pa.binary()), pa.array([ends.astype(np.int32).tobytes()], pa.binary()),
             pa.array([np.diff(order + GAP * place[order], prepend=0).astype(np.int32).tobytes()], pa.binary())],
            ["segment", "doc_ids", "first", "terms", "ends", "steps"])
        number += 1


def build_index(documents: DataFrame) -> DataFrame:
    """Store the positional index of ``documents`` (``doc_id, text``), one row per segment."""
    return stored(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_segments, SEGMENT_SCHEMA),
                  "phrase-index")


def benchmark_windows(items: list[tuple[str, str]], window: int) -> dict[int, tuple[np.ndarray, list[set[str]]]]:
    """Distinct windows by length: a matrix of word hashes, and the items each window comes from."""
    words = split_words([text for _, text in items], NOT_ALPHANUMERIC, lower=True)
    found: dict[int, dict[bytes, set[str]]] = {}
    for (item, _), start, end in zip(items, words.first[:-1], words.first[1:]):
        size = min(window, end - start)
        for at in range(start, end - size + 1) if size else ():
            found.setdefault(int(size), {}).setdefault(words.hashes[at:at + size].tobytes(), set()).add(item)
    return {size: (np.frombuffer(b"".join(rows), np.uint64).reshape(-1, size), list(rows.values()))
            for size, rows in found.items()}


def intersect(lists: list[np.ndarray], offsets: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts at which every term stands at its offset, and starts where each is within ``slack`` words of it.

    ``lists`` are ascending positions, the shortest first.
    """
    starts = lists[0] - offsets[0]
    exact = np.ones(len(starts), bool)
    for positions, offset in zip(lists[1:], offsets[1:]):
        wanted = starts + offset
        near = positions[np.searchsorted(positions, wanted - slack).clip(max=len(positions) - 1)]
        here = positions[np.searchsorted(positions, wanted).clip(max=len(positions) - 1)] == wanted
        close = here | (np.abs(near - wanted) <= slack)
        starts, exact = starts[close], (exact & here)[close]
        if not len(starts):
            break
    return starts[exact], starts[~exact]


def _search_segment(row: dict, windows: dict, slack: int) -> Iterator[tuple]:
    terms, ends = np.frombuffer(row["terms"], np.uint64), np.frombuffer(row["ends"], np.int32)
    positions = np.cumsum(np.frombuffer(row["steps"], np.int32), dtype=np.int64)
    first = np.asarray(row["first"])
    hits = np.zeros(first[-1] + 1, np.int64)
    items: dict[int, set[str]] = {}
    near_items: dict[int, set[str]] = {}
    for size, (wanted, owners) in windows.items() if len(terms) else ():
        rank = np.searchsorted(terms, wanted).clip(max=len(terms) - 1)
        lengths = np.diff(ends, prepend=0)[rank]
        for k in np.flatnonzero((terms[rank] == wanted).all(axis=1)):
            rarest = np.argsort(lengths[k], kind="stable")
            lists = [positions[ends[r] - n:ends[r]] for r, n in zip(rank[k][rarest], lengths[k][rarest])]
            for starts, found, counts in zip(intersect(lists, rarest, slack), (items, near_items), (True, False)):
                place = np.searchsorted(first, starts, "right") - 1
                inside = (place >= 0) & (starts + size <= first[np.minimum(place + 1, len(first) - 1)] - GAP)
                for start, doc in zip(starts[inside], place[inside]):
                    found.setdefault(int(doc), set()).update(owners[k])
                    if counts:
                        hits[start] += 1
                        hits[start + size] -= 1
    hit = np.cumsum(hits[:-1]) > 0
    for place, (doc_id, start, end) in enumerate(zip(row["doc_ids"], first[:-1], first[1:])):
        in_doc = items.get(place, set())
        yield (row["segment"], place, doc_id, int(end - start) - GAP,
               np.flatnonzero(hit[start:end]).tolist() if in_doc else [],
               sorted(in_doc), sorted(near_items.get(place, set()) - in_doc))


def search_index(index: DataFrame, items: list[tuple[str, str]], window: int, slack: int) -> DataFrame:
    """Occurrences of some items' windows in every document of the index, one row per document."""
    windows = index.sparkSession.sparkContext.broadcast(benchmark_windows(items, window))
    names = ["segment", "place", "doc_id", "n_words", "hits", "items", "near_items"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.string()),
             pa.list_(pa.string())]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                rows = list(zip(*_search_segment(batch.slice(i, 1).to_pylist()[0], windows.value, slack)))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(rows, types)], names)

    return index.mapInArrow(search, MATCH_SCHEMA)


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = 13, slack: int = 2,
                            one_in: int = 20) -> DataFrame:
    """How much of each document is benchmark text.

    Words are runs of letters a-z, digits and non-ASCII characters after
    lower-casing A-Z. An item's windows are its runs of ``window`` words; a
    shorter item is one window, an item without words has none. Returns per
    document row ``doc_id, n_words, n_hit`` (words inside an occurrence of a
    window), ``items`` (ids, as sorted strings, of the items found),
    ``near_items`` (items found only with words up to ``slack`` places off) and
    ``contaminated``: at least one in ``one_in`` of its words is hit. ``slack``
    may be up to ``GAP``.

    Null texts have no words and are never contaminated. Items without an id
    are left out. Repeated items count once.
    """
    index = build_index(documents)
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where(
        "item is not null and text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        matches = search_index(index, [tuple(row) for row in part.collect()], window, slack)
        found = matches if found is None else found.unionByName(matches)
    if blocks > 1:
        union = {name: F.sort_array(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name)
                 for name in ("hits", "items", "near_items")}
        found = found.groupBy("segment", "place").agg(
            F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), *union.values())
    n_hit = F.size("hits").cast("long")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), "items",
                        F.array_except("near_items", "items").alias("near_items"),
                        ((n_hit > 0) & (n_hit * one_in >= F.col("n_words"))).alias("contaminated"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages of 13 words found in each document; contaminated from a twentieth of its words."""
    found = find_benchmark_passages(read_table(spark, tables_dir, "documents"),
                                    read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
        F.size("near_items").cast("long").alias("n_near_items"))
