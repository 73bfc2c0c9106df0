"""Removal of lines that an earlier line already says, give or take one word.

Deletion neighbourhood. A line's variants are the line with any one word left
out, and the line as it stands with a gap before, between or after its words.
Two lines are within one inserted, deleted or replaced word of each other
exactly if they share a variant at the same place, so a shared key, hashed from
the variant's words and that place, also verifies the edit distance. All lines
with one key are near each other; the earliest stays and no pairs are formed.

Only a line with a near partner needs its variants. One edit leaves the first or
the last half of a line as it was, so a first pass finds the halves that
different lines of nearly the same length share. A filter of fixed size takes
them to the texts, which needn't be shuffled to be compared. Lines that share a
half get the variants with an edit in the other one.

In short lines a word is too large a part. They are compared with each other in
the same way by characters, up to one character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windowtally.llm.tables import stored
from windowtally.llm.words import RunHashes, mix, slices, split_words
from windowtally.plans.common import read_table

#: Two lines are compared by words if the longer one has this many, else by characters: one word is too large a part.
MIN_WORDS = 8
#: If the longer one has fewer characters, only exact copies go: numbered headings differ in one character too.
MIN_CHARACTERS = 20
#: Most bits of the filter for shared halves: 16 MB. When it fills up, more lines get variants, and none is missed.
FILTER_BITS = 1 << 27
FILTER_PLACES = 4
_TAIL = np.uint64(0x5851F42D4C957F2D)


@dataclass
class Lines:
    """Lines of some texts: the text each is in, its number there, and its words or characters ``starts`` up to ``ends``."""

    owner: np.ndarray
    number: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    runs: RunHashes


def split_lines(texts: list[str | None]) -> Lines:
    parts = [(text or "").split("\n") for text in texts]
    counts = np.array([len(part) for part in parts], np.int64)
    words = split_words([line for part in parts for line in part])
    owner = np.repeat(np.arange(len(texts)), counts)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    return Lines(owner, number, words.first[:-1], words.first[1:], RunHashes(words.hashes))


def short_lines(texts: list[str | None], lines: Lines) -> Lines:
    """The same lines by characters, words parted by one space; those of ``MIN_WORDS`` words or more are empty."""
    parts = [line for text in texts for line in (text or "").split("\n")]
    short = np.flatnonzero((lines.ends > lines.starts) & (lines.ends - lines.starts < MIN_WORDS))
    codes = [b" ".join(parts[i].encode("utf-8", "surrogatepass").split()).decode("utf-8", "surrogatepass")
             .encode("utf-32-le", "surrogatepass") for i in short]
    sizes = np.zeros(len(parts), np.int64)
    sizes[short] = [len(code) // 4 for code in codes]
    ends = np.cumsum(sizes)
    hashes = mix(np.frombuffer(b"".join(codes), np.uint32).astype(np.uint64) + _TAIL)
    return Lines(lines.owner, lines.number, ends - sizes, ends, RunHashes(hashes))


def _packed(frame: DataFrame) -> DataFrame:
    """``frame`` with ``packed`` and ``size`` for ``text``: compressed, texts take half the room in a shuffle."""
    names = [name for name in frame.columns if name != "text"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch in slices(batches):
            texts = [text if text is None else text.encode("utf-8", "surrogatepass") for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in names),
                 pa.array([text if text is None else codec.compress(text, asbytes=True) for text in texts], pa.binary()),
                 pa.array([text if text is None else len(text) for text in texts], pa.int64())], [*names, "packed", "size"])

    return frame.mapInArrow(pack, frame.select(*names).schema.add("packed", "binary").add("size", "long"))


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """Pieces of packed batches, each with its texts."""
    codec = pa.Codec("zstd")
    for batch in slices(batches, size="size"):
        yield batch, [text if text is None else codec.decompress(text, size, asbytes=True).decode("utf-8", "surrogatepass")
                      for text, size in zip(batch.column("packed").to_pylist(), batch.column("size").to_pylist())]


def _halves(unit: Lines, at: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each line's first and last half, and which of them count.

    The first two are shared with lines as long or longer by one, the others with lines shorter by one.
    Both lines of a pair take half the length of the shorter one, and mix that length into the hash.
    """
    starts, ends = unit.starts[at], unit.ends[at]
    sizes = ends - starts
    keys, used = [], []
    for shorter, fits in ((sizes, sizes >= least - 1), (sizes - 1, sizes >= least)):
        half, tag = np.where(fits, shorter // 2, 0), mix(shorter.astype(np.uint64))
        keys += [unit.runs.of(starts, starts + half) ^ tag, unit.runs.of(ends - half, ends) ^ tag ^ _TAIL]
        used += [fits, fits]
    return np.stack(keys, 1), np.stack(used, 1)


def _half_lists(lines: Lines, short: Lines, at: np.ndarray) -> pa.ListArray:
    keys, used = (np.concatenate(both, 1) for both in zip(_halves(lines, at, MIN_WORDS), _halves(short, at, MIN_CHARACTERS)))
    offsets = np.concatenate([[0], np.cumsum(used.sum(axis=1))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[used].view(np.int64)))


def _different_lines(texts: list[str | None]) -> tuple[Lines, np.ndarray, np.ndarray]:
    """The lines of ``texts``, their hashes, and which to compare: each different line of a text at its first place, but no blank ones."""
    lines = split_lines(texts)
    keys = lines.runs.of(lines.starts, lines.ends)
    order = np.lexsort((lines.number, keys, lines.owner))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(lines.owner[order]) != 0) | (keys[order][1:] != keys[order][:-1])
    return lines, keys, order[new & (lines.ends > lines.starts)[order]]


def _line_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts = batch.column("text").to_pylist()
        lines, keys, at = _different_lines(texts)
        yield pa.RecordBatch.from_arrays(
            [batch.column(name).take(pa.array(lines.owner[at])) for name in ("doc_id", "text_id")]
            + [pa.array(lines.number[at].astype(np.int32)), pa.array(keys[at].view(np.int64)),
               _half_lists(lines, short_lines(texts, lines), at)],
            ["doc_id", "text_id", "line", "key", "halves"])


def _filter_of(keys: DataFrame, name: str) -> np.ndarray:
    """A Bloom filter of the hashes in the column ``name``: each sets ``FILTER_PLACES`` bits."""
    size = min(FILTER_BITS, max(1 << 16, 1 << (32 * keys.count()).bit_length()))
    places = F.explode(F.array(*[F.expr(f"pmod(({name} & 4294967295L) + {i}L * shiftrightunsigned({name}, 32), {size}L)")
                                 for i in range(FILTER_PLACES)]))
    bits = keys.select(places.alias("place")).groupBy(F.expr("div(place, 64L)").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place % 64L as int))")).alias("bits")).toArrow()
    held = np.zeros(size // 64, np.uint64)
    held[bits["word"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)
    return held


def _may_hold(held: np.ndarray, keys: np.ndarray) -> np.ndarray:
    found = np.ones(keys.shape, bool)
    for i in range(FILTER_PLACES):
        place = (keys & np.uint64(0xFFFFFFFF)) + np.uint64(i) * (keys >> np.uint64(32))
        words = held[(place >> np.uint64(6)) & np.uint64(len(held) - 1)]
        found &= (words >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
    return found


def _with_keys_of(rows: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """``rows`` joined to ``keys`` by the hash ``name``; rows that match nothing are mostly left out before any shuffle."""
    sent = rows.sparkSession.sparkContext.broadcast(_filter_of(keys, name))

    def matching(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_may_hold(sent.value, batch.column(name).to_numpy().view(np.uint64))))

    return rows.mapInArrow(matching, rows.schema).join(keys, name)


def _places(line: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line once for every place from ``first`` up to ``end``, and those places."""
    counts = np.maximum(end - first, 0)
    return np.repeat(line, counts), np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)


def _variants(lines: Lines, at: np.ndarray, least: int, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lines, and for each a variant: a word or character left out, or a gap, with its place.

    A line that shares its first half has places from there on, one that shares its last half those before.
    Lines one short of ``least`` only have gaps, so they meet longer lines and not each other.
    """
    keys, used = _halves(lines, at, least)
    shared = _may_hold(held, keys) & used
    some = shared.any(axis=1)
    at, shared = at[some], shared[some]
    sizes = lines.ends[at] - lines.starts[at]
    begins, ends = shared[:, 0] | shared[:, 2], shared[:, 1] | shared[:, 3]
    line, place = _places(at, np.where(ends, 0, (sizes - 1) // 2), np.where(sizes < least, 0, np.where(begins, sizes, sizes // 2)))
    gap_line, gap = _places(at, np.where(shared[:, 1], 0, sizes // 2), np.where(shared[:, 0], sizes + 1, sizes // 2))
    starts = lines.starts[line]
    variants = np.concatenate([lines.runs.without(starts, lines.ends[line], starts + place),
                               lines.runs.of(lines.starts[gap_line], lines.ends[gap_line])])
    return np.concatenate([line, gap_line]), mix(variants + np.concatenate([place, gap]).astype(np.uint64))


def _variant_rows(texts: DataFrame, shared: np.ndarray) -> DataFrame:
    """Variants of the lines with a half in the filter ``shared``, by words and, for short lines, by characters."""
    sent = texts.sparkSession.sparkContext.broadcast(shared)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            lines, keys, at = _different_lines(texts)
            both = [_variants(lines, at, MIN_WORDS, sent.value),
                    _variants(short_lines(texts, lines), at, MIN_CHARACTERS, sent.value)]
            line, variants = (np.concatenate(column) for column in zip(*both))
            yield pa.RecordBatch.from_arrays(
                [batch.column(name).take(pa.array(lines.owner[line])) for name in ("doc_id", "text_id")]
                + [pa.array(lines.number[line].astype(np.int32)), pa.array(keys[line].view(np.int64)),
                   pa.array(variants.view(np.int64))],
                ["doc_id", "text_id", "line", "key", "variant"])

    return texts.mapInArrow(rows, "doc_id long, text_id long, line int, key long, variant long")


def _cut_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in _unpacked(batches):
        lines = split_lines(texts)
        keys = lines.runs.of(lines.starts, lines.ends)
        base = np.searchsorted(lines.owner, np.arange(batch.num_rows + 1))
        kept, removed = [], []
        for i, (text, gone) in enumerate(zip(texts, batch.column("gone").to_pylist())):
            first, last = base[i], base[i + 1]
            keep = np.zeros(last - first, bool)
            keep[np.unique(keys[first:last], return_index=True)[1]] = True
            keep[gone or []] = False
            keep |= lines.starts[first:last] == lines.ends[first:last]
            removed.append(int((~keep).sum()))
            kept.append(text if keep.all() else "\n".join(
                line for line, stays in zip(text.split("\n"), keep) if stays))
        yield pa.RecordBatch.from_arrays(
            [batch.column("document"), pa.array(kept, pa.string()),
             pa.array(np.diff(base), pa.int64()), pa.array(removed, pa.int64())],
            ["document", "text", "n_lines", "n_removed"])


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """Texts without the lines that an earlier line repeats exactly or up to one word.

    Earlier means a smaller doc_id, or the same document further up. Words are
    runs without ASCII white space, compared as written. If neither line has
    ``MIN_WORDS`` words, they may differ in one character; if neither has
    ``MIN_CHARACTERS`` characters, in none. Blank lines never go. Lines are
    judged on the input, so in a chain of near lines only the first stays.

    Returns ``document`` (a struct of all other input columns), ``text``,
    ``n_lines`` and ``n_removed``, one row per input row. Null texts stay null
    with one line. Rows without a doc_id lose only repeats within their own
    text. Rows with the same doc_id don't lose exact copies to each other.
    """
    rest = F.struct(*[documents[name] for name in documents.columns if name != "text"])
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_id"),
                            "text", rest.alias("document"))
    known = docs.where("doc_id is not null and text is not null").select("doc_id", "text_id", "text")
    lines = stored(known.mapInArrow(_line_rows, "doc_id long, text_id long, line int, key long, halves array<long>"),
                   "lines")
    repeated = stored(lines.groupBy("key").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
                      .where("first_doc < last_doc").select("key", "first_doc"), "repeated-lines")
    copies = _with_keys_of(lines.drop("halves"), repeated, "key").where("doc_id > first_doc").select("doc_id", "text_id", "line")

    shared = stored(lines.select("key", F.explode("halves").alias("half")).groupBy("half")
                    .agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low < high").select("half"), "shared-halves")
    variants = stored(_variant_rows(known, _filter_of(shared, "half")), "line-variants")
    place = F.struct("doc_id", "line")
    earliest = stored(variants.groupBy("variant").agg(F.min(place).alias("first"), F.min("key").alias("low"), F.max("key").alias("high"))
                      .where("low < high").select("variant", "first"), "earliest-variants")
    near = _with_keys_of(variants.drop("key"), earliest, "variant").where(place > F.col("first")).select("doc_id", "text_id", "line")

    gone = copies.unionByName(near).groupBy("doc_id", "text_id").agg(F.collect_set("line").alias("gone"))
    return _packed(docs).join(gone, ["doc_id", "text_id"], "left").select("document", "packed", "size", "gone").mapInArrow(
        _cut_rows, f"document {docs.schema['document'].dataType.simpleString()}, text string, "
                   "n_lines long, n_removed long")


def repeated_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without its repeated lines, and how many went."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(documents).select("document.doc_id", "text", "n_lines", "n_removed")
