"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

A document is its set of distinct word shingles. Each of ``SYMBOLS`` minimum
hashes leaves a 16-bit symbol, so that two signatures differ in a share of
places close to one minus the Jaccard similarity of their sets. Signatures are
cut into ``CHUNKS`` chunks. If two of them differ in fewer than
``2 * CHUNKS`` places, some chunk has at most one error (pigeonhole), so
every chunk is indexed once for each place that may be wrong, without that
place. Signatures that share a key are candidates, and candidates are confirmed
on their full shingle sets.

Only components are wanted, so a group sharing a key isn't expanded into pairs.
Its members are first compared with its centre, the member that shares most
keys. The centre's near-duplicates form one component with it. Each other
member still has to be held against its neighbours, all documents compared with
the same centre. Two sets that are similar enough share one of their first
shingles when those that the centre lacks come first (prefix filtering), so a
join on these shingles finds every link that is left.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windowtally.llm.components import connected_components
from windowtally.llm.tables import stored
from windowtally.llm.words import mix, slices, split_words, window_hashes
from windowtally.plans.common import read_table

CHUNKS = 10
CHUNK_SYMBOLS = 4
SYMBOLS = CHUNKS * CHUNK_SYMBOLS
#: Shingles before a shared one that are looked through for an earlier match of the same pair.
RECENT = 8
_MULTIPLIERS = np.random.default_rng(13).integers(1, 2**63, (SYMBOLS, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: list[str | None], size: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``size`` words; all words as one run if there are fewer."""
    words = split_words(texts, lower=True)
    runs = window_hashes(words.hashes, size)
    for start, end in zip(words.first[:-1], words.first[1:]):
        if end - start >= size:
            yield np.unique(runs[start:end - size + 1])
        else:
            yield window_hashes(words.hashes[start:end], end - start) if end > start else words.hashes[:0]


def signature(shingles: np.ndarray) -> np.ndarray:
    """16 bits of the smallest hash under each of ``SYMBOLS`` orders."""
    return (mix((shingles * _MULTIPLIERS).min(axis=1)) & np.uint64(0xFFFF)).astype(np.uint16)


def _signature_rows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets = list(shingle_sets(batch.column("text").to_pylist(), size))
        sums = [(int(s.sum()), int(mix(s).sum())) if len(s) else (None, None) for s in sets]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
             *(pa.array([x if x is None else x - 2**63 for x in column], pa.int64()) for column in zip(*sums)),
             pa.array([signature(s).tobytes() if len(s) else None for s in sets], pa.binary())],
            ["doc_id", "n_shingles", "set_a", "set_b", "signature"])


def _key_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each chunk's keys: its symbols with one of them left out, tagged with the chunk and that place."""
    for batch in batches:
        if not batch.num_rows:
            continue
        symbols = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16)
        symbols = symbols.reshape(-1, CHUNKS, CHUNK_SYMBOLS).astype(np.uint64)
        keys = np.empty(symbols.shape, np.uint64)
        for place in range(CHUNK_SYMBOLS):
            key = np.arange(CHUNKS, dtype=np.uint64)[None] * np.uint64(CHUNK_SYMBOLS) + np.uint64(place)
            for other in range(CHUNK_SYMBOLS):
                if other != place:
                    key = key << np.uint64(16) | symbols[:, :, other]
            keys[:, :, place] = key
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys.reshape(-1).view(np.int64)),
             pa.array(np.repeat(batch.column("doc_id").to_numpy(), SYMBOLS))], ["key", "doc_id"])


def _compared(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Whether ``a`` and ``b`` are linked, with the set size of ``a`` and its first shingles.

    Shingles that ``b`` lacks come first, then the others, both in the order of
    their hashes. Behind the first ``100 - percent`` hundredths too few are left
    for a link.
    """
    for batch in slices(batches, "text_a", "text_b"):
        linked, sizes, first = [], [], []
        for left, right in zip(batch.column("text_a").to_pylist(), batch.column("text_b").to_pylist()):
            a, b = shingle_sets([left, right], size)
            common = np.isin(a, b, assume_unique=True)
            shared = int(common.sum())
            linked.append(100 * shared >= percent * (len(a) + len(b) - shared))
            sizes.append(len(a))
            first.append(np.concatenate([a[~common], a[common]])[:(100 - percent) * len(a) // 100 + 1].view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("a"), batch.column("b"), pa.array(linked, pa.bool_()), pa.array(sizes, pa.int64()),
             pa.array(first, pa.list_(pa.int64()))], ["a", "b", "linked", "size", "first"])


def _size_class(size: str) -> Column:
    """Sizes within about five hundredths of each other share a class."""
    return F.floor(F.log(F.expr(size)) / math.log(1.05))


def _neighbour_pairs(compared: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of documents around one centre that may be linked but aren't in one component yet.

    At each place of a set, the shingles from there on can be shared. They bound
    the size of the other set (``room``). The join on classes of sizes within
    that bound keeps the many documents near a centre away from those far from it.

    A document may have several centres. Two documents that have the same
    largest one (``home``) are only paired there. Those that share many shingles
    are paired at the first, and at later ones only if none of the ``RECENT``
    before them is shared.
    """
    components = components.withColumnRenamed("node", "doc_id")
    centres = compared.groupBy(F.col("b").alias("doc_id")).agg(F.count("*").alias("n")).join(components, "doc_id", "left").select(
        F.col("doc_id").alias("centre"), "n", F.coalesce("component", "doc_id").alias("main"))
    members = stored(
        compared.select(F.col("a").alias("doc_id"), F.col("b").alias("centre"), "size", "first")
        .join(components, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
        .join(centres, "centre"), "neighbours")
    homes = members.groupBy("doc_id").agg(F.max_by("centre", F.struct("n", "centre")).alias("home"))
    unsettled = members.where("component <> main").select("centre").distinct()
    shingles = members.join(unsettled, "centre", "left_semi").join(homes, "doc_id").select(
        "centre", "home", "doc_id", "component", "main", "size", "first",
        F.posexplode("first").alias("place", "shingle")).withColumns({
            "room": F.expr(f"{100 + percent} * (size - place) div {percent} - size"),
            "recent": F.expr(f"slice(first, greatest(place - {RECENT}, 0) + 1, least(place, {RECENT}))")}).drop("first")
    apart = shingles.where("component <> main").select(
        "centre", "shingle", F.col("doc_id").alias("a"), F.col("component").alias("own"), F.col("size").alias("own_size"),
        F.col("room").alias("own_room"), F.col("home").alias("own_home"), F.col("recent").alias("own_recent"),
        F.explode(F.sequence(_size_class(f"least({percent} * size / 100, room)"), _size_class("room"))).alias("class"))
    return apart.join(shingles.withColumn("class", _size_class("size")), ["centre", "shingle", "class"]).where(
        "own <> component and size <= own_room and own_size <= room and (own_home <> home or home = centre) "
        "and not arrays_overlap(own_recent, recent)").select(
        F.greatest("a", "doc_id").alias("a"), F.least("a", "doc_id").alias("b")).distinct()


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` / 100.

    Words are runs without ASCII white space after lower-casing A-Z. Sets hold
    the distinct runs of ``shingle_words`` words; a shorter text is one run of
    all its words. Returns per document row ``doc_id, n_shingles,
    component_id`` (smallest doc_id reachable over links) and ``kept`` (whether
    that is the document itself).

    Texts without words and nulls link with nothing and are kept. Rows without
    a doc_id take no part: their component is null and they are kept. Rows
    that repeat a doc_id with the same text count as one document; the same id
    on different texts joins their links. A pair right at the threshold is
    missed with a probability of about one in ten million.
    """
    prints = stored(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _signature_rows(batches, shingle_words),
        "doc_id long, n_shingles long, set_a long, set_b long, signature binary"), "signatures")
    usable = prints.where("doc_id is not null and n_shingles > 0")
    classes = usable.groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("first_id"))
    same_set = (usable.join(classes, ["set_a", "set_b", "n_shingles"]).where("doc_id > first_id")
                .select(F.col("doc_id").alias("a"), F.col("first_id").alias("b")))
    firsts = usable.join(classes.select("set_a", "set_b", F.col("first_id").alias("doc_id")),
                         ["set_a", "set_b", "doc_id"]).select("doc_id", "signature")

    keys = firsts.mapInArrow(_key_rows, "key long, doc_id long")
    groups = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(keys.join(groups, "key"), "candidates")
    weights = members.groupBy("doc_id").agg(F.sum("n").alias("weight"))
    centres = members.join(weights, "doc_id").groupBy("key").agg(
        F.max_by("doc_id", F.struct("weight", -F.col("doc_id"))).alias("b"))
    texts = stored(documents.select(F.col("doc_id").cast("long"), "text").join(
        members.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "candidate-texts")

    def compare(pairs: DataFrame) -> DataFrame:
        left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
        right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
        return stored(pairs.join(left, "a").join(right, "b").mapInArrow(
            lambda batches: _compared(batches, shingle_words, percent),
            "a long, b long, linked boolean, size long, first array<long>"), "compared")

    compared = compare(members.join(centres, "key").select(F.col("doc_id").alias("a"), "b").where("a <> b").distinct())
    joined = connected_components(compared.where("linked"))
    others = compare(_neighbour_pairs(compared, joined, percent)).where("linked").select("a", "b")

    found = joined.select(F.col("node").alias("a"), F.col("component").alias("b"))
    components = connected_components(found.unionByName(others).unionByName(same_set))
    component = F.coalesce("component", "doc_id")
    return prints.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        (F.col("doc_id").isNull() | (component == F.col("doc_id"))).alias("kept"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table on shingles of four words; one document of each is kept."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle_words=4)
