"""Drawing documents that resemble a target collection, by importance resampling.

Documents and target texts are compared by hashed counts of their words or short
word runs. What a bucket of features is more common for in the target than in the
corpus is its gain, and a document's weight is the mean gain of its features.
Random noise of the Gumbel distribution turns the highest scores into a sample
drawn in proportion to the weights. The lowest score drawn is found by bisection:
each step counts the stored scores above some thresholds, so nothing is sorted as
a whole, and only the drawn documents are ordered at the end.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windowtally.llm.tables import stored
from windowtally.llm.words import NOT_ALPHANUMERIC, slices, split_words
from windowtally.plans.common import read_table

#: Thresholds counted in one job; 15 halve the range four times.
THRESHOLDS = 15
#: Features of more bytes are hashed one by one.
SHORT_BYTES = 64
#: The table of the CRC-32 checksum: what each byte does to an empty register.
_CRC_TABLE = np.array([zlib.crc32(bytes([i ^ 0xFF])) ^ 0xFF000000 for i in range(256)], np.uint32)


def crc32_of(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each run of bytes, byte by byte for all runs at once."""
    lengths = ends - starts
    order = np.argsort(np.minimum(lengths, SHORT_BYTES + 1).astype(np.uint8), kind="stable")[::-1]
    starts = starts[order]
    longer = len(order) - np.cumsum(np.bincount(np.minimum(lengths, SHORT_BYTES + 1), minlength=SHORT_BYTES + 2))
    crc = np.full(len(order), 0xFFFFFFFF, np.uint32)
    for place in range(SHORT_BYTES):
        count = longer[place]
        if not count:
            break
        head = crc[:count]
        crc[:count] = _CRC_TABLE[(head ^ data[starts[:count] + place]) & 0xFF] ^ (head >> 8)
    found = np.empty_like(crc)
    found[order] = ~crc
    for i in order[:longer[SHORT_BYTES]]:
        found[i] = zlib.crc32(data[ends[i] - lengths[i]:ends[i]].tobytes())
    return found


def text_features(texts: list[str | None], longest_run: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every feature, the text it is from, and the number of words of each text.

    Features are the runs of 1 to ``longest_run`` words within a text, joined by one space.
    """
    words = split_words(texts, NOT_ALPHANUMERIC, lower=True)
    data, lengths = np.frombuffer(words.data, np.uint8).copy(), words.ends - words.starts
    data[words.ends] = 0x20
    inside = np.zeros(len(data) + 1, np.int8)
    inside[words.starts] += 1
    inside[words.ends + 1] -= 1
    joined = data[np.cumsum(inside[:-1]) > 0]
    ends = np.cumsum(lengths + 1) - 1
    text_of = np.repeat(np.arange(len(texts)), np.diff(words.first))
    found, owners = [], []
    for size in range(1, longest_run + 1):
        firsts = np.flatnonzero(text_of[:max(len(text_of) - size + 1, 0)] == text_of[size - 1:])
        found.append(crc32_of(joined, ends[firsts] - lengths[firsts], ends[firsts + size - 1]) % buckets)
        owners.append(text_of[firsts])
    return np.concatenate(found), np.concatenate(owners), np.diff(words.first)


def bucket_counts(texts: DataFrame, longest_run: int, buckets: int) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket; one small table comes back to the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches):
            total += np.bincount(text_features(batch.column("text").to_pylist(), longest_run, buckets)[0], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "features"])

    counted = texts.select("text").mapInArrow(count, "bucket long, features long").groupBy("bucket").agg(F.sum("features"))
    total = np.zeros(buckets, np.int64)
    for bucket, features in counted.collect():
        total[bucket] = features
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus, counts raised by one."""
    wanted = (target + 1.0) * (corpus.sum() + len(corpus))
    return np.floor(1000 * np.log(wanted / ((corpus + 1.0) * (target.sum() + len(target))))).astype(np.int64)


def weighted(documents: DataFrame, gains: np.ndarray, longest_run: int) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of each document."""
    sent = documents.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, owners, n_words = text_features(batch.column("text").to_pylist(), longest_run, len(sent.value))
            n_features = np.bincount(owners, minlength=batch.num_rows)
            order = np.argsort(owners, kind="stable")
            upto = np.concatenate([[0], np.cumsum(sent.value[found[order]])])
            ends = np.cumsum(n_features)
            weight = (upto[ends] - upto[ends - n_features]) // np.maximum(n_features, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(column, pa.int64()) for column in (n_words, n_features, weight))],
                ["doc_id", "n_words", "n_features", "weight"])

    return documents.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def noise(seed: int) -> Column:
    """Thousandths of a Gumbel variate that depends on ``seed`` and ``doc_id`` only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    place = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(place)))


def lowest_drawn(rows: DataFrame, keys: list[str], count: int) -> list[int]:
    """The ``keys`` of the row at place ``count``, from 1, when ``rows`` are ordered by them.

    One key after the other is bisected. Each job counts the rows up to some
    thresholds, so its result is a single row however many there are.
    """
    found = []
    for key in keys:
        low, high = rows.agg(F.min(key), F.max(key)).first()
        before = 0
        while low < high:
            steps = min(THRESHOLDS, high - low)
            thresholds = [low + (high - low) * i // (steps + 1) for i in range(1, steps + 1)]
            counts = rows.agg(*[F.count_if(F.col(key) <= F.lit(t)) for t in thresholds]).first()
            for threshold, upto in zip(thresholds, counts):
                if upto >= count:
                    high = threshold
                    break
                low, before = threshold + 1, upto
        found.append(low)
        count -= before
        rows = rows.where(F.col(key) == F.lit(low))
    return found


def ranked(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``rank``, the place of each row by ``keys``: rows are dealt out by range and numbered in each range."""
    ranges = stored(rows.repartitionByRange(*keys).withColumn("range", F.spark_partition_id()), "drawn-ranges")
    sizes = ranges.groupBy("range").agg(F.count(F.lit(1)).alias("size"))
    before = sizes.select("range", (F.sum("size").over(Window.orderBy("range")) - F.col("size")).alias("before"))
    place = F.row_number().over(Window.partitionBy("range").orderBy(*keys))
    return ranges.withColumn("place", place).join(before, "range").withColumn(
        "rank", F.col("before") + F.col("place")).drop("range", "place", "before", "size")


def resample(documents: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest_run: int = 1,
             buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents, the likelier the more they resemble the texts of ``target``.

    Words are runs of letters a-z, digits and non-ASCII characters after
    lower-casing A-Z. ``documents`` holds ``doc_id`` and ``text``, ``target`` holds
    ``text``; other columns are ignored. Returns a row for each document row:
    ``doc_id, n_features, weight, score, rank``. Documents are drawn by falling
    score, ties to the smaller id, and ranked from 1 in that order; the others have
    no rank. Only documents of ``least_words`` words or more are drawn or count
    towards ``percent``.

    Null and empty texts have no features and weight 0. A document without an id
    has no score and is never drawn. Rows that repeat an id are drawn one by one.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    gains = bucket_gains(bucket_counts(documents, longest_run, buckets), bucket_counts(target, longest_run, buckets))
    scored = weighted(documents, gains, longest_run).withColumn("score", F.col("weight") + noise(seed))
    scored = stored(scored.withColumns({"falling": -F.col("score"), "row": F.monotonically_increasing_id()}), "scores")
    keys = ["falling", "doc_id", "row"]
    eligible = scored.where((F.col("n_words") >= least_words) & F.col("doc_id").isNotNull())
    count = eligible.count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not count:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    last = F.struct(*[F.lit(value).cast("long").alias(key) for key, value in zip(keys, lowest_drawn(eligible, keys, count))])
    drawn = F.coalesce((F.col("n_words") >= least_words) & F.col("doc_id").isNotNull() & (F.struct(*keys) <= last), F.lit(False))
    rest = scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank"))
    return ranked(scored.where(drawn), keys).select(*columns, "rank").unionByName(rest)


def benchmark_like_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble those of the benchmark."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
