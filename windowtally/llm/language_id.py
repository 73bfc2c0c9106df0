"""Language identification with a convolutional network over bytes.

Filters of two, three and four bytes slide over windows of ``WINDOW`` bytes;
the largest response of each filter in the window goes through a softmax layer.
As bytes are categories, a filter is a table with a value per place and byte. A
text's whole length is covered by windows, and their probabilities are
averaged by the bytes they hold.

A last output stands for text in none of the languages. It learns from noise made
of the training texts, as a softmax layer is sure of itself on junk too.

Training collects at most ``per_language`` labelled extracts of
``EXTRACT_CHARS`` characters for each language, so the driver's share does not
grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windowtally.llm.words import ASCII_LOWER, slices
from windowtally.plans.common import read_table

WIDTHS = (2, 3, 4)
FILTERS = 16
WINDOW = 256
REACH = max(WIDTHS) - 1
EXTRACT_CHARS = 1000
RANK_PARTS = 16
UNDETERMINED = "und"


@dataclass
class ByteNetwork:
    """``filters[w]`` has a value for each place, byte and filter of width ``WIDTHS[w]``.

    The outputs are ``languages`` and, after them, none of these.
    """

    languages: list[str]
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.maximum(pooled, 0) @ self.weights + self.bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)


def cut_windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, each padded with zeros to whole windows, and every text's number of windows."""
    encoded = [text.encode("utf-8", "surrogatepass").translate(ASCII_LOWER) for text in texts]
    counts = np.array([(len(data) + REACH) // WINDOW + 1 for data in encoded], np.int64)
    padded = b"".join(data.ljust(int(n) * WINDOW, b"\0") for data, n in zip(encoded, counts))
    return np.frombuffer(padded + bytes(REACH), np.uint8), counts


class Pooling:
    """Pooled responses of a network's filters, with the places of two neighbouring bytes in one table."""

    def __init__(self, network: ByteNetwork):
        def pair(first, second):
            return (first[:, None] + second[None]).reshape(-1, FILTERS)

        two, three, four = network.filters
        self.two, self.three, self.last = pair(*two), pair(*three[:2]), three[2]
        self.four, self.four_end = pair(*four[:2]), pair(*four[2:])

    def __call__(self, data: np.ndarray, chunk: int = 64) -> np.ndarray:
        pairs = data[:-1].astype(np.intp) * 256 + data[1:]
        size = len(data) - REACH
        pooled = np.empty((size // WINDOW, len(WIDTHS) * FILTERS), np.float32)
        for start in range(0, size, chunk * WINDOW):
            end = min(start + chunk * WINDOW, size)
            here = pairs[start:end]
            responses = (self.two[here], self.three[here] + self.last[data[start + 2:end + 2]],
                         self.four[here] + self.four_end[pairs[start + 2:end + 2]])
            for i, response in enumerate(responses):
                response = response.reshape(-1, WINDOW, FILTERS)
                while response.shape[1] > 1:
                    half = response.shape[1] // 2
                    response = np.maximum(response[:, :half], response[:, half:])
                pooled[start // WINDOW:end // WINDOW, i * FILTERS:(i + 1) * FILTERS] = response[:, 0]
        return pooled


def noise_like(texts: list[str], rng: np.random.Generator) -> list[str]:
    """Text in no language, as long as ``texts``: their own characters shuffled, or random symbols, letters or scripts."""
    letters = np.array(list("abcdefghijklmnopqrstuvwxyz  "))
    made = []
    for i, text in enumerate(texts):
        if i % 4 == 0:
            characters = rng.permutation(list(text))
        elif i % 4 == 1:
            characters = map(chr, rng.integers(33, 127, len(text)))
        elif i % 4 == 2:
            block = int(rng.integers(0x250, 0xD000))
            characters = (chr(block + int(n)) if n else " " for n in rng.integers(0, 80, len(text) // 2))
        else:
            characters = rng.choice(letters, len(text))
        made.append("".join(characters))
    return made


def train(texts: list[str], languages: list[str], steps: int = 600, batch: int = 64, rate: float = 0.01,
          seed: int = 5) -> ByteNetwork:
    """Fit a network with Adam on cross-entropy; half of the windows are shortened to teach it brief texts."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    noise = noise_like([texts[i] for i in rng.integers(0, len(texts), len(texts) // 3 + 1)], rng)
    data, counts = cut_windows(texts + noise)
    windows = np.lib.stride_tricks.sliding_window_view(data, WINDOW + REACH)[::WINDOW]
    labels = np.repeat([names.index(language) for language in languages] + [len(names)] * len(noise), counts)
    full = np.flatnonzero(np.count_nonzero(windows, axis=1) >= 8)
    filters = [rng.normal(0, 0.1, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS]
    weights = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(names) + 1)).astype(np.float32)
    network = ByteNetwork(names, filters, weights, np.zeros(len(names) + 1, np.float32))
    parameters = [*filters, weights, network.bias]
    means, squares = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    lanes = np.arange(FILTERS)
    for step in range(1, steps + 1 if len(full) else 1):
        chosen = rng.choice(full, batch)
        x = windows[chosen].copy()
        lengths = np.where(rng.random(batch) < 0.5, rng.integers(12, WINDOW, batch), WINDOW + REACH)
        x[np.arange(WINDOW + REACH) >= lengths[:, None]] = 0
        best, pooled = [], []
        for table in filters:
            response = sum(table[k][x[:, k:k + WINDOW]] for k in range(len(table)))
            best.append(response.argmax(axis=1))
            pooled.append(np.take_along_axis(response, best[-1][:, None], axis=1)[:, 0])
        pooled = np.concatenate(pooled, axis=1)
        error = network.probabilities(pooled)
        error[np.arange(batch), labels[chosen]] -= 1
        error /= batch
        back = (error @ weights.T) * (pooled > 0)
        gradients = []
        for i, table in enumerate(filters):
            gradient = np.zeros_like(table)
            for k in range(len(table)):
                seen = np.take_along_axis(x, best[i] + k, axis=1)
                np.add.at(gradient[k], (seen, lanes[None]), back[:, i * FILTERS:(i + 1) * FILTERS])
            gradients.append(gradient)
        gradients += [np.maximum(pooled, 0).T @ error, error.sum(axis=0)]
        for p, g, mean, square in zip(parameters, gradients, means, squares):
            mean += 0.1 * (g - mean)
            square += 0.001 * (g * g - square)
            p -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return network


def train_on(labelled: DataFrame, per_language: int = 500, extract_chars: int = EXTRACT_CHARS) -> ByteNetwork | None:
    """A network trained on up to ``per_language`` extracts for each ``lang`` of ``labelled`` texts; None without any.

    An extract is up to ``extract_chars`` characters from a place in the text that its hash decides.

    Different texts are chosen by their smallest hashes, so copies count once
    and only hashes are ranked: first in ``RANK_PARTS`` parts of each language, then
    the best of those parts, so that no task ranks a whole language.
    """
    order = F.xxhash64("text")
    start = F.lit(1) + F.pmod(order, F.greatest(F.length("text") - extract_chars, F.lit(1))).cast("int")
    extracts = labelled.where("text is not null and lang is not null").select(
        "lang", order.alias("place"), F.col("text").substr(start, F.lit(extract_chars)).alias("text"))
    chosen = extracts.select("lang", "place").distinct()
    for part in (F.pmod("place", F.lit(RANK_PARTS)), F.lit(0)):
        rank = F.row_number().over(Window.partitionBy("lang", "part").orderBy("place"))
        chosen = (chosen.withColumn("part", part).withColumn("rank", rank)
                  .where(F.col("rank") <= per_language).select("lang", "place"))
    rows = (extracts.join(F.broadcast(chosen), ["lang", "place"]).groupBy("lang", "place").agg(F.min("text").alias("text"))
            .orderBy("lang", "place").collect())
    return train([row.text for row in rows], [row.lang for row in rows]) if rows else None


def identify_languages(documents: DataFrame, network: ByteNetwork | None, keep_text: bool = False,
                       reject: bool = True) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score`` to the columns of ``documents``; ``text`` goes unless kept.

    Texts in none of the network's languages are ``und``; without ``reject`` they get the likeliest one. Null texts, texts without
    a letter, and all texts if there is no network are ``und`` with score 0. Input columns named as a new one are replaced.
    """
    carried = documents.drop("lang_pred", "score")
    names = [name for name in carried.columns if keep_text or name != "text"]
    outputs = [*network.languages, UNDETERMINED] if network else []
    sent = documents.sparkSession.sparkContext.broadcast(network)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        pooling = Pooling(model) if model else None
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            known = [i for i, text in enumerate(texts) if model and text and any(map(str.isalpha, text))]
            languages, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            if known:
                data, counts = cut_windows([texts[i] for i in known])
                held = np.count_nonzero(data[:len(data) - REACH].reshape(-1, WINDOW), axis=1)[:, None]
                firsts = np.cumsum(counts) - counts
                sums = np.add.reduceat(model.probabilities(pooling(data)) * held, firsts)
                means = sums / np.add.reduceat(held, firsts)
                if not reject:
                    means = means[:, :-1]
                scores[known] = means.max(axis=1).clip(0, 1)
                for i, best in zip(known, means.argmax(axis=1)):
                    languages[i] = outputs[best]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in names), pa.array(languages), pa.array(scores)],
                [*names, "lang_pred", "score"])

    schema = carried.select(*names).schema.add("lang_pred", "string").add("score", "double")
    return carried.mapInArrow(predict, schema)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is left out of training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a network trained on three quarters of the labelled ones."""
    documents = read_table(spark, tables_dir, "documents")
    network = train_on(documents.where(~held_out()).select("text", "lang"))
    return identify_languages(documents.select("doc_id", held_out().alias("held_out"), "text"), network, reject=False)
