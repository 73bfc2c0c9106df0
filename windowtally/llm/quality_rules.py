"""Quality rules whose limits follow each language and source.

A few measures of every text are turned into ratios. Their distribution among the
texts of one language and source is kept as a quantile sketch. The limits of a
group are its quartiles, widened by a multiple of their distance, so a source of
tables or code isn't judged by what is usual in prose. Sketches merge: a group of
few texts takes the limits of its language, or of the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windowtally.llm.tables import stored
from windowtally.llm.words import mix, slices, split_words, window_hashes
from windowtally.plans.common import read_table

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 3

#: Each judged ratio: its numerator, its denominator, and the least distance of quartiles to reckon with.
RATIOS = {
    "word_length": ("word_chars", "n_words", 0.3),
    "symbol_rate": ("n_symbols", "word_chars", 0.004),
    "upper_rate": ("n_upper", "word_chars", 0.02),
    "line_repeats": ("n_dup_lines", "n_lines", 0.15),
    "word_repeats": ("n_repeat_words", "n_words", 0.08),
}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper")


def _equal_before(keys: np.ndarray) -> np.ndarray:
    """Whether an equal entry stands before each one."""
    order = np.argsort(keys, kind="stable")
    found = np.zeros(len(keys), bool)
    found[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return found


def _recurring(keys: np.ndarray) -> np.ndarray:
    """Whether each entry occurs more than once."""
    return _equal_before(keys) | _equal_before(keys[::-1])[::-1]


def text_measures(texts: list[str | None]) -> dict[str, np.ndarray]:
    """``MEASURES`` of each text; all are 0 for a null text."""
    words, lines = split_words(texts), split_words(texts, b"\n")

    def per_text(values: np.ndarray, first: np.ndarray = words.first) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return total[first[1:]] - total[first[:-1]]

    def in_words(counted: np.ndarray) -> np.ndarray:
        upto = np.concatenate([[0], np.cumsum(counted, dtype=np.int64)])
        return per_text(upto[words.ends] - upto[words.starts])

    data = np.frombuffer(words.data, np.uint8)
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True
    text_of = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(words.first))
    windows = window_hashes(words.hashes, REPEAT_WORDS)
    whole = np.flatnonzero(text_of[:len(windows)] == text_of[REPEAT_WORDS - 1:])
    repeated = whole[_recurring(windows[whole] ^ mix(text_of[whole]))]
    edges = np.zeros(len(words.hashes) + 1, np.int64)
    edges[repeated] += 1
    edges[repeated + REPEAT_WORDS] -= 1
    line_text = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(lines.first))
    with_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    again = with_word & _equal_before(lines.hashes ^ mix(line_text))
    return {
        "n_words": np.diff(words.first), "word_chars": in_words((data & 0xC0) != 0x80), "n_symbols": in_words(symbol[data]),
        "n_dup_lines": per_text(again, lines.first), "n_repeat_words": per_text(np.cumsum(edges[:-1]) > 0),
        "n_lines": per_text(with_word, lines.first), "n_upper": in_words((data >= 65) & (data <= 90)),
    }


def measured(documents: DataFrame) -> DataFrame:
    """The columns of ``documents`` but ``text``, and ``MEASURES`` of it."""
    names = [name for name in documents.columns if name != "text"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = text_measures(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in names), *(pa.array(found[name], pa.int64()) for name in MEASURES)],
                [*names, *MEASURES])

    schema = documents.select(*names).schema
    for name in MEASURES:
        schema = schema.add(name, "long")
    return documents.mapInArrow(measure, schema)


def _ratio(name: str) -> Column:
    numerator, denominator, _ = RATIOS[name]
    return F.coalesce(F.try_divide(F.col(numerator).cast("double"), F.col(denominator)), F.lit(0.0))


def group_sketches(texts: DataFrame, by: tuple[str, ...], least_texts: int) -> DataFrame:
    """Quantile sketches of every ratio for each group ``by``, merged with wider groups where texts are few.

    Returns ``by`` and a struct ``sketches`` with the number of texts and one
    sketch for each ratio. The wider groups leave out the last of ``by``, then
    the last two, and so on.
    """
    kept = texts.groupBy(F.lit("corpus").alias("whole"), *by).agg(F.struct(F.count(F.lit(1)).alias("texts"), *[
        F.kll_sketch_agg_double(_ratio(name)).alias(name) for name in RATIOS]).alias("sketches"))
    kept = groups = stored(kept, "quality-sketches")
    by = ("whole", *by)
    for size in range(len(by) - 1, 0, -1):
        outer = [F.col(name).alias(f"outer_{name}") for name in by[:size]]
        wider = groups.groupBy(*outer).agg(F.struct(F.sum("sketches.texts").alias("texts"), *[
            F.kll_merge_agg_double(f"sketches.{name}").alias(name) for name in RATIOS]).alias("wider"))
        same = F.lit(True)
        for name in by[:size]:
            same = same & F.col(name).eqNullSafe(F.col(f"outer_{name}"))
        kept = kept.join(wider, same).select(*by, F.when(
            F.col("sketches.texts") >= least_texts, F.col("sketches")).otherwise(F.col("wider")).alias("sketches"))
    return kept


def group_limits(sketches: DataFrame, by: tuple[str, ...], reach: float) -> DataFrame:
    """Lowest and highest accepted value of every ratio, as ``low_...`` and ``high_...``."""
    limits = []
    for name, (_, _, least) in RATIOS.items():
        quartile = [F.kll_sketch_get_quantile_double(f"sketches.{name}", F.lit(q)) for q in (0.25, 0.75)]
        spread = reach * F.greatest(quartile[1] - quartile[0], F.lit(least))
        limits += [(quartile[0] - spread).alias(f"low_{name}"), (quartile[1] + spread).alias(f"high_{name}")]
    return sketches.select(*[F.col(name).alias(f"of_{name}") for name in by], *limits)


def judge_quality(documents: DataFrame, by: tuple[str, ...] = ("lang", "source"), least_words: int = 50,
                  most_repeats: float = 0.5, least_texts: int = 200, reach: float = 3.0) -> DataFrame:
    """Measure every text and tell which are ordinary for their group.

    ``documents`` holds ``doc_id``, ``text`` and the columns ``by``; other columns
    are ignored. Returns a row for each of its rows: ``doc_id``, ``MEASURES``,
    ``base_failed`` and ``kept``.

    ``base_failed`` are texts of fewer than ``least_words`` words, or with more
    than ``most_repeats`` of them in runs of three words that recur. They take no
    part in the sketches. The others are kept if each of ``RATIOS`` is within the
    quartiles of their group, widened by ``reach`` times their distance. Groups of
    fewer than ``least_texts`` texts share the sketches of wider ones.

    Null and empty texts have no words and fail. Null values of ``by`` are a group
    of their own. Repeated rows are judged alike, and each counts in the sketches.
    """
    texts = measured(documents.select("doc_id", "text", *by))
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeats * F.col("n_words"))
    texts = stored(texts.withColumn("base_failed", failed), "quality-measures")
    limits = stored(group_limits(group_sketches(texts.where("not base_failed"), by, least_texts), by, reach), "quality-limits")
    same, ordinary = F.lit(True), ~F.col("base_failed")
    for name in by:
        same = same & F.col(name).eqNullSafe(F.col(f"of_{name}"))
    for name in RATIOS:
        ordinary = ordinary & _ratio(name).between(F.col(f"low_{name}"), F.col(f"high_{name}"))
    return texts.join(limits, same, "left").select(
        "doc_id", *MEASURES, "base_failed", F.coalesce(ordinary, F.lit(False)).alias("kept"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document, and whether it is ordinary for its language and source."""
    return judge_quality(read_table(spark, tables_dir, "documents"))
