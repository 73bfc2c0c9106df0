"""Preparation of a text corpus for training, stage by stage.

Each stage takes the documents that the one before kept. All but the last return
the columns of ``documents``; the last adds the probability it sampled with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windowtally.llm.language_id import UNDETERMINED, identify_languages, train_on
from windowtally.llm.lines import remove_repeated_lines
from windowtally.llm.mixing import SAMPLE_SHARE, calibrated_probabilities, drawn, text_topic, token_count
from windowtally.llm.near_duplicates import near_duplicate_groups
from windowtally.llm.phrase_index import find_benchmark_passages
from windowtally.llm.tables import stored
from windowtally.plans.common import read_table

#: Junk and unknown languages score nearly 1 as such; short or mixed clean texts stay below.
FOREIGN_SCORE = 0.9


def _with_text(documents: DataFrame) -> DataFrame:
    """``documents`` as a text column and a struct of all other columns, which no new column can clash with."""
    return documents.select("text", F.struct(*[name for name in documents.columns if name != "text"]).alias("document"))


def _unpacked(packed: DataFrame, names: list[str]) -> DataFrame:
    return packed.select(*["text" if name == "text" else packed["document"][name].alias(name) for name in names])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letter, and those the network is sure are in none of the labelled languages.

    Without labels there is no network, and all documents with letters stay.
    """
    network = train_on(docs.select("text", "lang"))
    foreign = (F.col("lang_pred") == UNDETERMINED) & (F.col("score") >= FOREIGN_SCORE)
    found = identify_languages(_with_text(docs), network, keep_text=True).where(F.col("text").rlike(r"\p{L}") & ~foreign)
    return _unpacked(found, docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that an earlier line repeats exactly or but for one word; ``n_chars`` follows the text."""
    return _unpacked(remove_repeated_lines(docs), docs.columns).withColumn(
        "n_chars", F.coalesce(F.length("text"), F.lit(0)).cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that of the smallest id, of each group of near-duplicates."""
    copies = near_duplicate_groups(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    found = find_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))
    contaminated = found.where("contaminated").select("doc_id").distinct()
    return docs.join(stored(contaminated, "contaminated"), "doc_id", "left_anti").select(docs.columns)


def sample_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that their tokens follow balanced shares of sources, languages and topics.

    The sample holds ``SAMPLE_SHARE`` of the tokens; combinations too small for their share are kept whole.
    Documents without any words, such as those whose lines all repeat earlier ones, are left out.
    """
    described = docs.withColumns({"topic": text_topic(F.col("text")), "n_tokens": token_count(F.col("text"))})
    return calibrated_probabilities(described, share=SAMPLE_SHARE).where(drawn() & (F.col("n_tokens") > 0))


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("mixture sampling", sample_mixture),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a tables folder, each written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stored(stage(spark, docs, sf_dir), f"corpus-stage-{number}")
    return docs
