"""Samples of a corpus whose tokens follow target shares of several properties at once.

Iterative proportional fitting. Tokens are summed once per combination of source,
language and topic. The sums are then scaled to the target shares of one property
after the other, until all of them hold together. A combination's scaled tokens
against its own say how much it is in demand. Documents are kept with a
probability in proportion to that, or surely where it reaches 1, at the scale
that makes the sample as large as asked. A small combination in high demand is
then kept whole and doesn't thin out the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windowtally.llm.tables import stored
from windowtally.plans.common import read_table

MARGINS = ("source", "lang", "topic")
#: Target shares follow the corpus shares to this power, so that small groups gain.
TEMPER = 0.8
#: Part of a corpus's tokens that its balanced sample holds.
SAMPLE_SHARE = 0.5
MAX_ROUNDS = 50
TOLERANCE = 1e-3


def token_count(text: Column) -> Column:
    """Words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def text_topic(text: Column) -> Column:
    """A coarse topic from a text's form, for corpora without topic labels: tables, notes, articles or books."""
    cells = F.length(text) - F.length(F.replace(text, F.lit("|"), F.lit("")))
    return (F.when(cells * 40 > F.length(text), "tables").when(F.length(text) < 500, "notes")
            .when(F.length(text) < 10_000, "articles").when(text.isNotNull(), "books"))


def tempered_shares(cells: DataFrame, power: float = TEMPER) -> DataFrame:
    """Targets ``margin, value, share``: each value's share of its margin's tokens to ``power``, made to sum to 1."""
    sums = (cells.select("tokens", F.posexplode("keys").alias("margin", "value"))
            .groupBy("margin", "value").agg(F.pow(F.sum("tokens"), F.lit(power)).alias("share")))
    totals = sums.groupBy("margin").agg(F.sum("share").alias("total"))
    return sums.join(totals, "margin").select("margin", "value", (F.col("share") / F.col("total")).alias("share"))


def rake(cells: DataFrame, targets: DataFrame, margins: int) -> DataFrame:
    """Add ``weight`` to cells of ``keys, tokens``, so that each margin's weights sum to its target shares.

    ``targets`` holds ``margin`` (a place in ``keys``), ``value`` and ``share``.
    Cells whose value has no target get no weight. If the targets contradict each
    other the result is the last of ``MAX_ROUNDS`` rounds.
    """
    weighted = cells.where("tokens > 0").withColumn("weight", F.col("tokens").cast("double"))
    for _ in range(MAX_ROUNDS):
        off = []
        for margin in range(margins):
            value = F.get("keys", F.lit(margin))
            held = weighted.groupBy(value.alias("value")).agg(F.sum("weight").alias("held"))
            scale = held.join(targets.where(F.col("margin") == margin), "value").select(
                "value", (F.col("share") / F.col("held")).alias("scale"))
            weighted = weighted.join(scale, value == scale["value"]).select(
                "keys", "tokens", (F.col("weight") * F.col("scale")).alias("weight"),
                *off, F.abs(F.col("scale") - 1).alias(f"off_{margin}"))
            off.append(f"off_{margin}")
        weighted = stored(weighted, "raked")
        furthest = weighted.agg(F.max(F.greatest(*off, F.lit(0.0)))).first()[0]
        weighted = weighted.drop(*off)
        if furthest is None or furthest <= TOLERANCE:
            break
    return weighted


def demand_scale(weighted: DataFrame, total: float) -> float:
    """The scale at which the sum of ``min(1, scale * demand) * tokens`` is ``total``; infinite if all tokens are fewer.

    Demand is ``weight / tokens``. The scale rises from below, as cells found to
    be kept whole leave the rest to the others, and settles once no new one is.
    """
    scale, whole = 0.0, -1
    while True:
        full = F.col("weight") * F.lit(scale) >= F.col("tokens")
        cells, tokens, weight = weighted.agg(
            F.count_if(full), F.sum(F.when(full, F.col("tokens")).otherwise(0)), F.sum(F.when(~full, F.col("weight")))).first()
        if cells == whole:
            return scale
        if weight is None or tokens >= total:
            return scale if weight is not None else float("inf")
        scale, whole = (total - tokens) / weight, cells


def calibrated_probabilities(documents: DataFrame, targets: DataFrame | None = None, margins: tuple[str, ...] = MARGINS,
                             tokens: str = "n_tokens", share: float | None = None) -> DataFrame:
    """Add ``probability``: that of keeping each document, so that the kept tokens follow ``targets``.

    ``targets`` are those of ``rake``, by default ``tempered_shares``. ``share``
    is the part of all tokens to keep; combinations too small for their demand
    are kept whole. Without it the sample is the largest that meets the targets
    exactly, which the combination most in demand decides. A null property is a
    value of its own. Documents in combinations without tokens or target have
    probability 0.
    """
    keys = F.array(*[F.coalesce(F.concat(F.lit("="), F.col(name).cast("string")), F.lit("")) for name in margins])
    cells = stored(documents.groupBy(keys.alias("keys")).agg(F.sum(tokens).alias("tokens")), "mix-cells")
    targets = stored(tempered_shares(cells) if targets is None else targets, "mix-targets")
    weighted = rake(cells, targets, len(margins))
    demand = F.col("weight") / F.col("tokens")
    if share is None:
        scale = 1 / (weighted.agg(F.max(demand)).first()[0] or 1)
    else:
        scale = demand_scale(weighted, share * (cells.agg(F.sum("tokens")).first()[0] or 0))
    rates = weighted.select(F.col("keys").alias("mix_keys"), F.least(demand * F.lit(scale), F.lit(1.0)).alias("mix_rate"))
    joined = documents.drop("probability").join(rates, keys == F.col("mix_keys"), "left")
    return joined.withColumn("probability", F.coalesce("mix_rate", F.lit(0.0))).drop("mix_keys", "mix_rate")


def drawn(seed: int = 17) -> Column:
    """Whether a document is in the sample; the same for every run and every row of its doc_id."""
    place = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) / float(1 << 52)
    return place < F.col("probability")


def balanced_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens, its probability under the balanced mix and whether it is drawn."""
    documents = read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", "lang", text_topic(F.col("text")).alias("topic"), token_count(F.col("text")).alias("n_tokens"))
    return calibrated_probabilities(documents, share=SAMPLE_SHARE).withColumn("sampled", drawn())
