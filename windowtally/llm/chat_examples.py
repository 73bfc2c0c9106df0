"""Training examples from conversations: one per assistant turn, with all earlier turns as its context.

A turn is written as ``<|im_start|>role``, a line break, its text, ``<|im_end|>``
and a line break. Texts may themselves hold such marks. So that none is taken
for a real one, each ``<|`` in a text gets a backslash inside, as do those that
have backslashes there already, and reading takes one away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
ASSISTANT = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def chat_examples(conversations: DataFrame) -> DataFrame:
    """Explode every assistant turn of ``conv_id, turn, role, text`` rows into its own example.

    Returns ``conv_id, place`` (of the turn in its conversation, from 1),
    ``context`` (all earlier turns and the opening of this one), ``target`` (the
    only part to train on) and ``is_last``. If a conversation doesn't end with an
    assistant turn, its last row holds all its turns as context and no target.

    Turns are ordered by ``turn``, then role and text. A null text or role is
    empty; a line break in a role becomes a space. Repeated rows are repeated
    turns, and rows without a conv_id form one conversation.
    """
    turn = F.struct("turn", F.translate(F.coalesce("role", F.lit("")), "\n", " ").alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    opening = lambda role: F.concat(F.lit(TURN_START), escaped(role), F.lit("\n"))
    turns = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), escaped(t["text"]).alias("text"))).alias("turns"))
    written = turns.select(
        "conv_id", "turns", F.size("turns").alias("n"),
        F.transform("turns", lambda t: F.concat(opening(t["role"]), t["text"], F.lit(TURN_END + "\n"))).alias("written"))
    places = F.filter(F.sequence(F.lit(1), F.col("n") + 1), lambda i: F.when(
        i <= F.col("n"), F.get("turns", i - 1)["role"] == ASSISTANT).otherwise(
        F.get("turns", F.col("n") - 1)["role"] != ASSISTANT))
    examples = written.select("*", F.explode(places).alias("place"))
    trained = F.col("place") <= F.col("n")
    return examples.select(
        "conv_id", "place",
        F.concat(F.array_join(F.slice("written", F.lit(1), F.col("place") - 1), ""),
                 F.when(trained, F.lit(f"{TURN_START}{ASSISTANT}\n")).otherwise("")).alias("context"),
        F.when(trained, F.get("turns", F.col("place") - 1)["text"]).alias("target"),
        (F.col("place") >= F.col("n")).alias("is_last"))


def read_examples(examples: DataFrame) -> DataFrame:
    """What the examples say, read back per conversation.

    Returns ``conv_id, n_turns, turns`` (role, line break, text and line break of
    every turn), ``loss`` (all targets in order) and ``formatted_chars``.
    """
    whole = F.when(F.col("is_last"), F.concat("context", F.when(
        F.col("target").isNotNull(), F.concat("target", F.lit(TURN_END + "\n"))).otherwise("")))
    read = examples.select(
        "conv_id", "place", unescaped(F.col("target")).alias("target"), whole.alias("whole"),
        (F.length("context") + F.coalesce(F.length("target") + len(TURN_END) + 1, F.lit(0))).cast("long").alias("chars"))
    per_conversation = read.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("place", "target"))).alias("replies"), F.max("whole").alias("whole"),
        F.sum("chars").alias("formatted_chars"))
    without_starts = F.replace("whole", F.lit(TURN_START), F.lit(""))
    return per_conversation.select(
        "conv_id",
        ((F.length("whole") - F.length(without_starts)) / len(TURN_START)).cast("long").alias("n_turns"),
        unescaped(F.replace(without_starts, F.lit(TURN_END), F.lit(""))).alias("turns"),
        F.array_join(F.transform("replies", lambda r: r["target"]), "").alias("loss"), "formatted_chars")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations, read the examples back and return each one's sizes and digests."""
    return read_examples(chat_examples(conversations)).select(
        "conv_id", "n_turns", F.sha2("turns", 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
