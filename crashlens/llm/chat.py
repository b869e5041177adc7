"""Multi-party dialogues as training examples, once from every speaker's view.

For each participant the dialogue is rendered with that speaker as the
assistant and all others as named users; system messages stay system messages.
The mask lets a model learn only the assistant's words and the end of its
turns. So a dialogue of three people gives three examples.

A row holds ``TURNS_PER_PART`` turn numbers of a dialogue at most, so that a
dialogue without end is never gathered in one place; shorter dialogues are one
row. Where more than ``TURNS_PER_PART`` messages have the same turn number, or
none, their order is unknown: they leave the other rows and are dealt by a hash
over rows of their own, of about as many messages each. Messages that agree in every column used are one message. A speaker who
is not named appears as ``unknown`` and has no view of its own. A missing text
is empty; messages without a turn number follow the others. Dialogues without
a named speaker give no example.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.session import materialize

TURNS_PER_PART = 64
BEGIN, END = "<|im_start|>", "<|im_end|>"


def _plain(text: Column) -> Column:
    """Text that can't be taken for the marks around messages."""
    return F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "<| $1 |>")


def rotate_perspectives(messages: DataFrame, dialogue_col: str = "conv_id", turn_col: str = "turn",
                        speaker_col: str = "role", text_col: str = "text", system: str = "system") -> DataFrame:
    """One row per dialogue, speaker, part and piece.

    Columns: the dialogue's id, ``assistant`` (the speaker), ``part`` (from 0), ``piece`` (null, but for messages
    of a crowded turn: the turn and a number, such as ``7:0``), ``text`` and ``mask``, an array of
    (``length``, ``learn``) that covers the text in code points.
    """
    said = materialize(messages.select(
        F.col(dialogue_col).alias("dialogue"), F.col(turn_col).cast("long").alias("turn"),
        F.col(speaker_col).cast("string").alias("speaker"), F.coalesce(F.col(text_col), F.lit("")).alias("said")).distinct(), "chat")
    views = materialize(said.where(F.col("speaker") != system).select(
        F.col("dialogue").alias("of"), F.col("speaker").alias("assistant")).distinct(), "chat")
    crowded = materialize(said.groupBy(F.col("dialogue").alias("where"), F.col("turn").alias("when")).agg(
        F.count(F.lit(1)).alias("messages")).where(F.col("messages") > TURNS_PER_PART), "chat")
    number = F.pmod(F.xxhash64("speaker", "said"), F.ceil(F.col("messages") / TURNS_PER_PART))
    piece = F.when(F.col("messages").isNotNull(), F.concat_ws(":", F.coalesce(F.col("turn").cast("string"), F.lit("none")), number))
    last = F.lit((1 << 62) // TURNS_PER_PART)
    said = said.join(crowded, said["dialogue"].eqNullSafe(crowded["where"]) & said["turn"].eqNullSafe(crowded["when"]), "left").select(
        "dialogue", F.coalesce(F.floor(F.col("turn") / TURNS_PER_PART), last).alias("stretch"), piece.alias("piece"),
        "turn", "speaker", "said")
    seen = said.join(views, said["dialogue"].eqNullSafe(views["of"])).drop("of")

    own = F.col("speaker").eqNullSafe(F.col("assistant"))
    name = F.regexp_replace(F.coalesce("speaker", F.lit("unknown")), r"\s+", "_")
    head = F.concat(F.lit(BEGIN), F.when(own, "assistant").when(F.col("speaker") == system, "system")
                    .otherwise(F.concat(F.lit("user name="), _plain(name))), F.lit("\n"))
    message = F.struct(F.col("turn").isNull().alias("late"), "turn", "speaker", head.alias("head"),
                       F.concat(_plain(F.col("said")), F.lit(END)).alias("body"), own.alias("own"))
    parts = seen.groupBy("dialogue", "assistant", "stretch", "piece").agg(F.sort_array(F.collect_list(message)).alias("all"))

    mask = F.flatten(F.transform("all", lambda m: F.array(
        F.struct(F.length(m["head"]).alias("length"), F.lit(False).alias("learn")),
        F.struct(F.length(m["body"]).alias("length"), m["own"].alias("learn")),
        F.struct(F.lit(1).alias("length"), F.lit(False).alias("learn")))))
    text = F.array_join(F.transform("all", lambda m: F.concat(m["head"], m["body"], F.lit("\n"))), "")
    return parts.select(F.col("dialogue").alias(dialogue_col), "assistant", F.col("stretch").alias("part"), "piece",
                        text.alias("text"), mask.alias("mask"))
