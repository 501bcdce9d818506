"""Training dialogues from conversations, once for every participant.

In each rendering one speaker is the assistant and the others are users under
their own names; system messages stay what they are.  Masks give the parts of
the text to learn from: what the chosen speaker says, and the end of the turn.

Long conversations are rendered in parts of ``PART_TURNS`` turns, so no task
ever holds a whole one.  Every part opens with the different system messages of
the parts before it, so the instructions given so far hold in each.  Without
these openings, whose length is given, the parts join into the whole dialogue.

Defined results for odd input: exact repeats of a message count once; messages
that share a turn are ordered by speaker and text; messages without a turn come
in a part of their own, -1, which opens with all system messages; messages with
a null ``conv_id`` are one conversation; a null speaker is called ``unknown``; a null text
is empty; a conversation of system messages only has no rendering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_TURNS = 64
SYSTEM = "system"
TURN_END = "<|im_end|>"


def perspectives(conversations: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """One row per message and participant: who is ``speaker``, and the message as that one sees it.

    System messages have a row in every later part too, where they are ``opening``.
    """
    messages = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("name"), F.coalesce("text", F.lit("")).alias("content"),
    ).distinct().withColumns({
        "part": F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(-1)).cast("long"), "opening": F.lit(False)})
    system = messages.where(F.col("name") == SYSTEM).groupBy(F.col("conv_id").alias("__conv"), "name", "content").agg(
        F.min("turn").alias("turn"), F.min("part").alias("since"))
    parts = messages.select("conv_id", "part").distinct()
    follows = (F.col("part") > F.col("since")) | ((F.col("part") == -1) & (F.col("since") != -1))
    opening = parts.join(system, F.col("conv_id").eqNullSafe(F.col("__conv")) & follows)
    messages = messages.unionByName(opening.drop("__conv", "since").withColumn("opening", F.lit(True)))
    speakers = messages.where(F.col("name") != SYSTEM).select(F.col("conv_id").alias("__conv"), F.col("name").alias("speaker")).distinct()
    role = F.when(F.col("name") == SYSTEM, SYSTEM).when(F.col("name") == F.col("speaker"), "assistant").otherwise("user")
    return messages.join(speakers, F.col("conv_id").eqNullSafe(F.col("__conv"))).drop("__conv").withColumn("role", role)


def _header(role: Column, name: Column) -> Column:
    return F.concat(F.lit("<|im_start|>"), role, F.when(role == "user", F.concat(F.lit(" name="), name)).otherwise(""), F.lit("\n"))


def render_perspectives(conversations: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """One row per conversation, speaker and part: ``text``, ``n_messages``, ``opening_chars`` and ``masks``.

    ``opening_chars`` is the length of what the text repeats from earlier parts;
    ``masks`` are ``(start, end)`` ranges of code points, end exclusive.
    """
    seen = perspectives(conversations, part_turns)
    header = _header(F.col("role"), F.col("name"))
    message = F.struct(
        (~F.col("opening")).alias("later"), "turn", "name", "content", F.concat(header, "content", F.lit(TURN_END + "\n")).alias("text"),
        F.length(header).alias("before"), (F.col("role") == "assistant").alias("own"))
    grouped = seen.groupBy("conv_id", "speaker", "part").agg(F.array_sort(F.collect_list(message)).alias("messages"))

    kind = "array<struct<start: int, end: int>>"
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("masks"))

    def add(state: Column, m: Column) -> Column:
        end = state["at"] + F.length(m["text"])
        span = F.struct((state["at"] + m["before"]).alias("start"), (end - 1).alias("end"))
        return F.struct(end.alias("at"), F.when(m["own"], F.concat(state["masks"], F.array(span))).otherwise(state["masks"]).alias("masks"))

    return grouped.select(
        "conv_id", "speaker", "part", F.size("messages").alias("n_messages"),
        F.array_join(F.transform("messages", lambda m: m["text"]), "").alias("text"),
        F.aggregate(F.filter("messages", lambda m: ~m["later"]), F.lit(0), lambda n, m: n + F.length(m["text"])).alias("opening_chars"),
        F.aggregate("messages", begin, add, lambda state: state["masks"]).alias("masks"))
