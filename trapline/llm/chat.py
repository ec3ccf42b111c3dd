"""Conversations as training texts, in Spark expressions only.

The template marks each run of turns of one role:

    <s>role
    text<t>next text</s>

``<t>`` stands between adjacent turns of one role, which share a run.  Control
strings inside a text get a backslash after their first character, one more if
they have some there already, so they never act as marks and can be restored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, BETWEEN, END = "<s>", "<t>", "</s>"
# This template's marks and those of common instruction templates.
_CONTROL = r"(?=\\*(?:/?s>|t>|</?SYS>>|/?INST\]|\|[a-z_]+\|>))"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])" + _CONTROL, r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\" + _CONTROL, "$1")


def format_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text",
                         learned_role: str = "assistant") -> DataFrame:
    """(``conv_id``, ``formatted``, ``segments``), one row per conversation.

    ``segments`` are the pieces of ``formatted`` in order, each with ``loss``:
    whether a model is trained on it, which holds for the texts of
    ``learned_role`` and nothing else.  Turns are sorted by ``turn`` (null
    first), then role and text.  Null roles and texts count as empty; repeated
    rows are repeated turns; rows without a ``conv_id`` form one conversation.
    """
    rows = turns.select(F.col(conv_id), F.struct(
        F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text")).alias("t"))
    sorted_turns = rows.groupBy(conv_id).agg(F.sort_array(F.collect_list("t")).alias("t"))
    places = F.sequence(F.lit(0), F.size("t") - 1)

    def begins(i: Column) -> Column:
        return (i == 0) | (F.get("t", i)["role"] != F.get("t", i - 1)["role"])
    starts = F.filter(places, begins)
    runs = F.transform("starts", lambda s, n: F.slice(
        "t", s + 1, F.coalesce(F.get("starts", n + 1), F.size("t")) - s))

    def piece(value: Column, loss: Column) -> Column:
        return F.struct(value.alias("text"), loss.alias("loss"))

    def run_pieces(run: Column) -> Column:
        name = F.get(run, F.lit(0))["role"]
        texts = F.flatten(F.transform(run, lambda t, n: F.array(
            piece(F.when(n == 0, F.concat(F.lit(START), F.url_encode(name), F.lit("\n")))
                  .otherwise(F.lit(BETWEEN)), F.lit(False)),
            piece(escaped(t["text"]), name == learned_role))))
        return F.array_append(texts, piece(F.lit(END), F.lit(False)))
    return sorted_turns.withColumn("starts", starts) \
        .withColumn("segments", F.flatten(F.transform(runs, run_pieces))) \
        .select(conv_id, F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
                "segments")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation was made of."""
    runs = F.split(formatted, END)

    def turns(run: Column) -> Column:
        halves = F.split(F.substr(run, F.lit(len(START) + 1)), "\n", 2)
        return F.transform(F.split(F.get(halves, F.lit(1)), BETWEEN), lambda t: F.struct(
            F.url_decode(F.get(halves, F.lit(0))).alias("role"), unescaped(t).alias("text")))
    return F.flatten(F.transform(F.slice(runs, F.lit(1), F.size(runs) - 1), turns))


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]),
                                    lambda s: unescaped(s["text"])), "")


def conversation_digest(conversations: DataFrame, conv_id: str = "conv_id") -> DataFrame:
    """Sizes and digests of formatted conversations, read back from the output:
    the turns, and the text under the loss mask."""
    lines = F.transform(read_turns(F.col("formatted")),
                        lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return conversations.withColumn("_lines", lines).withColumn("_loss", learned_text(F.col("segments"))) \
        .select(conv_id, F.size("_lines").cast("long").alias("n_turns"),
                F.sha2(F.array_join("_lines", ""), 256).alias("turns_sha256"),
                F.length("_loss").cast("long").alias("loss_chars"), F.sha2("_loss", 256).alias("loss_sha256"),
                F.length("formatted").cast("long").alias("formatted_chars"))
