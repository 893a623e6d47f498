"""Chat formatting with Spark expressions only.

A conversation becomes one string.  Turns of the same role that follow each
other share one block; marks separate the texts in it, so the original turns
can be read back:

    <|turn|>user<|text|>first<|next|>second<|end|><|turn|>assistant<|text|>answer<|end|>

Every mark begins with ``<|``.  A text that holds ``<|`` gets a backslash
between the two characters, and one more where it has backslashes there
already, which reading removes again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text",
                         learned_role: str = LEARNED_ROLE) -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``loss_spans``.

    Turns are sorted by number, NULL first, then role and text.
    ``loss_spans`` lists the ``start`` and ``length`` (in characters) of every
    text of ``learned_role`` inside ``formatted``, in order.  A NULL text or role
    counts as empty, repeated rows are turns of their own, rows without a
    conversation id form one conversation, and an empty table gives an empty
    result.
    """
    turn = F.struct(F.col(turn_col).alias("turn"),
                    F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                    F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sorted_turns = turns.groupBy(F.col(conv_col).alias("conv")).agg(
        F.sort_array(F.collect_list(turn)).alias("turns"))

    def is_same_role(i):
        return F.coalesce(F.get("turns", i).getField("role")
                          == F.get("turns", i + 1).getField("role"), F.lit(False))

    def marked(t, i):
        before = F.when(is_same_role(i - 1), F.lit(NEXT)).otherwise(
            F.concat(F.lit(TURN), escaped(t["role"]), F.lit(TEXT)))
        return F.struct(before.alias("before"), escaped(t["text"]).alias("text"),
                        F.when(is_same_role(i), F.lit("")).otherwise(F.lit(END)).alias("after"),
                        (t["role"] == learned_role).alias("learned"))

    pieces = sorted_turns.select("conv", F.transform("turns", marked).alias("pieces"))
    start = F.struct(F.lit(0).alias("at"),
                     F.expr("cast(array() as array<struct<start:int,length:int>>)").alias("spans"))

    def placed(state, p):
        at = state["at"] + F.length(p["before"])
        span = F.struct(at.alias("start"), F.length(p["text"]).alias("length"))
        return F.struct(
            (at + F.length(p["text"]) + F.length(p["after"])).alias("at"),
            F.when(p["learned"], F.concat(state["spans"], F.array(span)))
            .otherwise(state["spans"]).alias("spans"))

    return pieces.select(
        F.col("conv").alias(conv_col),
        F.array_join(F.transform("pieces", lambda p: F.concat(p["before"], p["text"], p["after"])),
                     "").alias("formatted"),
        F.aggregate("pieces", start, placed, lambda s: s["spans"]).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role, text``."""
    def of_block(block):
        parts = F.split(block, r"<\|text\|>", 2)
        texts = F.split(F.regexp_replace(F.get(parts, F.lit(1)), r"<\|end\|>$", ""), r"<\|next\|>")
        role = unescaped(F.get(parts, F.lit(0)))
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescaped(t).alias("text")))

    blocks = F.split(formatted, r"<\|turn\|>")
    return F.flatten(F.transform(F.slice(blocks, F.lit(2), F.size(blocks)), of_block))


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, without escapes."""
    return F.array_join(F.transform(loss_spans, lambda s: unescaped(
        F.substring(formatted, s["start"] + 1, s["length"]))), "")
