r"""Conversations formatted as training text, with Spark expressions only.

The turns of a conversation are collected as structs and sorted, adjacent
turns of the same role share one block, and the blocks are joined:

    <|im_start|>user\nfirst text<|im_next|>second text<|im_end|>\n<|im_start|>assistant\n...

A control string inside a text gets a backslash after its ``<`` (``<\|im_end|>``),
and one that already has backslashes gets one more, so no text can forge a
mark and ``turns`` reads every text back unchanged.

The loss mask comes as segments: the formatted text cut into marks and texts,
each with whether a model is trained on it.  Only texts of the assistant are.

Null texts and roles count as empty.  Turns with equal numbers are ordered by
role and text; repeated rows are repeated turns; turns without a number come
first.  Other columns are ignored.  A conversation is one row of text, so its
turns meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END, LINE = "<|im_start|>", "<|im_next|>", "<|im_end|>\n", "<|im_line|>"
LOSS_ROLE = "assistant"


def escape(text: Column) -> Column:
    """``text`` without control strings; ``unescape`` restores it."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, formatted, segments) from rows of (conv_id, turn, role, text).

    ``segments`` is an array of (text, trained) whose texts, one after the other, are ``formatted``.
    """
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(LINE))
    said = F.struct("turn", role.alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    every = F.col("turns")

    def segment(text: Column, trained: Column) -> Column:
        return F.struct(text.alias("text"), trained.alias("trained"))

    def block(turn: Column, i: Column) -> Column:
        before = F.get(every, i - 1)["role"]
        opening = F.concat(F.when(i > 0, F.lit(END)).otherwise(""), F.lit(START), turn["role"], F.lit("\n"))
        mark = F.when(before == turn["role"], F.lit(NEXT)).otherwise(opening)
        return F.array(segment(mark, F.lit(False)), segment(turn["text"], turn["role"] == LOSS_ROLE))

    end = F.array(segment(F.lit(END), F.lit(False)))
    cut = grouped.select("conv_id", F.concat(F.flatten(F.transform(every, block)), end).alias("segments"))
    return cut.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""

    def of_block(block: Column) -> Column:
        line = F.instr(block, "\n")
        role = unescape(F.replace(F.substring(block, F.lit(1), line - 1), F.lit(LINE), F.lit("\n")))
        body = F.substring(block, line + 1, F.length(block) - line - len(END))
        return F.transform(
            F.split(body, r"<\|im_next\|>"), lambda text: F.struct(role.alias("role"), unescape(text).alias("text"))
        )

    blocks = F.split(formatted, r"<\|im_start\|>")
    return F.flatten(F.transform(F.slice(blocks, 2, F.greatest(F.size(blocks), F.lit(1))), of_block))


def loss_text(segments: Column) -> Column:
    """What a model is trained to say: all text under the loss mask, as it was said."""
    trained = F.filter(segments, lambda segment: segment["trained"])
    return F.array_join(F.transform(trained, lambda segment: unescape(segment["text"])), "")


def formatted_digests(conversations: DataFrame) -> DataFrame:
    """Formats all conversations, reads the output back and returns sizes and digests of what it holds."""
    back = format_conversations(conversations).select("*", turns(F.col("formatted")).alias("turns"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    back = back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        loss_text(F.col("segments")).alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    return back.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
