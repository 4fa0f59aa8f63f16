"""Format conversations as one training text each, with a loss mask, and read them back.

A conversation becomes a run of blocks ``<|start|>role<|says|>text<|end|>``.
Neighbouring turns of one role share a block, their texts parted by
``<|next|>``.  Texts and roles cannot forge a mark: wherever they hold a
control string, of this template or of the common ``[INST]`` one, a backslash
goes in behind its first character, and reading takes it out again.

Everything is built from Spark expressions.  The work for a conversation grows
in proportion to its length; its turns meet in one row, as its text does.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SAYS, NEXT, END = "<|start|>", "<|says|>", "<|next|>", "<|end|>"

#: What follows ``<`` or ``[`` in a control string: <|, <s>, </s>, <<SYS>>, <</SYS>>, [INST], [/INST].
_REST = r"(?=\||/?s>|</?SYS>>|/?INST\])"


def escape(text: Column) -> Column:
    r"""Part every control string by a backslash: ``</s>`` becomes ``<\/s>``, and ``<\/s>`` becomes ``<\\/s>``."""
    return F.regexp_replace(text, r"([<\[]\\*)" + _REST, r"$1\\")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"([<\[]\\*)\\" + _REST, "$1")


def format_conversations(turns: DataFrame, id_column: str = "conv_id", learn: str = "assistant") -> DataFrame:
    """One row per conversation: its id, the ``segments`` of its text and the ``formatted`` text.

    ``turns`` has the id, ``turn``, ``role`` and ``text``.  Turns are ordered
    by ``turn``, then role and text, nulls first.  The segments, joined, are
    the formatted text; those with ``loss`` hold the texts of the role
    ``learn``, the only ones to learn from.

    Null roles and texts count as empty.  Repeated turns all stay.  Rows with
    a null id form one conversation.  Other columns are ignored.
    """
    whole = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    row = F.struct("turn", whole("role").alias("role"), whole("text").alias("text"))
    by_id = turns.select(F.col(id_column).alias("id"), row.alias("row")).groupBy("id")
    ordered = by_id.agg(F.sort_array(F.collect_list("row")).alias("turns"))

    def segments(turn: Column, i: Column) -> Column:
        role = lambda k: F.get(F.col("turns"), i + k)["role"]
        opening = F.concat(F.lit(START), escape(turn["role"]), F.lit(SAYS))
        before = F.when(role(-1) == turn["role"], F.lit(NEXT)).otherwise(opening)
        after = F.when(role(1) == turn["role"], F.lit("")).otherwise(F.lit(END))
        segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(
            segment(before, F.lit(False)),
            segment(escape(turn["text"]), turn["role"] == learn),
            segment(after, F.lit(False)),
        )

    parts = ordered.select("id", F.flatten(F.transform("turns", segments)).alias("segments"))
    return parts.select(
        F.col("id").alias(id_column), "segments", F.array_join(F.col("segments.text"), "").alias("formatted")
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of role and text."""

    def turns(block: Column) -> Column:
        role = unescape(F.substring_index(block, SAYS, 1))
        # the role's mark is the block's first, as neither role nor text can hold one
        texts = F.split(F.regexp_replace(block, rf"(?s)^.*?{re.escape(SAYS)}|{re.escape(END)}$", ""), re.escape(NEXT))
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    blocks = F.split(formatted, re.escape(START))
    return F.flatten(F.transform(F.slice(blocks, F.lit(2), F.greatest(F.size(blocks) - 1, F.lit(0))), turns))


def conversation_digest(turns: DataFrame) -> DataFrame:
    """Format conversations and report what their formatted text and loss mask hold when read back."""
    done = format_conversations(turns)
    learned = F.filter("segments", lambda s: s["loss"])
    read = done.select(
        "conv_id",
        "formatted",
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(learned, lambda s: unescape(s["text"])), "").alias("learned"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
        "formatted",
    )
