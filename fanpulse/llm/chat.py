"""Conversations as one training text each, with the places of the text to be learned.

A block is ``<|im_start|>role<|im_sep|>text<|im_end|>``. Adjacent turns of one role share a block, with
``<|im_next|>`` between their texts. Control strings inside a text, these and those of other common
templates, get a backslash after their first character (one more, if some stand there already), so that
no text can end its block and every text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, SEP, NEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_next|>", "<|im_end|>"
#: The first character of a control string: <|name|>, <s>, </s>, <SYS>, </SYS>, [INST] or [/INST],
#: with or without backslashes after that character.
CONTROL = r"(<(?=\\*(?:\|\w+\|>|/?s>|/?SYS>))|\[(?=\\*/?INST\]))"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL + r"\\", "$1")


def format_chats(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text", learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: its id, ``formatted``, and ``loss``, the spans to be learned.

    A span has ``start`` (from 0) and ``length`` in characters of ``formatted``, and ``first_byte`` and ``n_bytes``, the same
    in UTF-8. It covers the text of one turn of ``learned_role``, without markers. Turns are ordered by ``turn``, then role and
    text; null turns come first, null roles and texts count as empty, repeated rows are turns of their own, and
    further columns are left out.
    """
    rows = turns.select(
        F.col(conversation), F.col(turn).alias("_turn"),
        escape(F.coalesce(role, F.lit(""))).alias("_role"), escape(F.coalesce(text, F.lit(""))).alias("_text"),
    )
    in_order = Window.partitionBy(conversation).orderBy("_turn", "_role", "_text")
    before = F.lag("_role").over(in_order)
    opening = F.concat(F.lit(START), F.col("_role"), F.lit(SEP))
    marked = rows.select("*", F.row_number().over(in_order).alias("_n"), F.when(before.isNull(), opening).when(
        before == F.col("_role"), F.lit(NEXT)).otherwise(F.concat(F.lit(END), opening)).alias("_marker"))
    # Where a turn's text ends in the whole one: running sums, so that a long conversation takes time in proportion.
    up_to = Window.partitionBy(conversation).orderBy("_n").rowsBetween(Window.unboundedPreceding, 0)
    size, n_bytes = F.length("_text").cast("long"), F.octet_length("_text").cast("long")
    placed = marked.select(conversation, F.struct(
        "_n", F.concat("_marker", "_text").alias("text"), (F.col("_role") == learned_role).alias("learned"), F.struct(
            (F.sum(F.length("_marker") + size).over(up_to) - size).alias("start"), size.alias("length"),
            (F.sum(F.octet_length("_marker") + n_bytes).over(up_to) - n_bytes).alias("first_byte"), n_bytes.alias("n_bytes")).alias("span")).alias("_piece"))
    pieces = placed.groupBy(conversation).agg(F.sort_array(F.collect_list("_piece")).alias("_pieces"))
    return pieces.select(
        conversation,
        F.concat(F.array_join(F.transform("_pieces", lambda p: p["text"]), ""), F.lit(END)).alias("formatted"),
        F.transform(F.filter("_pieces", lambda p: p["learned"]), lambda p: p["span"]).alias("loss"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of role and text."""
    blocks = F.filter(F.split(formatted, r"<\|im_end\|>", -1), lambda b: b != "")
    return F.flatten(F.transform(blocks, lambda b: F.transform(
        F.split(F.substring_index(b, SEP, -1), r"<\|im_next\|>", -1),
        lambda t: F.struct(
            unescape(F.substring_index(F.substring_index(b, SEP, 1), START, -1)).alias("role"), unescape(t).alias("text")),
    )))


def read_learned(formatted: str = "formatted", loss: str = "loss") -> Column:
    """The texts under the loss spans, in order, as they were before formatting."""
    part = lambda s: F.substring(F.col(formatted).cast("binary"), (s["first_byte"] + 1).cast("int"), s["n_bytes"].cast("int"))
    return F.transform(loss, lambda s: unescape(part(s).cast("string")))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and sums up what can be read back from each formatted text."""
    chats = format_chats(turns).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), F.array_join(read_learned(), "").alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
