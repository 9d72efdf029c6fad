"""Chat formatting: conversations as one training string each, with a loss mask.

Turns are collected as structs and sorted; adjacent turns of one role share a
block.  Every step is a Spark expression on arrays, linear in the turns.

Control strings look like ``<|name|>``.  Inside roles and texts each ``<|``
gets a second bar, so no text can open or close a turn and the original can be
read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, JOINT, LINE = "<|im_start|>", "<|im_end|>", "<|im_sep|>", "<|nl|>"


def escape(text: Column) -> Column:
    """Make control strings inside a text harmless."""
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def format_chats(
    conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
    learnt_role: str = "assistant",
) -> DataFrame:
    """One row per conversation: conv_id, formatted and segments.

    ``segments`` cuts ``formatted`` into pieces with a loss flag, which is true
    for the texts of ``learnt_role`` only.  Turns go by number, null first;
    turns of one number go by role and text.  Null roles and texts count as
    empty, and a null id is a conversation of its own.  Other columns are
    ignored.
    """
    part = F.struct(
        F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"))
    chats = conversations.groupBy(F.col(conv_id).alias("conv_id")).agg(F.sort_array(F.collect_list(part)).alias("turns"))

    def pieces(one: Column, at: Column) -> Column:
        opening = F.concat(F.lit(START), F.replace(escape(one["role"]), F.lit("\n"), F.lit(LINE)), F.lit("\n"))
        same = F.get("turns", at - 1)["role"] == one["role"]
        control = F.when(at == 0, opening).when(same, F.lit(JOINT)).otherwise(F.concat(F.lit(f"{END}\n"), opening))
        return F.array(
            F.struct(control.alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(one["text"]).alias("text"), (one["role"] == learnt_role).alias("loss")))

    closing = F.array(F.struct(F.lit(f"{END}\n").alias("text"), F.lit(False).alias("loss")))
    segments = F.concat(F.flatten(F.transform("turns", pieces)), closing)
    return chats.select("conv_id", segments.alias("segments")).select(
        "conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_chat(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of role and text."""
    blocks = F.split(formatted, r"<\|im_start\|>")
    blocks = F.slice(blocks, F.lit(2), F.size(blocks))

    def turns(block: Column) -> Column:
        line = F.instr(block, "\n")
        role = unescape(F.replace(F.substring(block, F.lit(1), line - 1), F.lit(LINE), F.lit("\n")))
        body = F.substring(block, line + 1, F.length(block) - line - len(END) - 1)
        return F.transform(F.split(body, r"<\|im_sep\|>"),
                           lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def chat_digests(chats: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations, as counts and SHA-256 digests.

    Turns are digested as role, line feed, text, line feed; the loss digest
    covers the text that a model learns to write, unescaped.
    """
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = chats.select("conv_id", read_chat(F.col("formatted")).alias("turns"), loss.alias("loss"),
                        F.length("formatted").cast("long").alias("formatted_chars"))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
