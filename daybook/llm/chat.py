"""Formatting chats as training text with a mask of what to learn from.

A chat becomes one text: ``[user]<s>Hi</s>[assistant]<s>Hello<s>How are you?</s>``.
Turns of one speaker in a row share a block, in which ``<s>`` opens each turn's
text. Where a text or role itself holds ``<s>`` or ``</s>``, a backslash is put
after the ``<`` (``<\\/s>``), and one more where some stand there already, so
reading takes away exactly what writing added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<s>", "</s>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)(/?s>)", r"<\\$1$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)(/?s>)", "<$1$2")


def format_chats(turns: DataFrame, chat: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per chat: its id and ``pieces``, an array of ``text`` and ``loss``.

    The pieces' texts, joined, are the formatted chat; those with ``loss`` are the
    assistant's texts, which a model learns to write. Turns are ordered by their
    number, NULL first, and equal numbers by role and text; repeated turns stay. A NULL
    role or text counts as empty, a NULL chat id as one chat. Other columns are left
    out, and a table without rows gives none.
    """
    said = F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    chats = turns.groupBy(F.col(chat).alias(chat)).agg(F.sort_array(F.collect_list(said)).alias("said"))
    said, mask = F.col("said"), lambda value, loss: F.struct(value.alias("text"), F.lit(loss).alias("loss"))

    def write(t: Column, i: Column) -> Column:
        # Each turn only looks at its neighbours, so a long chat costs no more a turn than a short one.
        starts = (i == 0) | (F.get(said, i - 1)["role"] != t["role"])
        ends = (i == F.size(said) - 1) | (F.get(said, i + 1)["role"] != t["role"])
        return F.array(
            mask(F.when(starts, F.concat(F.lit("["), escape(t["role"]), F.lit("]" + OPEN))).otherwise(OPEN), False),
            F.struct(escape(t["text"]).alias("text"), (t["role"] == LEARNED_ROLE).alias("loss")),
            mask(F.when(ends, CLOSE).otherwise(""), False),
        )

    return chats.select(chat, F.flatten(F.transform(said, write)).alias("pieces"))


def joined(pieces: Column) -> Column:
    """The formatted text of a chat."""
    return F.array_join(F.transform(pieces, lambda p: p["text"]), "")


def learned_text(pieces: Column) -> Column:
    """All text under the loss mask, as it was said, with nothing between."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["loss"]), lambda p: unescape(p["text"])), "")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted chat, an array of ``role`` and ``text``."""

    def read(block: Column) -> Column:
        parts = F.split(block, OPEN, -1)
        head = F.get(parts, F.lit(0))
        role = unescape(F.substring(head, 2, F.length(head) - 2))
        return F.transform(F.slice(parts, 2, F.size(parts) - 1), lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    blocks = F.split(formatted, CLOSE, -1)
    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), read))


def chat_report(turns: DataFrame) -> DataFrame:
    """Format chats and read them back: per chat its turns, what is learned from, and sizes."""
    chats = format_chats(turns).select("conv_id", joined(F.col("pieces")).alias("formatted"), learned_text(F.col("pieces")).alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.withColumn("turns", read_turns(F.col("formatted"))).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
