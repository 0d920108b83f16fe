r"""Format conversations for training, with a loss mask, and read them back.

A run of turns with the same role becomes one block::

    <|start|>user<|text|>first text<|next|>second text<|end|>

Inside roles and texts, a backslash goes between ``<`` and ``|`` wherever only
backslashes (or nothing) stand between them, so ``<|`` appears in control strings
alone and every text can be restored exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, NEXT, END = "<|start|>", "<|text|>", "<|next|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_conversations(turns: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``segments`` and their concatenation ``formatted``.

    ``segments`` is an array of (``text``, ``loss``): ``loss`` marks what the model
    learns to write, the texts of ``learn_role``.  Turns are ordered by ``turn``,
    null first, and ties by role and text; repeated rows stay.  A null text or role
    counts as empty.  Rows of a null ``conv_id`` form one conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segments(t: Column, i: Column) -> Column:
        before = F.get("turns", i - 1)["role"]
        opening = F.concat(F.lit(START), escape(t["role"]), F.lit(TEXT))
        control = (
            F.when(i == 0, opening).when(before == t["role"], F.lit(NEXT)).otherwise(F.concat(F.lit(END), opening))
        )
        return F.array(
            F.struct(control.alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(t["text"]).alias("text"), (t["role"] == learn_role).alias("loss")),
        )

    closing = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))
    marked = ordered.select("conv_id", F.concat(F.flatten(F.transform("turns", segments)), closing).alias("segments"))
    return marked.withColumn("formatted", F.array_join("segments.text", ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (``role``, ``text``)."""
    blocks = F.split(F.substr(formatted, F.lit(len(START) + 1)), F.lit(r"<\|end\|>(?:<\|start\|>)?"))
    blocks = F.slice(blocks, F.lit(1), F.size(blocks) - 1)

    def texts(block: Column) -> Column:
        parts = F.split(block, F.lit(r"<\|text\|>"))
        role = unescape(parts[0])
        return F.transform(
            F.split(parts[1], F.lit(r"<\|next\|>")), lambda t: F.struct(role.alias("role"), unescape(t).alias("text"))
        )

    return F.flatten(F.transform(blocks, texts))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation, read it back, and describe what came back.

    Per conversation: number of turns and a digest of them, length and digest of the
    text under the loss mask, and the length of the formatted text.
    """
    back = format_conversations(conversations).select(
        "conv_id",
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(
            F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), ""
        ).alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
