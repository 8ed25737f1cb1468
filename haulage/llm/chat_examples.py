"""Chat training examples by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are context, and only
its text is trainable. Turns after the last reply, or a conversation without any, give one more
example with nothing to train on, so no turn is lost.

A turn is written as ``[ROLE]role[/ROLE]text</s>``. In roles and texts, a string that reads like
a control string gets a backslash after its first character, and one that has such backslashes
already gets another, so the texts can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OPEN, _CLOSE, _END = "[ROLE]", "[/ROLE]", "</s>"
_CONTROL = r"/?s>|/?(?:ROLE|INST)\]|/?SYS>>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)({_CONTROL})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_CONTROL})", "$1$2$3")


def chat_examples(conversations: DataFrame) -> DataFrame:
    """Examples of ``conversations`` (conv_id, turn, role, text; one row per turn).

    Returns conv_id, example (from 1), formatted (the example's text), loss_start and
    loss_length (the trainable characters of it, both null if there are none) and last (the
    example that holds the whole conversation). Turns are taken in the order of turn, then role
    and text; null turns come first. Null roles and texts are empty; repeated rows are turns of
    their own; rows without a conv_id form one conversation; other columns are ignored.
    """
    role = F.coalesce(F.col("role"), F.lit(""))
    text = F.coalesce(F.col("text"), F.lit(""))
    turns = (conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
                                     .alias("turns")))
    written = F.transform("turns", lambda t: F.struct(
        (t["role"] == "assistant").alias("reply"), escape(t["text"]).alias("text"),
        F.concat(F.lit(_OPEN), escape(t["role"]), F.lit(_CLOSE)).alias("head")))
    ends = F.expr("filter(sequence(1, size(turns)), i -> turns[i - 1].reply or i = size(turns))")
    examples = (turns.select("conv_id", written.alias("turns"))
                .select("conv_id", "turns", F.posexplode(ends).alias("example", "end")))
    context = F.concat_ws("", F.transform(F.expr("slice(turns, 1, end - 1)"), lambda t: F.concat(
        t["head"], t["text"], F.lit(_END))))
    target = F.expr("turns[end - 1]")
    return (examples.select("conv_id", "example", (F.col("end") == F.size("turns")).alias("last"),
                            F.concat(context, target["head"]).alias("before"), target.alias("target"))
            .select("conv_id", (F.col("example") + 1).alias("example"),
                    F.concat("before", "target.text", F.lit(_END)).alias("formatted"),
                    F.when(F.col("target.reply"), F.length("before")).alias("loss_start"),
                    F.when(F.col("target.reply"), F.length("target.text")).alias("loss_length"),
                    "last"))


def turns_of(formatted: Column) -> Column:
    """The turns of an example as (role, text) structs."""
    turns = F.split(formatted, _END)
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda t: F.struct(
        unescape(F.substring_index(F.substring_index(t, _CLOSE, 1), _OPEN, -1)).alias("role"),
        unescape(F.split(t, r"\[/ROLE\]", 2)[1]).alias("text")))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What the formatted examples of each conversation hold, read back from their text."""
    trained = F.expr("substring(formatted, loss_start + 1, loss_length)")
    spoken = F.concat_ws("", F.transform(turns_of(F.col("formatted")), lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    read = chat_examples(conversations).select(
        "conv_id", "example", F.length("formatted").alias("chars"),
        F.coalesce(unescape(trained), F.lit("")).alias("loss"),
        F.when(F.col("last"), F.size(turns_of(F.col("formatted")))).alias("n_turns"),
        F.when(F.col("last"), F.sha2(spoken, 256)).alias("turns_sha256"))
    loss = F.concat_ws("", F.transform("losses", lambda x: x["loss"]))
    return (read.groupBy("conv_id")
            .agg(F.max("n_turns").cast("long").alias("n_turns"),
                 F.max("turns_sha256").alias("turns_sha256"),
                 F.sort_array(F.collect_list(F.struct("example", "loss"))).alias("losses"),
                 F.sum("chars").alias("formatted_chars"))
            .select("conv_id", "n_turns", "turns_sha256", F.length(loss).cast("long").alias("loss_chars"),
                    F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars"))
