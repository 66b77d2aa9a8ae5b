"""Logged conversations as training texts, without earlier snapshots of the same one.

A chat service logs a conversation again after every turn, so most logged conversations are
the beginning of a longer one.  A rolling hash over the turns names every beginning; an
anti-join on these names leaves the longest snapshots, and only those are put into text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_SAME = ["n_turns", "name_a", "name_b"]


def format_chats(turns: DataFrame) -> DataFrame:
    """One text per conversation of turns (conv_id, turn, role, text) that no other
    conversation continues.

    Turns go by their number, a missing number first, ties by a hash of role and text.
    Rows that are repeated count once.  Of conversations with equal turns the one with the
    smallest conv_id stays.  Rows without conv_id are left out, as are other columns.  A
    missing role reads "unknown", a missing text is empty, and marks of the format inside a
    text get a space, so that a text cannot end its own turn.

    Returns conv_id, n_turns, n_equal (conversations with these turns) and chat.
    """
    turns = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", "role", "text")
    said = [F.isnull("role"), "role", F.isnull("text"), "text"]
    turns = turns.withColumns({"a": F.xxhash64(F.lit(1), *said), "b": F.xxhash64(F.lit(2), *said)})
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "a", "b")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The hash of a beginning is the sum, bit by bit, of its turns' hashes with their places.
    beginnings = (
        turns.select("conv_id", "turn", "a", "b")
        .distinct()
        .withColumn("n_turns", F.row_number().over(in_order))
        .withColumn("name_a", F.bit_xor(F.xxhash64("n_turns", "a", "b")).over(so_far))
        .withColumn("name_b", F.bit_xor(F.xxhash64("b", "n_turns", "a")).over(so_far))
        .withColumn("last", F.isnull(F.lead("n_turns").over(in_order)))
    )
    whole = beginnings.where("last").groupBy(_SAME).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_equal"))
    continued = beginnings.where("NOT last").select(_SAME).distinct()
    longest = whole.join(continued, _SAME, "left_anti").select("conv_id", "n_turns", "n_equal")

    def shown(column: str, missing: str) -> Column:
        return F.replace(F.coalesce(column, F.lit(missing)), F.lit("<|im_"), F.lit("<| im_"))

    line = F.concat(F.lit("<|im_start|>"), shown("role", "unknown"), F.lit("\n"), shown("text", ""), F.lit("<|im_end|>\n"))
    lines = F.array_sort(F.collect_set(F.struct("turn", "a", "b", line.alias("line"))))
    chats = turns.join(longest, "conv_id").groupBy("conv_id", "n_turns", "n_equal").agg(lines.alias("lines"))
    return chats.select("conv_id", "n_turns", "n_equal", F.array_join("lines.line", "").alias("chat"))


def longest_chats(spark: SparkSession, location: str) -> DataFrame:
    """All logged conversations that no other one continues, as texts."""
    return format_chats(spark.read.parquet(f"{location}/conversations.parquet"))
