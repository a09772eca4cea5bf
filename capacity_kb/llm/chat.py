"""Render logged conversations for training, without the snapshots that a longer log continues."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capacity_kb.sources import read_table

#: Marks around a message. Within roles and texts a space takes their place, so what surrounds one can't make another.
BEGIN, END = "<|im_start|>", "<|im_end|>"


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """For every turn, a hash of the conversation up to it: (conv_id, place, prefix, last).

    The hash adds up 128 bits for each turn's place, role and text, so it rolls on from turn to turn.
    """
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    turns = turns.withColumn("place", F.row_number().over(in_order))
    content = ("place", "role", "text")

    def part(*more: Column | str) -> Column:
        return F.sum(F.xxhash64(*more, *content).cast("decimal(20,0)")).over(in_order.rowsBetween(Window.unboundedPreceding, 0))

    return turns.select("conv_id", "place", F.struct(part(F.lit("a")).alias("a"), part(F.lit("b")).alias("b")).alias("prefix"),
                        F.lead("place").over(in_order).isNull().alias("last"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The conversations that no longer one begins with: (conv_id, n_turns).

    Of equal conversations, the one with the smallest id stays.
    """
    prefixes = turn_prefixes(turns)
    whole = prefixes.where("last").groupBy("place", "prefix").agg(F.min("conv_id").alias("conv_id"))
    begun = prefixes.where("NOT last").select("place", "prefix").distinct()
    return whole.join(begun, ["place", "prefix"], "left_anti").select("conv_id", F.col("place").alias("n_turns"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Render each maximal conversation of a log (conv_id, turn, role, text): (conv_id, n_turns, text).

    Turns are ordered by number; repeated rows count once. A null role is rendered as user and a null text as
    empty. Rows without a conversation id belong to none and are left out.
    """
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("user")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text")).where("conv_id IS NOT NULL").distinct()
    kept = turns.join(maximal_conversations(turns), "conv_id")
    marks = r"<\|im_(start|end)\|>"
    message = F.concat(F.lit(BEGIN), F.regexp_replace("role", marks, " "), F.lit("\n"), F.regexp_replace("text", marks, " "),
                       F.lit(END + "\n"))
    # The unmarked text breaks ties between turns of equal number as it does for the prefixes.
    rows = F.array_sort(F.collect_list(F.struct("turn", "role", "text", message.alias("message"))))
    return kept.groupBy("conv_id", "n_turns").agg(F.array_join(F.transform(rows, lambda x: x["message"]), "").alias("text"))


def formatted_chats(spark: SparkSession, root: str) -> DataFrame:
    """All logged conversations, without snapshots of longer ones, as training texts."""
    return format_conversations(read_table(spark, root, "conversations"))
