"""Render logged conversations for chat training, without the snapshots that longer ones contain.

Chat services log a conversation again after every turn. A log that is a prefix of another adds nothing, so
only maximal conversations are rendered. Rolling hashes over the turns name every prefix; a conversation goes
when its whole hash is a proper prefix of another.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def conversations_from(turns: DataFrame) -> DataFrame:
    """One row per conversation: its turns in order, the rolling hash after each of them, and how many logs it stands for.

    Rows repeated exactly count once. Turns that share a number are ordered by role and text. NULL roles read
    "unknown", NULL texts are empty. A conversation is one value, so it has to fit into a task's memory. Nothing
    tells which turns without a conv_id belong together: each is a conversation of its own, and equal ones share a row.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = turns.select("conv_id", turn.alias("t"))
    whole = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_set("t")).alias("turns"), F.lit(1).cast("long").alias("n_logs"))
    single = (
        rows.where("conv_id is null").groupBy("conv_id", "t.role", "t.text").agg(F.min("t.turn").alias("turn"), F.count(F.lit(1)).alias("n_logs"))
        .select("conv_id", F.array(F.struct("turn", "role", "text")).alias("turns"), "n_logs")
    )

    @F.pandas_udf("array<string>")
    def rolling_hashes(digests: pd.Series) -> pd.Series:
        out = []
        for row in digests:
            state, hashes = hashlib.sha256(), []
            for digest in row:
                state.update(digest.encode())
                hashes.append(state.hexdigest())
            out.append(hashes)
        return pd.Series(out, dtype=object)

    digests = F.transform("turns", lambda t: F.concat(F.sha2(t["role"], 256), F.sha2(t["text"], 256)))
    return whole.unionByName(single).withColumn("prefixes", rolling_hashes(digests))


def maximal(conversations: DataFrame) -> DataFrame:
    """Conversations that no other one continues; of equal ones, that with the smallest conv_id."""
    named = conversations.withColumn("whole", F.element_at("prefixes", -1))
    distinct = named.groupBy("whole").agg(F.min("conv_id").alias("conv_id"), F.sum("n_logs").alias("n_copies"))
    shorter = conversations.select(F.explode(F.slice("prefixes", 1, F.size("prefixes") - 1)).alias("whole")).distinct()
    kept = distinct.join(shorter, "whole", "left_anti")
    same = (named["whole"] == kept["whole"]) & named["conv_id"].eqNullSafe(kept["conv_id"])
    return named.join(kept, same).select(named["conv_id"], "turns", "n_copies")


def render(turns: Column) -> Column:
    """The text of a conversation, each turn between markers; markers within a turn's text are broken up."""
    plain = lambda text: F.replace(text, F.lit("<|im_"), F.lit("< |im_"))
    line = lambda t: F.concat(F.lit(TURN_START), plain(t["role"]), F.lit("\n"), plain(t["text"]), F.lit(TURN_END + "\n"))
    return F.array_join(F.transform(turns, line), "")


def format_chats(turns: DataFrame) -> DataFrame:
    """conv_id, number of turns, number of equal logs, and text of every maximal conversation."""
    return maximal(conversations_from(turns)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), "n_copies", render(F.col("turns")).alias("text")
    )
