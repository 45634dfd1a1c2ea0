"""Chat transcripts for training, from logs that save a conversation again after every turn.

A log entry whose turns are the beginning of a longer one adds nothing. Each turn's
prefix hash stands for the conversation up to there; entries whose last prefix hash occurs
inside another entry are removed by an anti-join, and the others are rendered. Only
hashes are compared; texts move once, for rendering. Everything runs on DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from .common import read_table, saved

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def without_markers(text: Column) -> Column:
    """Text that cannot begin or end a turn: a space breaks up every marker in it."""
    return F.regexp_replace(text, r"<\|(?=im_(start|end)\|>)", "< |")


def rendered_turn(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), without_markers(turn["role"]), F.lit("\n"), without_markers(turn["text"]), F.lit(TURN_END + "\n"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Conversations that no other one continues: ``conversation`` (struct of the id), ``n_turns``, ``snapshots``.

    Of equal conversations the one with the largest id stays, and ``snapshots`` counts them.
    """
    whole = W.partitionBy("conversation")
    ordered = whole.orderBy("turn", "content")
    so_far = ordered.rowsBetween(W.unboundedPreceding, W.currentRow)
    placed = (turns.select("conversation", "turn", "content").distinct()
              .withColumn("position", F.row_number().over(ordered)))
    prefixes = saved(
        placed.select("conversation", "position", F.count("*").over(whole).alias("n_turns"),
                      *[F.bit_xor(F.xxhash64(F.lit(seed), "position", "content")).over(so_far).alias(name)
                        for seed, name in enumerate(("prefix_a", "prefix_b"))]), "turn-prefixes")
    ends = (prefixes.filter("position = n_turns").groupBy("position", "prefix_a", "prefix_b")
            .agg(F.max("conversation").alias("conversation"), F.count("*").alias("snapshots")))
    continued = prefixes.filter("position < n_turns").select("position", "prefix_a", "prefix_b").distinct()
    return (ends.join(continued, ["position", "prefix_a", "prefix_b"], "left_anti")
            .select("conversation", F.col("position").cast("bigint").alias("n_turns"), "snapshots"))


def format_chats(conversations: DataFrame) -> DataFrame:
    """Rendered conversations: ``conv_id``, ``n_turns``, ``snapshots``, ``text``.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``. Turns come in the order of
    ``turn``, null first; turns that share a number are ordered by a hash. A
    turn logged twice counts once. A null role reads "unknown", a null text is empty,
    and turns without a conversation id form one conversation. Turn markers inside a role or text
    are broken up by a space, so nobody's words can pass for another turn. A rendered
    conversation has to fit one row. An empty table gives no rows.
    """
    role, text = F.coalesce("role", F.lit("unknown")), F.coalesce("text", F.lit(""))
    turns = conversations.select(F.struct("conv_id").alias("conversation"), "turn", role.alias("role"), text.alias("text"),
                                 F.xxhash64(role, text).alias("content"))
    kept = saved(maximal_conversations(turns), "maximal-conversations")
    gathered = (turns.join(kept, "conversation").groupBy("conversation", "n_turns", "snapshots")
                .agg(F.sort_array(F.collect_set(F.struct("turn", "content", "role", "text"))).alias("turns")))
    return gathered.select("conversation.conv_id", "n_turns", "snapshots",
                           F.array_join(F.transform("turns", rendered_turn), "").alias("text"))


def chat_transcripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All logged conversations that are not the beginning of another, rendered for training."""
    return format_chats(read_table(spark, tables_dir, "conversations"))
