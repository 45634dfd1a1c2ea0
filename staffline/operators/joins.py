"""Joins against small dimension tables, with a checked broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is ever shipped whole to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. A larger side is returned
    unmarked, so the planner falls back to a shuffled join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def join_per_key(rows: DataFrame, per_key: DataFrame, on: Column, key: str) -> DataFrame:
    """``rows`` with the columns of ``per_key``, which holds each ``key`` once; null where there is none.

    Any key may hold a large share of ``rows``. ``per_key`` is often the result of a group-by, whose
    partitions Spark would reuse for a join on the bare key and then not split. Joined on a prefixed
    key, both sides are shuffled for the join, and adaptive execution splits the hot ones.
    """
    keyed = per_key.withColumn("__key", F.concat(F.lit("="), F.col(key))).drop(key)
    return rows.join(keyed, F.concat(F.lit("="), on) == F.col("__key"), "left").drop("__key")
