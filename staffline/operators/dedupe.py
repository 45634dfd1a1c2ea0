"""Removing repeated deliveries: one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def once(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per value of ``keys``, other columns taken from one of its rows.

    Rows sharing a key are copies of one delivery in every stored table, so
    any of them will do. Written as a group-by on the keys (partial
    aggregation before the shuffle), which also keeps the plan free of the
    column-subset form of ``dropDuplicates``: Spark 4.1 fails ``exceptAll``
    on results built with that form.
    """
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.distinct()
    # One aggregate per column, so that columns nobody reads are pruned from the scan.
    return df.groupBy(*keys).agg(*[F.first(c).alias(c) for c in others]).select(*df.columns)
