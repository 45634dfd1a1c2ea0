"""Per-key "last value so far" over an ordered log, without one task per key.

A window partitioned by key sorts every row of a key in one task, which
stalls when one key holds a large share of the log. Here the order column is
cut into fixed-size blocks. Each (key, block) is summarised by a map-side
aggregate, a window over those summaries (at most one row per key and block)
carries the last value into each block, and the per-row window runs inside a
(key, block) group, whose size is bounded by the block size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 20


def last_before(df: DataFrame, key: str, order: str, value: Column, out: str,
                initial: DataFrame | None = None, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add column ``out``: the last non-null ``value`` among earlier rows of the same key.

    ``order`` must be unique within a key. ``initial`` (columns ``key`` and
    ``value``) gives the state before the first row; keys absent from it start
    with null.
    """
    blk = F.floor(F.col(order) / F.lit(block_size)).cast("long")
    tagged = df.withColumn("__blk", blk).withColumn("__v", value)
    point = F.when(F.col("__v").isNotNull(), F.struct(F.col(order).cast("long").alias("o"),
                                                       F.col("__v").alias("v")))
    summary = tagged.groupBy(key, "__blk").agg(F.max(point).alias("__last"))
    if initial is not None:
        init = initial.select(F.col(key), F.lit(-1).cast("long").alias("__blk"),
                              F.struct(F.lit(None).cast("long").alias("o"),
                                       F.col("value").cast(summary.schema["__last"].dataType["v"].dataType)
                                       .alias("v")).alias("__last"))
        summary = summary.unionByName(init)
    earlier = Window.partitionBy(key).orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = (summary.withColumn("__carry", F.last("__last", ignorenulls=True).over(earlier))
             .select(key, "__blk", "__carry"))
    joined = tagged.join(carry, [key, "__blk"], "left")
    inside = Window.partitionBy(key, "__blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    within = F.max(point).over(inside)
    return (joined.withColumn(out, F.coalesce(within["v"], F.col("__carry")["v"]))
            .drop("__blk", "__v", "__carry"))
