"""Small tables that a stream carries from one micro-batch to the next.

Each micro-batch adds a block of rows. Every tenth batch also writes the last ten blocks
merged into one, every hundredth the last ten of those, and so on. What n batches added is
therefore read from at most nine blocks per digit of n, and each row is rewritten once per
digit. Blocks are named after the batches they cover, so a replayed batch replaces its own
and nothing else is ever changed or deleted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import folder_names, path_exists

MERGED_AT_ONCE = 10


def covering_blocks(batches: int) -> list[tuple[int, int]]:
    """The fewest blocks, as (first batch, number of batches), that hold batches 0 to ``batches`` - 1."""
    size = 1
    while size * MERGED_AT_ONCE <= batches:
        size *= MERGED_AT_ONCE
    blocks, first = [], 0
    while first < batches:
        while first + size > batches:
            size //= MERGED_AT_ONCE
        blocks.append((first, size))
        first += size
    return blocks


class RunningTable:
    """Rows under ``path``; ``merge`` brings rows of several blocks down to one per key."""

    def __init__(self, spark: SparkSession, path: str, schema: str, merge: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.schema, self.merge = spark, path, schema, merge

    def _block(self, first: int, size: int) -> str:
        return f"{self.path}/batches-{first}-{size}"

    def _rows(self, blocks: list[tuple[int, int]]) -> DataFrame:
        # The first blocks are missing where a stream began to write here after its first batch.
        paths = [p for p in (self._block(*b) for b in blocks) if path_exists(self.spark, p)]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self, before: int | None = None) -> DataFrame:
        """What all finished batches added, or only those with ids below ``before``."""
        if before is None:
            single = [int(n.split("-")[1]) for n in folder_names(self.spark, self.path) if n.endswith("-1")]
            before = max(single, default=-1) + 1
        return self.merge(self._rows(covering_blocks(before)))

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Add a batch's rows, which should be stored or cached, as some batches read them twice.

        The batch's own block is written last: readers count a batch only when its merged blocks are there.
        """
        rows = self.merge(rows)
        newest, size, end = rows, 1, batch_id + 1
        while end % (size * MERGED_AT_ONCE) == 0:
            first = end - size * MERGED_AT_ONCE
            earlier = self._rows([(b, size) for b in range(first, end - size, size)])
            size *= MERGED_AT_ONCE
            merged = self.merge(earlier.unionByName(newest))
            merged.write.mode("overwrite").parquet(self._block(first, size))
            newest = self._rows([(first, size)])
        rows.write.mode("overwrite").parquet(self._block(batch_id, 1))


_SEEN = "bucket bigint, bits binary"


class SeenNumbers:
    """The ``seq`` numbers a stream has handled, one bit each.

    A row holds the bits of 32,768 neighbouring numbers. Stretches without gaps compress to almost
    nothing, so the table grows with the gaps rather than with the batches.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = RunningTable(spark, path, _SEEN, lambda rows: rows.groupBy("bucket").agg(F.bitmap_or_agg("bits").alias("bits")))

    def add(self, rows: DataFrame, batch_id: int) -> None:
        numbers = rows.filter(F.col("seq").isNotNull())
        self.table.add(numbers.groupBy(F.bitmap_bucket_number("seq").alias("bucket"))
                       .agg(F.bitmap_construct_agg(F.bitmap_bit_position("seq")).alias("bits")), batch_id)

    def unseen(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Rows of ``batch`` whose number no earlier batch handled; rows without a number stay.

        Only bitmaps in the batch's range of numbers are read.
        """
        ends = batch.agg(F.min(F.bitmap_bucket_number("seq")).alias("low"), F.max(F.bitmap_bucket_number("seq")).alias("high")).first()
        if ends.low is None:
            return batch
        seen = (self.table.read(before=batch_id).filter(F.col("bucket").between(ends.low, ends.high))
                .select(F.col("bucket").alias("__bucket"), F.col("bits").alias("__bits")))
        return batch.join(seen, (F.bitmap_bucket_number("seq") == F.col("__bucket")) & _bit_set("__bits", F.bitmap_bit_position("seq")),
                          "left_anti")


def _bit_set(bits: str, position: Column) -> Column:
    """Whether a bitmap, eight positions to a byte with the lowest first, holds ``position``."""
    byte = F.conv(F.hex(F.substring(bits, F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, (position % 8).cast("int")) == 1
