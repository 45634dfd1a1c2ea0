"""Ticket intake for both forms, run continuously, with separate accepted and rejected tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators import tickets
from ..operators.dedupe import once
from .common import batch_path, read_batches, stream_table
from .running import SeenNumbers


def ticket_batch(batch: DataFrame, batch_id: int, out_root: str) -> None:
    """Judge one micro-batch; write decisions, accepted, rejected and notifications for it."""
    spark = batch.sparkSession
    batch = batch.persist()
    try:
        seen = SeenNumbers(spark, f"{out_root}/seen")
        fresh = seen.unseen(once(batch, ["seq"]), batch_id)
        out = batch_path(out_root, batch_id)
        tickets.ticket_decisions(fresh).write.mode("overwrite").parquet(f"{out}/decided")
        decided = spark.read.parquet(f"{out}/decided")
        keys = decided.select("seq", "accepted", "subject_line")
        rows = fresh.join(keys, "seq")
        rows.filter("accepted").write.mode("overwrite").parquet(f"{out}/accepted")
        rows.filter(~F.col("accepted")).write.mode("overwrite").parquet(f"{out}/rejected")
        tickets.ticket_notifications(decided).write.mode("overwrite").parquet(f"{out}/notifications")
        seen.add(batch, batch_id)
    finally:
        batch.unpersist()


def start_ticket_stream(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                        files_per_trigger: int | None = 1) -> StreamingQuery:
    rows = stream_table(spark, source, "support_tickets", files_per_trigger)
    return (rows.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, i: ticket_batch(df, i, out_root))
            .trigger(availableNow=True).start())


def ticket_stream_decisions(spark: SparkSession, out_root: str) -> DataFrame:
    schema = T.StructType([T.StructField("seq", T.LongType()), T.StructField("form", T.StringType()),
                           T.StructField("accepted", T.BooleanType())])
    return read_batches(spark, out_root, schema, sub="decided")
