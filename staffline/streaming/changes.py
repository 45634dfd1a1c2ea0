"""Keyed change requests applied continuously, in arrival order, across batches and restarts.

Each micro-batch starts from the existence of its keys left by earlier
batches (their last create or delete) or, for keys never changed, by the
stored snapshot; only the keys the batch mentions are looked up. Outcomes
and notifications are written per batch and replaced on replay. The
snapshot at any point follows from the stored one and all outcomes so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import changes
from .common import batch_ids, batch_path, stream_table
from .running import RunningTable, SeenNumbers

_CHANGED = "employee_id string, last struct<seq: bigint, exists_after: boolean>"


def changed_keys(spark: SparkSession, out_root: str) -> RunningTable:
    """Each key ever created or deleted, with the last request that did so."""
    return RunningTable(spark, f"{out_root}/changed", _CHANGED,
                        lambda rows: rows.groupBy("employee_id").agg(F.max("last").alias("last")))


def change_batch(batch: DataFrame, batch_id: int, employee: DataFrame, out_root: str) -> None:
    spark = batch.sparkSession
    batch = batch.persist()
    try:
        seen, changed = SeenNumbers(spark, f"{out_root}/seen"), changed_keys(spark, out_root)
        fresh = seen.unseen(batch, batch_id)
        keys = fresh.select("employee_id").distinct()
        stored = employee.select("employee_id").join(keys, "employee_id", "left_semi")
        last = (changed.read(before=batch_id).join(keys, "employee_id", "left_semi")
                .select("employee_id", F.col("last.exists_after").alias("last")))
        initial = (stored.withColumn("present", F.lit(True)).join(last, "employee_id", "full_outer")
                   .select("employee_id", F.coalesce("last", "present").alias("value")))
        out = batch_path(out_root, batch_id)
        changes.change_outcomes(fresh, employee, initial=initial).write.mode("overwrite").parquet(f"{out}/outcomes")
        outcomes = spark.read.parquet(f"{out}/outcomes")
        changes.notifications(outcomes).write.mode("overwrite").parquet(f"{out}/notifications")
        changed.add(outcomes.filter(F.col("exists_after").isNotNull())
                    .select("employee_id", F.struct("seq", "exists_after").alias("last")), batch_id)
        seen.add(batch, batch_id)
    finally:
        batch.unpersist()


def start_change_stream(spark: SparkSession, source: str, employee: DataFrame, out_root: str, checkpoint: str,
                        files_per_trigger: int | None = 1) -> StreamingQuery:
    requests = stream_table(spark, source, "change_requests", files_per_trigger)
    return (requests.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, i: change_batch(df, i, employee, out_root))
            .trigger(availableNow=True).start())


def stream_outcomes(spark: SparkSession, out_root: str) -> DataFrame:
    paths = [f"{batch_path(out_root, i)}/outcomes" for i in batch_ids(spark, out_root)]
    if not paths:
        raise FileNotFoundError(f"no change batches under {out_root}")
    return spark.read.parquet(*paths)


def stream_snapshot(spark: SparkSession, out_root: str, employee: DataFrame) -> DataFrame:
    """The snapshot after every request applied so far."""
    return changes.snapshot_after(stream_outcomes(spark, out_root), employee)
