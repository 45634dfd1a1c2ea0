"""Strict intake run continuously over arriving intake records.

Each micro-batch is judged against the stored snapshot plus every record
accepted by earlier batches, so a key taken earlier makes later records
'duplicate_id'. Records are judged whatever their submission time; none is
dropped for lateness. A record delivered again in a later batch (same seq)
is skipped. Equal to the batch job when batches arrive in seq order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..operators import intake
from ..plans.intake_jobs import AS_OF, write_intake
from ..specs import EMPLOYEE
from .common import batch_ids, batch_path, read_batches, stream_table
from .running import SeenNumbers


def intake_batch(batch: DataFrame, batch_id: int, employee: DataFrame, catalogs: DataFrame,
                 out_root: str, as_of: dt.date = AS_OF) -> None:
    """Judge one micro-batch and write its outputs under ``out_root/batch=<id>``."""
    spark = batch.sparkSession
    batch = batch.persist()
    try:
        seen = SeenNumbers(spark, f"{out_root}/seen")
        fresh = seen.unseen(batch, batch_id)
        added = read_batches(spark, out_root, EMPLOYEE, before=batch_id, sub="employee_added")
        stored = employee.select("employee_id").unionByName(added.select("employee_id"))
        judged = intake.judge(fresh, stored, catalogs, intake.strict_profile(as_of), as_of,
                              narrow_stored=True)
        write_intake(judged, batch_path(out_root, batch_id), mode="overwrite")
        seen.add(batch, batch_id)
    finally:
        batch.unpersist()


def start_intake_stream(spark: SparkSession, source: str, employee: DataFrame, catalogs: DataFrame,
                        out_root: str, checkpoint: str, files_per_trigger: int | None = 1,
                        as_of: dt.date = AS_OF) -> StreamingQuery:
    """Start the stream over the Parquet files landing in ``source``; runs until they are consumed."""
    records = stream_table(spark, source, "intake_records", files_per_trigger)
    return (records.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, i: intake_batch(df, i, employee, catalogs, out_root, as_of))
            .trigger(availableNow=True).start())


def intake_stream_outcomes(spark: SparkSession, out_root: str) -> DataFrame:
    """One outcome per record judged by any batch so far."""
    paths = [f"{batch_path(out_root, i)}/judged" for i in batch_ids(spark, out_root)]
    if not paths:
        raise FileNotFoundError(f"no judged batches under {out_root}")
    return intake.outcomes(spark.read.parquet(*paths))
