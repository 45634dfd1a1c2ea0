"""The audit log, maintained continuously from the request log.

Two queries read the same request stream. The first appends audit records to a
table partitioned by UTC day, one folder per micro-batch, which a replay replaces;
a request already recorded is skipped, however late it is repeated. The second
keeps the newest entries as a small table replaced after every micro-batch (one
version folder per batch).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.dates import utc_day
from ..operators import access
from ..operators.dedupe import once
from .common import batch_ids, batch_path, path_exists, read_batches, stream_table
from .running import SeenNumbers

RETAINED = 1000
DAY_WRITERS = 4
AUDIT = T.StructType([T.StructField("seq", T.LongType()), T.StructField("ts", T.TimestampType()),
                      *[T.StructField(c, T.StringType()) for c in ("type", "email", "role", "path", "message")],
                      T.StructField("day", T.DateType())])


def audit_batch(batch: DataFrame, batch_id: int, policy: DataFrame, root: str) -> None:
    """Append the audit records of one micro-batch, leaving out requests that an earlier one recorded.

    However late a request arrives, it is recorded. Each day's rows are spread over
    ``DAY_WRITERS`` tasks.
    """
    rows = access.audit_rows(access.classify_requests(batch, policy)).withColumn("day", utc_day("ts")).persist()
    recorded = SeenNumbers(batch.sparkSession, f"{root}-seen")
    try:
        (recorded.unseen(rows, batch_id).repartition("day", F.pmod(F.xxhash64("seq"), F.lit(DAY_WRITERS)))
         .write.mode("overwrite").partitionBy("day").parquet(batch_path(root, batch_id)))
        recorded.add(rows, batch_id)
    finally:
        rows.unpersist()


def start_audit_stream(spark: SparkSession, source: str, policy: DataFrame, out_root: str, checkpoint: str,
                       files_per_trigger: int | None = 1) -> StreamingQuery:
    log = stream_table(spark, source, "request_log", files_per_trigger)
    return (log.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, i: audit_batch(df, i, policy, f"{out_root}/audit"))
            .trigger(availableNow=True).start())


def read_audit(spark: SparkSession, out_root: str) -> DataFrame:
    return read_batches(spark, f"{out_root}/audit", AUDIT)


def retained_batch(batch: DataFrame, batch_id: int, policy: DataFrame, root: str, n: int = RETAINED) -> None:
    """Replace the retained log: the previous version plus this batch, newest ``n`` by seq."""
    spark = batch.sparkSession
    rows = access.audit_rows(access.classify_requests(batch, policy)).select("seq", "ts", "type")
    earlier = [i for i in batch_ids(spark, root) if i < batch_id]
    if earlier:
        rows = spark.read.parquet(batch_path(root, earlier[-1])).unionByName(rows)
    kept = rows.transform(once, ["seq"]).orderBy(F.desc("seq")).limit(n)
    kept.write.mode("overwrite").parquet(batch_path(root, batch_id))


def start_retained_stream(spark: SparkSession, source: str, policy: DataFrame, out_root: str, checkpoint: str,
                          files_per_trigger: int | None = 1, n: int = RETAINED) -> StreamingQuery:
    log = stream_table(spark, source, "request_log", files_per_trigger)
    return (log.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, i: retained_batch(df, i, policy, f"{out_root}/retained", n))
            .trigger(availableNow=True).start())


def read_retained(spark: SparkSession, out_root: str) -> DataFrame:
    root = f"{out_root}/retained"
    ids = batch_ids(spark, root) if path_exists(spark, root) else []
    if not ids:
        raise FileNotFoundError(f"no retained audit log under {root}")
    return spark.read.parquet(batch_path(root, ids[-1]))
