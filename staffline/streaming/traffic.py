"""Rate limiting run continuously over the request log.

- Fixed one-minute windows: every micro-batch adds the counts of the requests it
  sees first to a running table, so a request counts once however late it comes.
- Opening windows: each client's last decision is carried to the next micro-batch. It
  settles the requests that still fall into the client's open window. The first request
  after that window opens a new one whatever came before, so the rest of the batch is
  decided as a log of its own, split into runs over all tasks. Requests older than the
  last one decided for their client are marked 'late', however old, and do not count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.dedupe import once
from ..operators.joins import join_per_key
from ..operators.ratelimit import DECISION_SCHEMA, LIMIT, WINDOW_SECONDS, decide_distinct, fixed_windows
from .common import batch_path, read_batches, stream_table
from .running import RunningTable, SeenNumbers

_COUNTS = "client string, window_start timestamp, requests bigint"
_LAST = "client string, last struct<ts: timestamp, seq: bigint, window_start: timestamp, hit: int>"


def window_counts(spark: SparkSession, root: str) -> RunningTable:
    return RunningTable(spark, f"{root}/counts", _COUNTS,
                        lambda rows: rows.groupBy("client", "window_start").agg(F.sum("requests").alias("requests")))


def window_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Add one micro-batch's counts per client and window, of requests not counted before."""
    spark = batch.sparkSession
    requests = once(batch, ["seq"]).persist()
    counted = SeenNumbers(spark, f"{root}/counted")
    try:
        window_counts(spark, root).add(fixed_windows(counted.unseen(requests, batch_id)), batch_id)
        counted.add(requests, batch_id)
    finally:
        requests.unpersist()


def start_window_stream(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                        files_per_trigger: int | None = 1) -> StreamingQuery:
    log = stream_table(spark, source, "request_log", files_per_trigger).select("seq", "ts", "client")
    return (log.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, i: window_batch(df, i, f"{out_root}/windows"))
            .trigger(availableNow=True).start())


def read_windows(spark: SparkSession, out_root: str, limit: int = LIMIT) -> DataFrame:
    """Requests per client and window so far; late requests correct the windows they belong to."""
    total = window_counts(spark, f"{out_root}/windows").read()
    return total.withColumn("excess", F.greatest(F.col("requests") - limit, F.lit(0)).cast("long"))


def last_decisions(spark: SparkSession, root: str) -> RunningTable:
    """Each client's latest decided request, with its window and its position there."""
    return RunningTable(spark, f"{root}/last", _LAST, lambda rows: rows.groupBy("client").agg(F.max("last").alias("last")))


def decision_batch(batch: DataFrame, batch_id: int, root: str, seconds: int = WINDOW_SECONDS, limit: int = LIMIT) -> None:
    """Decide one micro-batch's requests; one delivered again in a later batch comes again as 'late'."""
    spark = batch.sparkSession
    carried = last_decisions(spark, root)
    requests = once(batch.select("seq", "ts", "client"), ["seq"])
    found = join_per_key(requests, carried.read(before=batch_id), F.col("client"), "client").persist()
    try:
        late = F.coalesce(F.struct("ts", "seq") <= F.struct("last.ts", "last.seq"), F.lit(False))
        still_open = F.coalesce(F.col("ts") < F.col("last.window_start") + F.expr(f"INTERVAL {int(seconds)} SECONDS"), F.lit(False))
        order = Window.partitionBy("client").orderBy("ts", "seq")
        hit = F.col("last.hit") + F.row_number().over(order)
        old = found.filter(late).select("seq", "ts", "client", F.lit(None).cast("timestamp").alias("window_start"),
                                        F.lit(None).cast("int").alias("hit"), F.lit("late").alias("decision"))
        joining = (found.filter(~late & still_open)
                   .select("seq", "ts", "client", F.col("last.window_start").alias("window_start"), hit.alias("hit"))
                   .withColumn("decision", F.when(F.col("hit") > limit, "over").otherwise("within")))
        later = decide_distinct(found.filter(~late & ~still_open).select("seq", "ts", "client"), seconds, limit)
        out = batch_path(f"{root}/decided", batch_id)
        old.unionByName(joining).unionByName(later).write.mode("overwrite").parquet(out)
        carried.add(spark.read.schema(DECISION_SCHEMA).parquet(out).filter("decision != 'late'")
                    .select("client", F.struct("ts", "seq", "window_start", "hit").alias("last")), batch_id)
    finally:
        found.unpersist()


def read_decisions(spark: SparkSession, out_root: str) -> DataFrame:
    """One decision per request so far: the one made when it first came."""
    others = [c for c in DECISION_SCHEMA.names if c != "seq"]
    first = F.max(F.struct(F.col("window_start").isNotNull().alias("counted"), *others))
    return (read_batches(spark, f"{out_root}/decisions/decided", DECISION_SCHEMA)
            .groupBy("seq").agg(first.alias("d")).select("seq", *[f"d.{c}" for c in others]))


def start_decision_stream(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                          files_per_trigger: int | None = 1) -> StreamingQuery:
    log = stream_table(spark, source, "request_log", files_per_trigger)
    return (log.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, i: decision_batch(df, i, f"{out_root}/decisions"))
            .trigger(availableNow=True).start())
