"""Per-client request rate limiting over a request log.

Two readings of "120 requests per minute":

- fixed windows aligned to whole minutes (:func:`fixed_windows`), a plain
  grouped count;
- windows that open at a client's first request after the previous window
  ended (:func:`decisions`), which is what a rate-limit middleware does.
  That rule is sequential per client. A pause of a full window length resets
  it exactly: after such a pause the next request always opens a new window.
  So each client's log is cut at those pauses into independent runs, and
  runs are processed in parallel, in order inside each run. Runs that are
  too long for one task (a client that never pauses) are resolved by pointer
  doubling over each request's successor window start instead.

Finding the cuts needs no per-client sort: requests are put into buckets as long
as a window, a bucket's first request starts a run exactly when the previous
bucket's last request is a full window earlier (or absent), and a small window over
the per-(client, bucket) summaries carries each run start forward.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import utc_day
from .dedupe import once

WINDOW_SECONDS = 60
LIMIT = 120

DECISION_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("ts", T.TimestampType()),
    T.StructField("client", T.StringType()),
    T.StructField("window_start", T.TimestampType()), T.StructField("hit", T.IntegerType()),
    T.StructField("decision", T.StringType()),
])


def fixed_windows(requests: DataFrame, seconds: int = WINDOW_SECONDS, limit: int = LIMIT) -> DataFrame:
    """Requests per client and aligned window, with the excess over ``limit``."""
    req = requests.transform(once, ["seq"])
    counts = req.groupBy("client", F.window("ts", f"{seconds} seconds").alias("w")).agg(
        F.count(F.lit(1)).alias("requests"))
    return counts.select("client", F.col("w.start").alias("window_start"), "requests",
                         F.greatest(F.col("requests") - limit, F.lit(0)).cast("long").alias("excess"))


def _bucket(ts: str | Column, seconds: int) -> Column:
    """Number of the window-long stretch of time that ``ts`` lies in."""
    return F.floor(F.unix_micros(ts) / F.lit(int(seconds) * 1_000_000)).cast("long")


def _run_table(req: DataFrame, seconds: int) -> DataFrame:
    """The run (start ts, start seq) that each client's bucket belongs to, and the run's number of requests.

    One row per client and bucket with requests, so it is far smaller than the log.
    """
    buckets = req.groupBy("client", _bucket("ts", seconds).alias("__m")).agg(
        F.min(F.struct(F.col("ts"), F.col("seq"))).alias("__first"),
        F.max("ts").alias("__last"), F.count(F.lit(1)).alias("__n"))
    by_time = Window.partitionBy("client").orderBy("__m")
    gap = F.expr(f"INTERVAL {int(seconds)} SECONDS")
    before = F.lag("__last").over(by_time)
    start = F.when(before.isNull() | (before + gap <= F.col("__first.ts")), F.col("__first"))
    upto = by_time.rowsBetween(Window.unboundedPreceding, 0)
    runs = (buckets.withColumn("__start", start)
            .select("client", "__m", "__n", F.last("__start", ignorenulls=True).over(upto).alias("run")))
    return runs.select("client", "__m", F.col("run.ts").alias("run_ts"), F.col("run.seq").alias("run_seq"),
                       F.sum("__n").over(Window.partitionBy("client", "run")).alias("__n"))


def _assign(ts: np.ndarray, bounds: np.ndarray, span: np.timedelta64):
    """Greedy windows inside each run; ``bounds`` are run start offsets plus the end."""
    n = len(ts)
    starts = np.empty(n, dtype="datetime64[us]")
    hits = np.empty(n, dtype=np.int64)
    for a, b in zip(bounds[:-1], bounds[1:]):
        seg = ts[a:b]
        i = 0
        while i < b - a:
            j = int(np.searchsorted(seg, seg[i] + span, side="left"))
            starts[a + i:a + j] = seg[i]
            hits[a + i:a + j] = np.arange(1, j - i + 1)
            i = j
    return starts, hits


def _decide_runs(seconds: int, limit: int):
    """Process a partition sorted by (client, run, ts, seq), batch by batch.

    The last run of a batch may continue in the next batch, so its rows are
    held back and prepended to the next one.
    """
    span = np.timedelta64(seconds * 1_000_000, "us")
    keys = ["client", "run_ts", "run_seq"]

    def decide(pdf: pd.DataFrame) -> pd.DataFrame:
        ts = pdf["ts"].to_numpy(dtype="datetime64[us]")
        change = np.ones(len(pdf), dtype=bool)
        if len(pdf) > 1:
            same = np.ones(len(pdf) - 1, dtype=bool)
            for k in keys:
                col = pdf[k].to_numpy()
                same &= col[1:] == col[:-1]
            change[1:] = ~same
        bounds = np.append(np.flatnonzero(change), len(pdf))
        starts, hits = _assign(ts, bounds, span)
        return pd.DataFrame({
            "seq": pdf["seq"].astype("int64").to_numpy(), "ts": pdf["ts"].to_numpy(),
            "client": pdf["client"].to_numpy(), "window_start": starts,
            "hit": hits.astype("int32"), "decision": np.where(hits > limit, "over", "within"),
        })

    def run(batches):
        held = None
        for pdf in batches:
            if held is not None and len(held):
                pdf = pd.concat([held, pdf], ignore_index=True)
            if not len(pdf):
                continue
            last = pdf.iloc[-1]
            tail = np.ones(len(pdf), dtype=bool)
            for k in keys:
                tail &= (pdf[k] == last[k]).to_numpy()
            held = pdf[tail]
            body = pdf[~tail]
            if len(body):
                yield decide(body.reset_index(drop=True))
        if held is not None and len(held):
            yield decide(held.reset_index(drop=True))

    return run


# Runs longer than this many requests take the fully distributed path.
LONG_RUN = 250_000


def decisions(requests: DataFrame, seconds: int = WINDOW_SECONDS, limit: int = LIMIT,
              long_run: int = LONG_RUN) -> DataFrame:
    """Each distinct request (seq, ts, client): its window start, position in the window and decision.

    Runs of at most ``long_run`` requests are hash-partitioned and sorted
    inside their partition; one Python pass per partition streams Arrow
    batches, so the per-run cost is a few array operations. Longer runs (a
    client that never pauses for a full window) go through
    :func:`chained_windows`, which never puts a run in one task.
    """
    return decide_distinct(requests.transform(once, ["seq"]).select("seq", "ts", "client"), seconds, limit, long_run)


def decide_distinct(req: DataFrame, seconds: int = WINDOW_SECONDS, limit: int = LIMIT,
                    long_run: int = LONG_RUN) -> DataFrame:
    """:func:`decisions` for requests that hold every ``seq`` once.

    The run table is saved: it tells whether any run is too long, and then places the requests.
    """
    key = ["client", "run_ts", "run_seq"]
    checkpoint_root_of(req)
    table = _run_table(req, seconds).checkpoint()
    runs = req.withColumn("__m", _bucket("ts", seconds)).join(table, ["client", "__m"]).select("seq", "ts", *key, "__n")
    if table.filter(F.col("__n") > long_run).isEmpty():
        return _sorted_runs(runs.drop("__n"), key, seconds, limit)
    sized = runs.checkpoint()
    short = sized.filter(F.col("__n") <= long_run).drop("__n")
    long = sized.filter(F.col("__n") > long_run).drop("__n")
    return _sorted_runs(short, key, seconds, limit).unionByName(chained_windows(long, seconds, limit))


def _sorted_runs(runs: DataFrame, key: list[str], seconds: int, limit: int) -> DataFrame:
    ordered = runs.repartition(*key).sortWithinPartitions(*key, "ts", "seq")
    return ordered.mapInPandas(_decide_runs(seconds, limit), DECISION_SCHEMA)


def _successors(nodes: DataFrame, seconds: int) -> DataFrame:
    """``(seq, nxt)``: the first request of the same run at or after ``ts + seconds``.

    That request opens the next window if this one opens a window. It lies
    in the bucket of ``ts + seconds`` or in the next non-empty bucket;
    both lookups are running windows over one (run, bucket) or over the run's
    bucket summaries, never over a whole run's requests.
    """
    run = ["client", "run_ts", "run_seq"]
    gap = F.expr(f"INTERVAL {int(seconds)} SECONDS")
    node = F.struct(F.col("ts"), F.col("seq"))
    rows = nodes.select(*run, _bucket("ts", seconds).alias("b"), F.col("ts").alias("t"), F.lit(0).alias("kind"),
                        F.col("seq"), node.alias("node"), F.lit(None).cast("long").alias("src"))
    targets = nodes.select(*run, _bucket(F.col("ts") + gap, seconds).alias("b"), (F.col("ts") + gap).alias("t"),
                           F.lit(1).alias("kind"), F.lit(None).cast("long").alias("seq"),
                           F.lit(None).cast(rows.schema["node"].dataType).alias("node"),
                           F.col("seq").alias("src"))
    seen = (Window.partitionBy(*run, "b").orderBy(F.desc("t"), F.asc("kind"), F.desc("seq"))
            .rowsBetween(Window.unboundedPreceding, 0))
    in_bucket = (rows.unionByName(targets)
                 .withColumn("found", F.last("node", ignorenulls=True).over(seen))
                 .filter(F.col("kind") == 1)
                 .select(*run, "b", "src", "found"))
    firsts = nodes.groupBy(*run, _bucket("ts", seconds).alias("b")).agg(F.min(node).alias("first"))
    wanted = in_bucket.filter(F.col("found").isNull()).select(*run, "b").distinct()
    levels = (firsts.select(*run, "b", F.lit(0).alias("kind"), "first")
              .unionByName(wanted.select(*run, "b", F.lit(1).alias("kind"),
                                         F.lit(None).cast(firsts.schema["first"].dataType).alias("first"))))
    later = (Window.partitionBy(*run).orderBy(F.desc("b"), F.desc("kind"))
             .rowsBetween(Window.unboundedPreceding, 0))
    after = (levels.withColumn("after", F.last("first", ignorenulls=True).over(later))
             .filter(F.col("kind") == 1).select(*run, "b", "after"))
    joined = in_bucket.join(after, [*run, "b"], "left")
    return joined.select(F.col("src").alias("seq"),
                         F.coalesce(F.col("found.seq"), F.col("after.seq")).alias("nxt"))


def _window_starts(nodes: DataFrame, succ: DataFrame) -> DataFrame:
    """Seqs of the window-opening requests, by pointer doubling from each run's first request.

    After round j the marked set holds the first 2^j window starts of every
    run, so a run with w windows needs about log2(w) rounds of two joins on
    ``seq``. Each round is checkpointed, which cuts the growing lineage.
    """
    checkpoint_root_of(nodes)
    marked = nodes.filter(F.col("seq") == F.col("run_seq")).select("seq").checkpoint()
    jump = succ.checkpoint()
    size = marked.count()
    while True:
        reached = (marked.join(jump, "seq").select(F.col("nxt").alias("seq"))
                   .filter(F.col("seq").isNotNull()))
        grown = marked.unionByName(reached).distinct().checkpoint()
        new_size = grown.count()
        if new_size == size:
            return grown
        marked, size = grown, new_size
        further = jump.alias("a").join(jump.alias("b"), F.col("a.nxt") == F.col("b.seq"), "left")
        jump = further.select(F.col("a.seq").alias("seq"), F.col("b.nxt").alias("nxt")).checkpoint()


def checkpoint_root_of(df: DataFrame) -> None:
    from ..session import checkpoint_root
    checkpoint_root(df.sparkSession)


def chained_windows(nodes: DataFrame, seconds: int = WINDOW_SECONDS, limit: int = LIMIT) -> DataFrame:
    """The window rule for runs of any length, with no run gathered in one task.

    ``nodes`` has ``seq, ts, client, run_ts, run_seq``. Window starts come from
    :func:`_window_starts`; each request then takes the latest start at or
    before it (a running value inside its bucket, carried across the run's
    bucket summaries) and is numbered inside its window, which spans at most
    ``seconds`` of one client's requests.
    """
    run = ["client", "run_ts", "run_seq"]
    starts = _window_starts(nodes, _successors(nodes, seconds)).withColumn("__start", F.lit(True))
    flagged = nodes.join(starts, "seq", "left").withColumn("b", _bucket("ts", seconds))
    point = F.when(F.col("__start").isNotNull(), F.struct(F.col("ts"), F.col("seq")))
    inside = (Window.partitionBy(*run, "b").orderBy("ts", "seq")
              .rowsBetween(Window.unboundedPreceding, 0))
    per_bucket = flagged.groupBy(*run, "b").agg(F.max(point).alias("__last"))
    before = Window.partitionBy(*run).orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*run, "b", F.last("__last", ignorenulls=True).over(before).alias("__carry"))
    located = (flagged.withColumn("__own", F.max(point).over(inside))
               .join(carry, [*run, "b"], "left")
               .withColumn("__ws", F.coalesce("__own", "__carry")))
    pos = Window.partitionBy(*run, F.col("__ws.seq")).orderBy("ts", "seq")
    numbered = located.withColumn("hit", F.row_number().over(pos).cast("int"))
    return numbered.select("seq", "ts", "client", F.col("__ws.ts").alias("window_start"), "hit",
                           F.when(F.col("hit") > limit, "over").otherwise("within").alias("decision"))


def limited_clients_daily(decided: DataFrame) -> DataFrame:
    """Per UTC day, clients with at least one 'over' decision: requests, overs and windows hit."""
    over = F.col("decision") == "over"
    per = decided.withColumn("day", utc_day("ts"))
    agg = per.groupBy("day", "client").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(over).alias("over"),
        F.countDistinct(F.when(over, F.col("window_start"))).alias("windows"))
    return agg.filter(F.col("over") > 0)


def distinct_clients_daily(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct clients per UTC day (HyperLogLog++, relative error ~``rsd``)."""
    return requests.groupBy(utc_day("ts").alias("day")).agg(
        F.approx_count_distinct("client", rsd).cast("double").alias("clients_estimate"))


def heavy_clients_daily(requests: DataFrame, share: float = 0.01) -> DataFrame:
    """Per UTC day, clients sending at least ``share`` of the day's requests, repeated deliveries counted once.

    Exact counts by partial aggregation: after repeats are removed, only one row per
    (day, client) and task is shuffled.
    """
    requests = requests.select("seq", "ts", "client").distinct()
    per = requests.groupBy(utc_day("ts").alias("day"), "client").agg(F.count(F.lit(1)).alias("n"))
    totals = per.groupBy("day").agg(F.sum("n").alias("total"))
    return (per.join(totals, "day")
            .filter(F.col("n") >= F.lit(share) * F.col("total"))
            .select("day", "client", F.col("n").cast("double").alias("requests_estimate")))
