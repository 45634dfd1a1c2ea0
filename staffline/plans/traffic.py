"""Traffic jobs over the request log: rate limits and cheap daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import ratelimit
from ..sources.tables import scan_table


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_table(spark, tables_dir, "request_log").select("seq", "ts", "client")


def rate_limit_windows_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per client and aligned minute over the whole log, as one batch."""
    return ratelimit.fixed_windows(_log(spark, tables_dir))


def rate_limit_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratelimit.decisions(_log(spark, tables_dir)).select("seq", "client", "window_start", "hit", "decision")


def rate_limited_clients_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratelimit.limited_clients_daily(ratelimit.decisions(_log(spark, tables_dir)))


def approx_distinct_clients_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratelimit.distinct_clients_daily(_log(spark, tables_dir))


def approx_heavy_clients_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratelimit.heavy_clients_daily(_log(spark, tables_dir))


# Expected-result SQL (DuckDB) for the fixed one-minute windows, compared with the job in the tests.
RATE_LIMIT_WINDOWS_SQL = """
SELECT client, make_timestamp(CAST(floor(epoch_us(ts) / 60000000) AS BIGINT) * 60000000) AS window_start,
       count(*) AS requests, greatest(count(*) - 120, 0) AS excess
FROM (SELECT DISTINCT seq, ts, client FROM request_log)
GROUP BY 1, 2"""
