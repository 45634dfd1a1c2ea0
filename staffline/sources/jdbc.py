"""Relational database tables as a source and a sink.

Reads are split into ranges of the key so that every task reads its own
slice over its own connection; writes go in batches, one transaction per
partition, with the number of partitions (and so connections) capped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_CONNECTIONS = 8


def column_types(schema: T.StructType, text_width: int = 255) -> str:
    """Explicit database column types, so text columns stay comparable (no CLOBs)."""
    out = []
    for f in schema.fields:
        if isinstance(f.dataType, T.StringType):
            out.append(f"{f.name} VARCHAR({text_width})")
        elif isinstance(f.dataType, T.DateType):
            out.append(f"{f.name} DATE")
        elif isinstance(f.dataType, T.IntegerType):
            out.append(f"{f.name} INTEGER")
        elif isinstance(f.dataType, T.LongType):
            out.append(f"{f.name} BIGINT")
        elif isinstance(f.dataType, T.TimestampType):
            out.append(f"{f.name} TIMESTAMP")
    return ", ".join(out)


def jdbc_sink(df: DataFrame, url: str, table: str, mode: str = "overwrite", batch_size: int = 1000,
              max_connections: int = MAX_CONNECTIONS, properties: dict | None = None) -> None:
    """Write ``df`` to ``table``, replacing (``overwrite``) or adding to its rows."""
    writer = (df.coalesce(max_connections).write.format("jdbc").mode(mode)
              .option("url", url).option("dbtable", table).option("batchsize", str(batch_size))
              .option("createTableColumnTypes", column_types(df.schema))
              .option("isolationLevel", "READ_COMMITTED"))
    if mode == "overwrite":
        writer = writer.option("truncate", "true")
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def range_predicates(spark_df: DataFrame, key: str, parts: int) -> list[str]:
    """WHERE clauses splitting a text key into ``parts`` disjoint ranges that cover every value.

    Boundaries are approximate quantiles of the key taken from a random sample of
    at most 100,000 keys from the whole table, so the ranges hold similar row
    counts; nulls get their own predicate.
    """
    sample = spark_df.select(key).filter(F.col(key).isNotNull()).sample(False, 0.01, seed=7)
    keys = sorted(r[0] for r in sample.orderBy(F.rand(7)).limit(100_000).collect())
    bounds = sorted({keys[len(keys) * i // parts] for i in range(1, parts)}) if keys else []
    def quote(v: str) -> str:
        return "'" + v.replace("'", "''") + "'"

    preds, lo = [], None
    for b in bounds:
        preds.append(f"{key} < {quote(b)}" if lo is None else f"{key} >= {quote(lo)} AND {key} < {quote(b)}")
        lo = b
    preds.append(f"{key} IS NOT NULL" if lo is None else f"{key} >= {quote(lo)}")
    preds.append(f"{key} IS NULL")
    return preds


def jdbc_source(spark: SparkSession, url: str, table: str, predicates: list[str],
                properties: dict | None = None) -> DataFrame:
    """Read ``table`` with one partition per predicate."""
    return spark.read.jdbc(url, table, predicates=predicates, properties=properties or {})
