"""Shared pieces of the streaming jobs: sources, per-batch tables, file-system listing.

Outputs written from ``foreachBatch`` go to one folder per micro-batch,
``<root>/batch=<id>``, replaced when a batch is replayed after a failure, so
a replay leaves the outputs as they were. What a batch needs to know of
earlier ones (rows already seen, open windows) is kept in ``running`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..specs import SCHEMAS


def stream_table(spark: SparkSession, path: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet files of table ``name`` read as a stream, under its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def folder_names(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders directly under ``root`` (none if it does not exist)."""
    if not path_exists(spark, root):
        return []
    fs, p = _fs(spark, root)
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def batch_ids(spark: SparkSession, root: str) -> list[int]:
    """Ids of the ``batch=<id>`` folders under ``root``."""
    return sorted(int(n.split("=", 1)[1]) for n in folder_names(spark, root) if n.startswith("batch="))


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id}"


def read_batches(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None,
                 sub: str = "") -> DataFrame:
    """Outputs of earlier batches in one scan (all of them when ``before`` is None)."""
    ids = [i for i in batch_ids(spark, root) if before is None or i < before]
    paths = [batch_path(root, i) + (f"/{sub}" if sub else "") for i in ids]
    paths = [p for p in paths if path_exists(spark, p)]
    if not paths:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema)
    if not sub:
        reader = reader.option("basePath", root)  # batches may be partitioned further
    return reader.parquet(*paths).select(*schema.names)
