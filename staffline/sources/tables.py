"""Reading the stored tables under their declared schemas (Parquet folders)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..specs import SCHEMAS
from ..operators.dedupe import once


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """All rows of one table, with the declared column types.

    The Parquet files are read as they are and then cast to the declared
    schema, so a file written with timestamp-without-zone or narrower integer
    types still yields the types the jobs expect. Column pruning and filter
    pushdown reach the scan, as the casts are plain projections.
    """
    schema: T.StructType = SCHEMAS[name]
    df = spark.read.parquet(table_path(tables_dir, name))
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            src = df[field.name]
            if df.schema[field.name].dataType != field.dataType:
                src = src.cast(field.dataType)
            cols.append(src.alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def catalog(catalog_codes: DataFrame, name: str) -> DataFrame:
    """Rows of one code catalog, with copies of a (catalog, code) pair removed."""
    return (catalog_codes.filter(F.col("catalog") == F.lit(name))
            .transform(once, ["catalog", "code"]))
