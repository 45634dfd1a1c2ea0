"""JSON-lines input: intake records delivered as one JSON object per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..specs import INTAKE_RECORDS

# Timestamps keep their microseconds in the text.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CORRUPT = "_corrupt_record"


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON lines under ``schema``; unreadable lines are kept aside, not failed on.

    Unknown keys are ignored and absent keys give null. A line that does not
    parse gives ``corrupt = true``, every field null and ``raw`` = the line;
    readable lines give ``corrupt = false`` and ``raw`` null. Lines are read
    as text and parsed with ``from_json``, so any query over the result, even
    one asking only for the corrupt flag, runs straight from the files.
    """
    with_raw = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "timestampFormat": TIMESTAMP_FORMAT}
    lines = spark.read.text(path)
    parsed = lines.select(F.col("value"), F.from_json("value", with_raw, options).alias("r"))
    bad = F.col(f"r.{CORRUPT}").isNotNull() | F.col("r").isNull()
    return parsed.select(*[F.when(~bad, F.col(f"r.{f.name}")).alias(f.name) for f in schema.fields],
                         bad.alias("corrupt"), F.when(bad, F.col("value")).alias("raw"))


def read_intake_json(spark: SparkSession, path: str) -> DataFrame:
    return read_json_lines(spark, path, INTAKE_RECORDS)


def to_json_lines(df: DataFrame) -> DataFrame:
    """One JSON object per row (null fields left out), as a single ``value`` column."""
    return df.select(F.to_json(F.struct(*df.columns), {"timestampFormat": TIMESTAMP_FORMAT}).alias("value"))
