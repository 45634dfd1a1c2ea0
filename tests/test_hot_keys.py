"""A key with most of the rows does not make one slow task. All rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from staffline.operators import intake
from staffline.operators.access import token_requests
from staffline.session import new_work_dir

LOW_THRESHOLDS = {
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def low_thresholds(spark):
    before = {k: spark.conf.get(k, None) for k in LOW_THRESHOLDS}
    for key, value in LOW_THRESHOLDS.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def collected_with_plan(df):
    return df.collect(), df._jdf.queryExecution().executedPlan().toString()


def test_requests_of_one_session_are_split(spark, low_thresholds):
    n = 40_000
    session = F.when(F.col("id") % 4 > 0, "shared").otherwise(F.concat(F.lit("s"), F.col("id") % 500))
    log = spark.range(0, n, 1, 8).select(F.col("id").alias("seq"), session.alias("session_id"), F.lit("valid").alias("token_state"),
                                         F.timestamp_seconds(F.col("id")).alias("ts"), F.sha2(F.col("id").cast("string"), 256).alias("client"))
    path = new_work_dir(spark, "logins")
    log.select("session_id").distinct().withColumn("issued_at", F.timestamp_seconds(F.lit(0))).write.parquet(path)
    logins = spark.read.parquet(path)
    rows, plan = collected_with_plan(token_requests(log, logins.union(logins)))
    assert len(rows) == n and sum(r.expired for r in rows) == n - 28_801
    assert "skew=true" in plan


def test_records_of_one_id_are_split(spark, low_thresholds):
    n = 20_000
    given = {"employee_id": F.when(F.col("id") % 4 > 0, "77").otherwise((F.col("id") + 1_000_000).cast("string")),
             "name": F.sha2(F.col("id").cast("string"), 256).substr(1, 20), "hire_date": F.lit("2024-01-31")}
    records = spark.range(0, n, 1, 8).select(F.col("id").alias("seq"), *[given.get(f, F.lit(None).cast("string")).alias(f) for f in intake.INTAKE_FIELDS])
    stored = spark.createDataFrame([("1000004",)], "employee_id string")
    judged = intake.judge(records, stored, None, intake.minimal_profile(), dt.date(2025, 1, 1))
    rows, plan = collected_with_plan(judged.select("seq", "name", "outcome"))
    accepted = {r.seq for r in rows if r.outcome == "accepted"}
    assert len(rows) == n and accepted == {1} | set(range(0, n, 4)) - {4}
    assert "skew=true" in plan
