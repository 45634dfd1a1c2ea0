"""Intake jobs: validate submitted records, store the accepted, quarantine the rest.

Given a folder for results (``out_dir``), a job appends accepted rows, typed, to the employee table kept
there, and the next run starts from what this one left (see ``staffline.sources.versions``).
Nothing that is being read is ever overwritten.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import utc_day
from ..operators import intake
from ..sources.tables import scan_table
from ..sources.versions import Change, working_tables

AS_OF = dt.date(2026, 1, 1)


@dataclass(frozen=True)
class IntakeOutputs:
    judged: str
    accepted: str
    quarantine: str
    notifications: str


def added_notifications(judged: DataFrame) -> DataFrame:
    """One 'added' notification per accepted record, for the session that sent it."""
    acc = judged.filter(F.col("outcome") == "accepted")
    return acc.select("seq", F.col("session_id").alias("owner"), F.col("submitted_at").alias("ts"),
                      F.lit("added").alias("kind"),
                      F.concat(F.lit("Empleado agregado: "), F.coalesce(F.col("name"), F.lit("")))
                      .alias("message"))


def quarantined(judged: DataFrame) -> DataFrame:
    """Rejected records as submitted, each with its reason."""
    return judged.filter(F.col("outcome") != "accepted").select(
        "seq", "submitted_at", "session_id", *intake.INTAKE_FIELDS, F.col("outcome").alias("reason"))


def store_intake(judged: DataFrame, change: Change) -> tuple[DataFrame, DataFrame]:
    """Add a judged batch to the tables of a version in the making; returns the judged and the accepted rows as stored."""
    stored = change.replace("judged", judged)
    accepted = change.append("employee", intake.accepted_rows(stored))
    change.append("quarantine", quarantined(stored))
    change.append("notifications", added_notifications(stored))
    return stored, accepted


def write_intake(judged: DataFrame, out_dir: str, mode: str = "errorifexists") -> IntakeOutputs:
    """Materialise one judged batch, then split it into its three outputs.

    The judged records are written once, so the accepted rows, the
    quarantine and the notifications are all cut from the same table.
    """
    paths = IntakeOutputs(f"{out_dir}/judged", f"{out_dir}/employee_added",
                          f"{out_dir}/quarantine", f"{out_dir}/notifications")
    judged.write.mode(mode).parquet(paths.judged)
    stored = judged.sparkSession.read.parquet(paths.judged)
    intake.accepted_rows(stored).write.mode(mode).parquet(paths.accepted)
    quarantined(stored).write.mode(mode).parquet(paths.quarantine)
    added_notifications(stored).write.mode(mode).parquet(paths.notifications)
    return paths


def _judge(spark: SparkSession, tables_dir: str, profile: str, as_of: dt.date, employee: DataFrame | None = None) -> DataFrame:
    records = scan_table(spark, tables_dir, "intake_records")
    employee = employee or scan_table(spark, tables_dir, "employee")
    if profile == "strict":
        catalogs = scan_table(spark, tables_dir, "catalog_codes")
        return intake.judge(records, employee, catalogs, intake.strict_profile(as_of), as_of)
    return intake.judge(records, employee, None, intake.basic_profile(), as_of)


def intake_load(spark: SparkSession, tables_dir: str, profile: str = "strict",
                as_of: dt.date = AS_OF, out_dir: str | None = None) -> DataFrame:
    """Whole intake job: judge, store the results in one version, and return one outcome per record."""
    tables, start = working_tables(spark, out_dir, f"intake-{profile}", {"employee": scan_table(spark, tables_dir, "employee")})
    with tables.change() as change:
        stored, _ = store_intake(_judge(spark, tables_dir, profile, as_of, start["employee"]), change)
    return intake.outcomes(stored)


def intake_strict_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return intake_load(spark, tables_dir, "strict", out_dir=out_dir)


def intake_basic_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return intake_load(spark, tables_dir, "basic", out_dir=out_dir)


def intake_minimal_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Partial intake (id, name and hire date only): outcome per record, accepted rows appended."""
    records = scan_table(spark, tables_dir, "intake_records")
    tables, start = working_tables(spark, out_dir, "intake-minimal", {"employee": scan_table(spark, tables_dir, "employee")})
    with tables.change() as change:
        stored = change.replace("judged", intake.judge(records, start["employee"], None, intake.minimal_profile(), AS_OF))
        change.append("employee", intake.partial_rows(stored))
    return intake.outcomes(stored)


def intake_accepted_rows(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The typed rows the strict intake appends to the snapshot."""
    return intake.accepted_rows(_judge(spark, tables_dir, "strict", as_of))


def intake_violations(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Every strict rule each record breaks, for data-quality review."""
    return intake.all_violations(_judge(spark, tables_dir, "strict", as_of), as_of)


def intake_rejection_daily(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Accepted and rejected records per UTC day of submission and outcome."""
    judged = _judge(spark, tables_dir, "strict", as_of)
    return (judged.groupBy(utc_day("submitted_at").alias("day"), "outcome")
            .agg(F.count(F.lit(1)).alias("records")))


def intake_correction_journey(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """For every submitted employee id: tries until acceptance, and the errors corrected on the way."""
    return intake.correction_journeys(_judge(spark, tables_dir, "strict", as_of))
