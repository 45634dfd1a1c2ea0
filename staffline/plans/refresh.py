"""Scheduled jobs: take a day's or month's intake and changes into a new snapshot, clean it, refresh statistics."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import utc_day
from ..operators import cleaning, intake, reports
from ..sources.tables import scan_table
from ..sources.versions import Change, working_tables
from .change_jobs import store_changes
from .intake_jobs import AS_OF, store_intake


def daily_refresh(spark: SparkSession, tables_dir: str, day: dt.date | None = None,
                  as_of: dt.date = AS_OF, out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Run intake, then the change requests, for ``day`` (every day when None).

    Intake records are taken by the UTC day they were submitted and change
    requests by the UTC day of their timestamp. Accepted records join the
    stored snapshot before the changes are applied, so a change may refer to
    a person added the same day. All of it becomes one version of the tables in ``out_dir``,
    which the next day's run starts from. Returns the new snapshot and the dashboard
    series computed from it.
    """
    tables, start = working_tables(spark, out_dir, "daily-refresh", {"employee": scan_table(spark, tables_dir, "employee")})
    records = scan_table(spark, tables_dir, "intake_records")
    requests = scan_table(spark, tables_dir, "change_requests")
    if day is not None:
        records = records.filter(utc_day("submitted_at") == F.lit(day))
        requests = requests.filter(utc_day("ts") == F.lit(day))
    catalogs = scan_table(spark, tables_dir, "catalog_codes")
    with tables.change() as change:
        _, _, snapshot = _take_in(records, requests, start["employee"], catalogs, as_of, change)
    return snapshot, reports.dashboard_series(snapshot, catalogs)


def _take_in(records: DataFrame, requests: DataFrame, employee: DataFrame, catalogs: DataFrame, as_of: dt.date,
             change: Change) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Judge the records, add the accepted, then apply the requests; returns both outcomes and the snapshot as stored."""
    judged, accepted = store_intake(intake.judge(records, employee, catalogs, intake.strict_profile(as_of), as_of), change)
    return judged, *store_changes(requests, employee.unionByName(accepted), change)


def snapshot_daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The refresh over every day in the tables; returns the refreshed dashboard series."""
    return daily_refresh(spark, tables_dir)[1]


RUNS = T.StructType([T.StructField("version", T.LongType()), T.StructField("month", T.DateType()),
                     *[T.StructField(c, T.LongType()) for c in ("accepted", "rejected", "created", "updated", "deleted", "refused", "employees")]])


def _first_instant(day: dt.date) -> Column:
    return F.timestamp_seconds(F.lit(int(dt.datetime(day.year, day.month, 1, tzinfo=dt.timezone.utc).timestamp())))


def monthly_snapshot_versions(spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of: dt.date = AS_OF) -> DataFrame:
    """The month-end job: one version of the employee table for each month with intake records or change requests.

    Version 0 is the stored table. Each month's records are judged against the version before, the accepted added, and then the
    month's requests applied. Months already taken in are skipped, so a run that failed can be repeated. Returns one row per
    version with what was accepted, rejected and changed; rejected records are in the table ``quarantine``.
    """
    tables, _ = working_tables(spark, out_dir, "monthly-versions", {})
    records, requests, catalogs = (scan_table(spark, tables_dir, t) for t in ("intake_records", "change_requests", "catalog_codes"))
    if not tables.has("runs"):
        with tables.change() as change:
            stored = change.replace("employee", scan_table(spark, tables_dir, "employee"))
            change.append("runs", spark.createDataFrame([(0, None, 0, 0, 0, 0, 0, 0, stored.count())], RUNS))
    month = lambda ts: F.trunc(utc_day(ts), "month").alias("month")
    months = {r.month for r in records.select(month("submitted_at")).distinct().union(requests.select(month("ts")).distinct()).collect()}
    done = {r.month for r in tables.read("runs").collect()}
    for first in sorted(months - done - {None}):
        after = (first + dt.timedelta(days=31)).replace(day=1)
        of_month = lambda df, ts: df.filter((F.col(ts) >= _first_instant(first)) & (F.col(ts) < _first_instant(after)))
        with tables.change() as change:
            judged, outcomes, snapshot = _take_in(of_month(records, "submitted_at"), of_month(requests, "ts"),
                                                  tables.read("employee"), catalogs, as_of, change)
            n = Counter({r.outcome: r["count"] for r in judged.groupBy("outcome").count().collect()})
            m = Counter({r.outcome: r["count"] for r in outcomes.groupBy("outcome").count().collect()})
            done_ = [m[o] for o in ("created", "updated", "deleted")]
            change.append("runs", spark.createDataFrame(
                [(change.version, first, n["accepted"], n.total() - n["accepted"], *done_, m.total() - sum(done_), snapshot.count())], RUNS))
    return tables.read("runs")


def snapshot_cleanup(spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of: dt.date = AS_OF) -> DataFrame:
    """Clean the employee table into a new version and list every value changed (also kept as the table ``corrections``)."""
    tables, start = working_tables(spark, out_dir, "snapshot-cleanup", {"employee": scan_table(spark, tables_dir, "employee")})
    with tables.change() as change:
        cleaned = change.replace("employee", cleaning.clean_snapshot(start["employee"], scan_table(spark, tables_dir, "catalog_codes"), as_of))
        return change.replace("corrections", cleaning.corrections(start["employee"], cleaned, "employee_id"))
