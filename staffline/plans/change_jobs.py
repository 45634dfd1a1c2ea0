"""Change jobs: apply keyed requests to the snapshot and derive feeds from the outcomes.

The job stores the outcome of every request, the changed snapshot and the notification feed
as one new version (see ``staffline.sources.versions``), in ``out_dir`` if given, where the next run goes on from it.
The snapshot being read is never overwritten. The feeds and reports below recompute the outcomes from the
tables they are given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import changes
from ..session import new_work_dir
from ..sources.tables import catalog, scan_table
from ..sources.versions import Change, working_tables


def store_changes(requests: DataFrame, employee: DataFrame, change: Change) -> tuple[DataFrame, DataFrame]:
    """Add the effects of ``requests`` to a version in the making; returns the outcomes and the new snapshot as stored."""
    outcomes = change.replace("outcomes", changes.change_outcomes(requests, employee))
    snapshot = change.replace("employee", changes.snapshot_after(outcomes, employee))
    change.append("notifications", changes.notifications(outcomes))
    return outcomes, snapshot


def _run(spark: SparkSession, tables_dir: str, out_dir: str | None) -> tuple[DataFrame, DataFrame]:
    tables, start = working_tables(spark, out_dir, "changes", {"employee": scan_table(spark, tables_dir, "employee")})
    with tables.change() as change:
        return store_changes(scan_table(spark, tables_dir, "change_requests"), start["employee"], change)


def change_apply_outcomes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole change job; returns each request's outcome."""
    return _run(spark, tables_dir, out_dir)[0].select("seq", "action", "employee_id", "outcome")


def change_apply_snapshot(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole change job; returns the snapshot after every request."""
    return _run(spark, tables_dir, out_dir)[1]


def _outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.change_outcomes(scan_table(spark, tables_dir, "change_requests"),
                                   scan_table(spark, tables_dir, "employee"))


def change_notifications(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The notification feed of successful changes, appended to the table ``notifications``."""
    tables, _ = working_tables(spark, out_dir, "change-feed", {})
    with tables.change() as change:
        return change.append("notifications", changes.notifications(_outcomes(spark, tables_dir)))


def recent_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.recent_per_owner(changes.notifications(_outcomes(spark, tables_dir)))


def change_audit_trail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.audit_trail(_outcomes(spark, tables_dir), scan_table(spark, tables_dir, "logins"),
                               scan_table(spark, tables_dir, "app_users"))


def name_corrections_truncated(spark: SparkSession, tables_dir: str) -> DataFrame:
    fixed = changes.name_corrections(scan_table(spark, tables_dir, "change_requests"),
                                     scan_table(spark, tables_dir, "employee"))
    return fixed.select("employee_id", "name")


def employee_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All versions of every employee record, written as a table."""
    path = new_work_dir(spark, "employee-history")
    changes.record_history(_outcomes(spark, tables_dir), scan_table(spark, tables_dir, "employee")).write.parquet(path)
    return spark.read.parquet(path)


def turnover_by_area_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People gained and lost per month and area, quiet months included."""
    path = new_work_dir(spark, "turnover-outcomes")
    _outcomes(spark, tables_dir).select("seq", "employee_id", "ts", "outcome").write.parquet(path)
    return changes.monthly_turnover(spark.read.parquet(path), scan_table(spark, tables_dir, "employee"),
                                    catalog(scan_table(spark, tables_dir, "catalog_codes"), "area"))


# Expected-result SQL (DuckDB) for the name corrections, compared with the job in the tests.
NAME_CORRECTIONS_TRUNCATED_SQL = """
WITH c AS (SELECT employee_id, name, row_number() OVER (PARTITION BY employee_id ORDER BY seq DESC) AS rn
           FROM (SELECT DISTINCT seq, employee_id, name FROM change_requests
                 WHERE action = 'update' AND name IS NOT NULL))
SELECT e.employee_id, CASE WHEN c.employee_id IS NOT NULL THEN substring(c.name, 1, 25) ELSE e.name END AS name
FROM employee e LEFT JOIN (SELECT * FROM c WHERE rn = 1) c USING (employee_id)"""
