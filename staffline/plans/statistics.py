"""Statistics jobs: headcounts, staffing, the dashboard and catalog listings.

Each function takes a session and the folder holding the tables and returns
the report as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import reports
from ..sources.tables import scan_table


def _tables(spark: SparkSession, tables_dir: str):
    return scan_table(spark, tables_dir, "employee"), scan_table(spark, tables_dir, "catalog_codes")


def headcount_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees per department label on the department code; 'Sin departamento' for the rest."""
    emp, cat = _tables(spark, tables_dir)
    return reports.headcount_by_department(emp, cat, "department_code")


def headcount_by_department_legacy_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy department headcount, which compares the work-centre code with department codes."""
    emp, cat = _tables(spark, tables_dir)
    return reports.headcount_by_department(emp, cat, "work_center_code")


def headcount_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    emp, cat = _tables(spark, tables_dir)
    return reports.headcount_by(emp, cat, "area_code", "area", "area")


def headcount_by_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    emp, _ = _tables(spark, tables_dir)
    return reports.headcount_by_sex(emp)


def headcount_by_marital_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    emp, cat = _tables(spark, tables_dir)
    return reports.headcount_by(emp, cat, "marital_code", "marital", "marital_status")


def headcount_by_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    emp, cat = _tables(spark, tables_dir)
    return reports.headcount_by(emp, cat, "job_code", "job", "job")


def staffing_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    emp, cat = _tables(spark, tables_dir)
    return reports.staffing_by(emp, cat, "department_code", "department", "department")


def staffing_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    emp, cat = _tables(spark, tables_dir)
    return reports.staffing_by(emp, cat, "area_code", "area", "area")


def staffing_by_marital_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    emp, cat = _tables(spark, tables_dir)
    return reports.staffing_by(emp, cat, "marital_code", "marital", "marital_status")


def staffing_by_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    emp, cat = _tables(spark, tables_dir)
    return reports.staffing_by(emp, cat, "job_code", "job", "job")


def dashboard_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    emp, cat = _tables(spark, tables_dir)
    return reports.dashboard_series(emp, cat)


def summary_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    emp, cat = _tables(spark, tables_dir)
    return reports.summary_totals(emp, cat)


def list_insurers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.list_catalog(scan_table(spark, tables_dir, "catalog_codes"), "insurer")


def list_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.list_catalog(scan_table(spark, tables_dir, "catalog_codes"), "area")


def list_departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.list_catalog(scan_table(spark, tables_dir, "catalog_codes"), "department",
                                ("kind", "area_code"))


# Expected-result SQL (DuckDB, tables registered as views under their names) stating
# what each report returns; the tests compare the Spark jobs with it.

def _headcount_sql(code: str, catalog: str, label: str) -> str:
    return f"""
WITH cat AS (SELECT DISTINCT code, label FROM catalog_codes WHERE catalog = '{catalog}')
SELECT c.label AS {label}, count(*) AS headcount
FROM employee e LEFT JOIN cat c ON e.{code} = c.code
GROUP BY c.label"""


def _staffing_sql(code: str, catalog: str, label: str) -> str:
    return f"""
WITH cat AS (SELECT DISTINCT code, label FROM catalog_codes WHERE catalog = '{catalog}'),
per AS (SELECT {code} AS code, count(*) AS n FROM employee GROUP BY {code})
SELECT c.label AS {label}, coalesce(sum(p.n), 0) AS headcount
FROM cat c LEFT JOIN per p ON p.code = c.code
GROUP BY c.label"""


HEADCOUNT_BY_DEPARTMENT_SQL = f"""
SELECT coalesce(label, 'Sin departamento') AS department, headcount FROM (
{_headcount_sql('department_code', 'department', 'label')})"""
HEADCOUNT_BY_DEPARTMENT_LEGACY_KEY_SQL = f"""
SELECT coalesce(label, 'Sin departamento') AS department, headcount FROM (
{_headcount_sql('work_center_code', 'department', 'label')})"""
HEADCOUNT_BY_AREA_SQL = _headcount_sql("area_code", "area", "area")
HEADCOUNT_BY_MARITAL_STATUS_SQL = _headcount_sql("marital_code", "marital", "marital_status")
HEADCOUNT_BY_JOB_SQL = _headcount_sql("job_code", "job", "job")
HEADCOUNT_BY_SEX_SQL = "SELECT sex, count(*) AS headcount FROM employee GROUP BY sex"
STAFFING_BY_DEPARTMENT_SQL = _staffing_sql("department_code", "department", "department")
STAFFING_BY_AREA_SQL = _staffing_sql("area_code", "area", "area")
STAFFING_BY_MARITAL_STATUS_SQL = _staffing_sql("marital_code", "marital", "marital_status")
STAFFING_BY_JOB_SQL = _staffing_sql("job_code", "job", "job")
SUMMARY_TOTALS_SQL = """
SELECT (SELECT count(*) FROM employee) AS total_employees,
       (SELECT count(*) FROM catalog_codes WHERE catalog = 'area') AS total_areas,
       (SELECT count(*) FROM catalog_codes WHERE catalog = 'department') AS total_departments"""
LIST_INSURERS_SQL = "SELECT code, label AS name FROM catalog_codes WHERE catalog = 'insurer'"
LIST_AREAS_SQL = "SELECT code, label AS name FROM catalog_codes WHERE catalog = 'area'"
LIST_DEPARTMENTS_SQL = ("SELECT code, label AS name, kind, area_code FROM catalog_codes "
                        "WHERE catalog = 'department'")
DASHBOARD_SERIES_SQL = f"""
SELECT 'department' AS dimension, department AS label, headcount FROM ({HEADCOUNT_BY_DEPARTMENT_SQL})
UNION ALL SELECT 'area', coalesce(area, 'Sin dato'), headcount FROM ({HEADCOUNT_BY_AREA_SQL})
UNION ALL SELECT 'sex', coalesce(sex, 'Sin dato'), headcount FROM ({HEADCOUNT_BY_SEX_SQL})
UNION ALL SELECT 'marital_status', coalesce(marital_status, 'Sin dato'), headcount
          FROM ({HEADCOUNT_BY_MARITAL_STATUS_SQL})
UNION ALL SELECT 'job', coalesce(job, 'Sin dato'), headcount FROM ({HEADCOUNT_BY_JOB_SQL})"""
