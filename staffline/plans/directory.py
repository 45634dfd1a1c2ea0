"""Directory jobs: the labelled employee list, its JSON export, lookups and ages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import cleaning
from ..session import new_work_dir
from ..sources.tables import scan_table
from ..sources.versions import working_tables
from ..specs import DEFAULT_EMAIL, EMPLOYEE_NAMES, EMPLOYEE_WIDTHS
from ..operators.dedupe import once

AS_OF = dt.date(2026, 1, 1)


def employee_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every employee with eight catalog labels beside their codes, sorted by name."""
    emp = scan_table(spark, tables_dir, "employee")
    cat = scan_table(spark, tables_dir, "catalog_codes")
    return cleaning.employee_directory(emp, cat)


def write_directory_json(directory: DataFrame, path: str) -> None:
    """Write the display form, one JSON object per row, keeping keys whose value is empty or null."""
    (cleaning.display_form(directory).write.mode("errorifexists")
     .option("ignoreNullFields", "false").json(path))


def employee_directory_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the directory's display form as JSON lines and return what reads back."""
    emp = scan_table(spark, tables_dir, "employee")
    cat = scan_table(spark, tables_dir, "catalog_codes")
    path = new_work_dir(spark, "directory-json") + "/directory"
    write_directory_json(cleaning.employee_directory(emp, cat, sort=False), path)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in cleaning.DIRECTORY_COLUMNS])
    return spark.read.schema(schema).json(path)


# A single-employee lookup: GET /employees/<one non-empty segment>, nothing after it.
LOOKUP_PATTERN = r"^/employees/([^/?#]+)\z"


def employee_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer each single-employee lookup of the request log with the stored row."""
    log = scan_table(spark, tables_dir, "request_log")
    emp = scan_table(spark, tables_dir, "employee").select("employee_id", "name", "hire_date")
    lookups = (log.filter((F.col("method") == "GET") & F.col("resource").rlike(LOOKUP_PATTERN))
               .select("seq", F.regexp_extract("resource", LOOKUP_PATTERN, 1).alias("employee_id"))
               .transform(once, ["seq"]))
    return lookups.join(emp, "employee_id").select("seq", "employee_id", "name", "hire_date")


def current_age(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return cleaning.current_age(scan_table(spark, tables_dir, "employee"), as_of)


def age_fallback(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return cleaning.fallback_age(scan_table(spark, tables_dir, "employee"), as_of)


def email_backfill(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the default address where an e-mail is null, as a new version of the employee table."""
    tables, start = working_tables(spark, out_dir, "email-backfill", {"employee": scan_table(spark, tables_dir, "employee")})
    filled = cleaning.backfill_nulls(start["employee"], {"email": DEFAULT_EMAIL},
                                     {"email": EMPLOYEE_WIDTHS["email"].limit})
    with tables.change() as change:
        return change.replace("employee", filled).select("employee_id", "email")


OBSOLETE_COLUMNS = ["department_code", "age"]


def drop_obsolete_columns(spark: SparkSession, tables_dir: str,
                          columns: list[str] = OBSOLETE_COLUMNS, out_dir: str | None = None) -> DataFrame:
    """Migrate the employee table by dropping unused columns, as its new version; the old one stays readable."""
    tables, start = working_tables(spark, out_dir, "drop-columns", {"employee": scan_table(spark, tables_dir, "employee")})
    with tables.change() as change:
        return change.replace("employee", cleaning.drop_columns(start["employee"], columns))


# Expected-result SQL (DuckDB) for the jobs above, compared with them in the tests.
EMPLOYEE_LOOKUPS_SQL = r"""
SELECT DISTINCT l.seq, l.employee_id, e.name, e.hire_date
FROM (SELECT seq, regexp_extract(resource, '^/employees/([^/?#]+)$', 1) AS employee_id
      FROM request_log WHERE method = 'GET' AND regexp_full_match(resource, '/employees/[^/?#]+')) l
JOIN employee e ON e.employee_id = l.employee_id"""
CURRENT_AGE_SQL = """
WITH a AS (
  SELECT employee_id, age AS stored_age,
         CASE WHEN birth_date IS NULL THEN NULL ELSE
           2026 - year(birth_date) - CASE WHEN 101 < (CASE WHEN month(birth_date) = 2 AND day(birth_date) = 29
                                                         THEN 301 ELSE month(birth_date) * 100 + day(birth_date) END)
                                          THEN 1 ELSE 0 END END AS current_age
  FROM employee)
SELECT employee_id, stored_age, CAST(current_age AS INTEGER) AS current_age,
       CASE WHEN stored_age IS NULL OR current_age IS NULL THEN NULL ELSE stored_age <> current_age END AS stale
FROM a"""
AGE_FALLBACK_SQL = f"""
SELECT employee_id, CAST(coalesce(CASE WHEN stored_age <> 0 THEN stored_age END, current_age) AS INTEGER)
       AS shown_age
FROM ({CURRENT_AGE_SQL})"""
EMAIL_BACKFILL_SQL = "SELECT employee_id, coalesce(email, 'sincorreo@empresa.com') AS email FROM employee"


def _directory_sql() -> str:
    from ..specs import DIRECTORY_DIMENSIONS
    joins, labels = [], {}
    for i, d in enumerate(DIRECTORY_DIMENSIONS):
        joins.append(f"LEFT JOIN (SELECT DISTINCT code, label FROM catalog_codes WHERE catalog = '{d.catalog}') "
                     f"c{i} ON e.{d.code_column} = c{i}.code")
        labels[d.label_name] = f"c{i}.label"
    cols = [f"{labels[c]} AS {c}" if c in labels and c not in ("sex",) else f"e.{c}"
            for c in cleaning.DIRECTORY_COLUMNS]
    return "SELECT " + ", ".join(cols) + "\nFROM employee e\n" + "\n".join(joins)


EMPLOYEE_DIRECTORY_SQL = _directory_sql()
DROP_OBSOLETE_COLUMNS_SQL = ("SELECT " + ", ".join(c for c in EMPLOYEE_NAMES if c not in OBSOLETE_COLUMNS)
                             + " FROM employee")
