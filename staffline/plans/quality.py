"""Data-quality jobs over the stored tables and the raw submissions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quality
from ..sources.tables import scan_table
from ..specs import EMPLOYEE_WIDTHS

# Choice lists offered by the forms.
SEX_CHOICES = ["M", "F"]
TICKET_TYPES = ["Técnico", "Acceso", "Datos", "Sugerencia", "Queja"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def canonical_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.canonical_id_collisions(scan_table(spark, tables_dir, "employee"))


def catalog_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.catalog_key_collisions(scan_table(spark, tables_dir, "catalog_codes"))


def width_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submitted values too long for their stored column, untrimmed."""
    records = scan_table(spark, tables_dir, "intake_records")
    return quality.width_violations(records, EMPLOYEE_WIDTHS)


def email_format_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    emp = scan_table(spark, tables_dir, "employee")
    rec = scan_table(spark, tables_dir, "intake_records")
    tic = scan_table(spark, tables_dir, "support_tickets")
    return _union([
        quality.email_violations(emp, "employee.email", F.col("employee_id")),
        quality.email_violations(rec, "intake_records.email", F.col("seq")),
        quality.email_violations(tic, "support_tickets.email", F.col("seq")),
    ])


def domain_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    rec = scan_table(spark, tables_dir, "intake_records")
    tic = scan_table(spark, tables_dir, "support_tickets").filter(F.col("form") == "support")
    return _union([
        quality.domain_violations(rec, "intake_records.sex", "sex", SEX_CHOICES),
        quality.domain_violations(tic, "support_tickets.type", "type", TICKET_TYPES),
    ])


def orphan_code_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.orphan_codes(scan_table(spark, tables_dir, "employee"),
                                scan_table(spark, tables_dir, "catalog_codes"))


# Declared primary key of each stored table.
PRIMARY_KEYS = {
    "employee": ["employee_id"], "catalog_codes": ["catalog", "code"], "app_users": ["email"],
    "page_policy": ["page"], "route_policy": ["method", "route"], "dump_lines": ["file", "line_no"],
}


def primary_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null or repeated primary keys in every stored table that declares one."""
    return _union([quality.key_violations(scan_table(spark, tables_dir, t), t, k)
                   for t, k in PRIMARY_KEYS.items()])


def repair_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names, labels and ticket texts carrying mojibake, with their repair."""
    emp = scan_table(spark, tables_dir, "employee")
    cat = scan_table(spark, tables_dir, "catalog_codes")
    tic = scan_table(spark, tables_dir, "support_tickets")
    rec = scan_table(spark, tables_dir, "intake_records")
    return _union([
        quality.damaged_text(emp, "employee.name", F.col("employee_id"), "name"),
        quality.damaged_text(cat, "catalog_codes.label", F.concat_ws(":", "catalog", "code"), "label"),
        quality.damaged_text(tic, "support_tickets.subject", F.col("seq"), "subject"),
        quality.damaged_text(tic, "support_tickets.body", F.col("seq"), "body"),
        quality.damaged_text(rec, "intake_records.name", F.col("seq"), "name"),
    ])


# Expected-result SQL (DuckDB) for the checks above, compared with them in the tests.
CANONICAL_ID_COLLISIONS_SQL = """
WITH ids AS (
  SELECT employee_id,
         CASE WHEN regexp_full_match(trim(employee_id), '[0-9]+')
              THEN coalesce(nullif(ltrim(trim(employee_id), '0'), ''), '0') END AS canonical
  FROM employee),
g AS (SELECT canonical, count(*) AS group_size FROM ids WHERE canonical IS NOT NULL GROUP BY canonical)
SELECT i.employee_id, i.canonical, g.group_size FROM ids i JOIN g USING (canonical) WHERE g.group_size >= 2"""
ORPHAN_CODE_REPORT_SQL = """
WITH pairs AS (
  SELECT 'marital' AS catalog, marital_code AS code FROM employee
  UNION ALL SELECT 'job', job_code FROM employee
  UNION ALL SELECT 'work_center', work_center_code FROM employee
  UNION ALL SELECT 'risk', risk_code FROM employee
  UNION ALL SELECT 'insurer', insurer_code FROM employee
  UNION ALL SELECT 'nationality', nationality_code FROM employee
  UNION ALL SELECT 'pension', pension_code FROM employee
  UNION ALL SELECT 'area', area_code FROM employee
  UNION ALL SELECT 'department', department_code FROM employee)
SELECT p.catalog, p.code, count(*) AS employees FROM pairs p
WHERE p.code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM catalog_codes c WHERE c.catalog = p.catalog AND c.code = p.code)
GROUP BY p.catalog, p.code"""
DOMAIN_VIOLATIONS_SQL = """
SELECT DISTINCT 'intake_records.sex' AS source, seq, sex AS value FROM intake_records
WHERE sex IS NOT NULL AND sex <> '' AND sex NOT IN ('M', 'F')
UNION ALL
SELECT DISTINCT 'support_tickets.type', seq, type FROM support_tickets
WHERE form = 'support' AND type IS NOT NULL AND type <> ''
  AND type NOT IN ('Técnico', 'Acceso', 'Datos', 'Sugerencia', 'Queja')"""


def _width_sql() -> str:
    parts = []
    for f, w in EMPLOYEE_WIDTHS.items():
        n = f"strlen({f})" if w.unit == "bytes" else f"length({f})"
        parts.append(f"SELECT seq, '{f}' AS field, CAST({n} AS INTEGER) AS measured, {w.limit} AS width "
                     f"FROM r WHERE {n} > {w.limit}")
    return "WITH r AS (SELECT DISTINCT * FROM intake_records)\n" + "\nUNION ALL ".join(parts)


WIDTH_VIOLATIONS_SQL = _width_sql()
CATALOG_KEY_COLLISIONS_SQL = r"""
WITH k AS (SELECT catalog, code AS stored, regexp_replace(code, '^\s+|\s+$', '', 'g') AS code, label
           FROM catalog_codes)
SELECT catalog, code, count(DISTINCT stored) AS variants,
       list_sort(list_distinct(list(label) FILTER (WHERE label IS NOT NULL))) AS labels
FROM k GROUP BY catalog, code HAVING count(DISTINCT stored) >= 2"""
EMAIL_FORMAT_VIOLATIONS_SQL = r"""
SELECT 'employee.email' AS source, employee_id AS row_key, email FROM employee
WHERE email IS NOT NULL AND email <> '' AND NOT regexp_full_match(email, '[^\s@]+@[^\s@]+\.[^\s@]+')
UNION ALL
SELECT DISTINCT 'intake_records.email', CAST(seq AS VARCHAR), email FROM intake_records
WHERE email IS NOT NULL AND email <> '' AND NOT regexp_full_match(email, '[^\s@]+@[^\s@]+\.[^\s@]+')
UNION ALL
SELECT DISTINCT 'support_tickets.email', CAST(seq AS VARCHAR), email FROM support_tickets
WHERE email IS NOT NULL AND email <> '' AND NOT regexp_full_match(email, '[^\s@]+@[^\s@]+\.[^\s@]+')"""


def _key_sql() -> str:
    parts = []
    for t, key in PRIMARY_KEYS.items():
        k = " || '|' || ".join(f"coalesce(CAST({c} AS VARCHAR), '<null>')" for c in key)
        null = " OR ".join(f"{c} IS NULL" for c in key)
        cols = ", ".join(key)
        parts.append(f"SELECT '{t}' AS table_name, {k} AS key, count(*) AS rows, "
                     f"CASE WHEN {null} THEN 'null_key' ELSE 'repeated_key' END AS problem "
                     f"FROM {t} GROUP BY {cols} HAVING count(*) > 1 OR bool_or({null})")
    return "\nUNION ALL ".join(parts)


PRIMARY_KEY_VIOLATIONS_SQL = _key_sql()
