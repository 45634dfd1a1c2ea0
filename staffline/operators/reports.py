"""Headcount reports: fact-side and catalog-side counts by catalog label.

Two generic counts cover every report:

- :func:`count_by` keeps every fact row. Null and unknown codes form one
  null-label group, labels nobody uses are absent, and the counts sum to the
  number of fact rows.
- :func:`count_by_catalog` keeps every catalog label. Unused labels count 0 and
  fact rows with null or unknown codes are left out.

Both group by label, not by code, so codes sharing a label merge. Both count
per code first and attach labels to the (small) per-code counts, so the
fact table is aggregated map-side before any shuffle and never joined row by
row; a code held by a third of the rows costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import catalog
from ..specs import DEPARTMENT, NO_DATA, NO_DEPARTMENT
from .joins import bounded_broadcast
from .dedupe import once


def _labels(dim: DataFrame) -> DataFrame:
    return bounded_broadcast(dim.select(F.col("code").alias("__code"), F.col("label")))


def count_by(fact: DataFrame, code_column: str, dim: DataFrame, label_name: str) -> DataFrame:
    """Fact-side count per catalog label: ``(label_name, headcount)``."""
    per_code = fact.groupBy(F.col(code_column).alias("__fk")).agg(F.count(F.lit(1)).alias("n"))
    joined = per_code.join(_labels(dim), F.col("__fk") == F.col("__code"), "left")
    return (joined.groupBy(F.col("label").alias(label_name))
            .agg(F.sum("n").cast("long").alias("headcount")))


def count_by_catalog(fact: DataFrame, code_column: str, dim: DataFrame, label_name: str) -> DataFrame:
    """Catalog-side count per label: every label appears, unused ones with 0."""
    per_code = fact.groupBy(F.col(code_column).alias("__fk")).agg(F.count(F.lit(1)).alias("n"))
    codes = _labels(dim)
    joined = codes.join(per_code, F.col("__fk") == F.col("__code"), "left")
    return (joined.groupBy(F.col("label").alias(label_name))
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("headcount")))


def order_by_count(counts: DataFrame, label_name: str) -> DataFrame:
    """Largest group first; ties by label, nulls last."""
    return counts.orderBy(F.desc("headcount"), F.asc_nulls_last(label_name))


def headcount_by_department(employee: DataFrame, catalog_codes: DataFrame,
                            key: str = DEPARTMENT.code_column) -> DataFrame:
    """Employees per department label, every row counted.

    Null and unmatched codes form one group that is named 'Sin departamento'
    after grouping, so a real department with that label stays apart. ``key``
    is the employee column compared with department codes; the legacy report
    compares the work-centre code (``work_center_code``).
    """
    counts = count_by(employee, key, catalog(catalog_codes, "department"), "department")
    named = counts.select(F.coalesce("department", F.lit(NO_DEPARTMENT)).alias("department"),
                          "headcount")
    return named.orderBy(F.desc("headcount"), F.asc_nulls_last("department"))


def headcount_by(employee: DataFrame, catalog_codes: DataFrame, code_column: str,
                 catalog_name: str, label_name: str) -> DataFrame:
    counts = count_by(employee, code_column, catalog(catalog_codes, catalog_name), label_name)
    return order_by_count(counts, label_name)


def headcount_by_sex(employee: DataFrame) -> DataFrame:
    """Employees per stored sex value, exact text, with no catalog."""
    counts = employee.groupBy("sex").agg(F.count(F.lit(1)).alias("headcount"))
    return order_by_count(counts, "sex")


def staffing_by(employee: DataFrame, catalog_codes: DataFrame, code_column: str,
                catalog_name: str, label_name: str) -> DataFrame:
    counts = count_by_catalog(employee, code_column, catalog(catalog_codes, catalog_name), label_name)
    return order_by_count(counts, label_name)


# Dimension of the dashboard -> (employee column, catalog or None for the raw value).
DASHBOARD_DIMENSIONS = [
    ("department", "department_code", "department"),
    ("area", "area_code", "area"),
    ("sex", "sex", None),
    ("marital_status", "marital_code", "marital"),
    ("job", "job_code", "job"),
]


def dashboard_series(employee: DataFrame, catalog_codes: DataFrame) -> DataFrame:
    """All five fact-side breakdowns in one scan: ``(dimension, label, headcount)``.

    The employee table is read once and unpivoted into (dimension, code)
    pairs that are counted map-side; labels are attached to the per-code
    counts. A null label is shown as 'Sin dato' ('Sin departamento' for
    departments), after grouping, so such a shown label may repeat a real one.
    """
    n = len(DASHBOARD_DIMENSIONS)
    stack_args = ", ".join(f"'{d}', `{c}`" for d, c, _ in DASHBOARD_DIMENSIONS)
    pairs = employee.select(F.expr(f"stack({n}, {stack_args}) as (dimension, code)"))
    per_code = pairs.groupBy("dimension", "code").agg(F.count(F.lit(1)).alias("n"))

    labelled = [(d, cat) for d, _, cat in DASHBOARD_DIMENSIONS if cat]
    cats = dict((cat, d) for d, cat in labelled)
    mapping = F.create_map(*[x for cat, d in cats.items() for x in (F.lit(cat), F.lit(d))])
    dims = (catalog_codes.filter(F.col("catalog").isin(list(cats)))
            .transform(once, ["catalog", "code"])
            .select(mapping[F.col("catalog")].alias("__dim"), F.col("code").alias("__code"),
                    F.col("label")))
    joined = per_code.join(bounded_broadcast(dims),
                           (F.col("dimension") == F.col("__dim")) & (F.col("code") == F.col("__code")),
                           "left")
    label = F.when(F.col("dimension") == "sex", F.col("code")).otherwise(F.col("label"))
    grouped = joined.groupBy("dimension", label.alias("label")).agg(F.sum("n").alias("headcount"))
    shown = (F.when(F.col("label").isNotNull(), F.col("label"))
             .when(F.col("dimension") == "department", F.lit(NO_DEPARTMENT))
             .otherwise(F.lit(NO_DATA)))
    return (grouped.select("dimension", shown.alias("label"), F.col("headcount").cast("long"))
            .orderBy("dimension", F.desc("headcount"), F.asc_nulls_last("label")))


def summary_totals(employee: DataFrame, catalog_codes: DataFrame) -> DataFrame:
    """One row: total employees, areas and departments, counting rows as stored."""
    zero = F.lit(0).cast("long")
    emp = employee.select(F.lit(1).cast("long").alias("e"), zero.alias("a"), zero.alias("d"))
    cats = catalog_codes.select(zero.alias("e"),
                                (F.col("catalog") == "area").cast("long").alias("a"),
                                (F.col("catalog") == "department").cast("long").alias("d"))
    both = emp.unionByName(cats)
    return both.agg(F.coalesce(F.sum("e"), zero).alias("total_employees"),
                    F.coalesce(F.sum("a"), zero).alias("total_areas"),
                    F.coalesce(F.sum("d"), zero).alias("total_departments"))


def list_catalog(catalog_codes: DataFrame, name: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """A catalog as code and name (plus ``extra`` columns), sorted by name, ties by code."""
    rows = catalog_codes.filter(F.col("catalog") == F.lit(name))
    return (rows.select("code", F.col("label").alias("name"), *extra)
            .orderBy(F.asc_nulls_last("name"), F.asc_nulls_last("code")))
