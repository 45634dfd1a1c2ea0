"""Row-preserving projections: directory joins, display form, ages, defaults."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import age_on
from ..functions.encoding import repair_text
from ..functions.text import full_trim
from ..specs import CODE_DIMENSIONS, DEFAULT_EMAIL, DIRECTORY_DIMENSIONS, Dimension
from .joins import bounded_broadcast
from .dedupe import once

# Column order of the employee directory.
DIRECTORY_COLUMNS = [
    "employee_id", "name", "hire_date", "exam_date", "phone", "email", "birth_date", "age",
    "marital_status", "risk_level", "nationality", "sex", "contract", "pension_fund",
    "work_center", "job", "insurer", "area", "marital_code", "risk_code", "nationality_code",
    "pension_code", "work_center_code", "job_code", "insurer_code", "area_code",
]


def employee_directory(employee: DataFrame, catalog_codes: DataFrame,
                       dimensions: list[Dimension] = DIRECTORY_DIMENSIONS,
                       sort: bool = True) -> DataFrame:
    """Every employee with the label of each catalog beside its code.

    Each catalog is joined by exact code text as a broadcast left join, so the
    employee table is never shuffled for the labels, and codes repeated in a
    catalog are removed first so no employee row is doubled. The only shuffle
    is the final sort by name (nulls last), ties by id.
    """
    wanted = [d.catalog for d in dimensions]
    cats = (catalog_codes.filter(F.col("catalog").isin(wanted))
            .transform(once, ["catalog", "code"])
            .select("catalog", "code", "label"))
    cats = bounded_broadcast(cats)
    out = employee
    for d in dimensions:
        one = cats.filter(F.col("catalog") == F.lit(d.catalog)).select(
            F.col("code").alias(f"__c_{d.label_name}"), F.col("label").alias(d.label_name))
        out = out.join(one, F.col(d.code_column) == F.col(f"__c_{d.label_name}"),
                       "left").drop(f"__c_{d.label_name}")
    out = out.select(*DIRECTORY_COLUMNS)
    if sort:
        out = out.orderBy(F.asc_nulls_last("name"), F.asc_nulls_last("employee_id"))
    return out


def _text(c: Column, dtype: str) -> Column:
    if dtype == "date":
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def display_form(directory: DataFrame) -> DataFrame:
    """Every column as text for display: dates as yyyy-MM-dd, nulls as ''.

    A null e-mail shows the default address and an age of 0 shows as blank,
    as the directory page does.
    """
    types = dict(directory.dtypes)
    cols = []
    for name in directory.columns:
        c = F.col(name)
        if name == "email":
            text = F.coalesce(c, F.lit(DEFAULT_EMAIL))
        elif name == "age":
            text = F.when(c != 0, c.cast("string"))
        else:
            text = _text(c, types[name])
        cols.append(F.coalesce(text, F.lit("")).alias(name))
    return directory.filter(F.col("employee_id").isNotNull()).select(*cols)


def current_age(employee: DataFrame, as_of) -> DataFrame:
    """Age recomputed on ``as_of`` beside the stored age, and whether the stored one is stale."""
    cur = age_on("birth_date", as_of)
    stored = F.col("age")
    stale = F.when(stored.isNotNull() & cur.isNotNull(), stored != cur)
    return employee.select("employee_id", stored.alias("stored_age"), cur.alias("current_age"),
                           stale.alias("stale"))


def fallback_age(employee: DataFrame, as_of) -> DataFrame:
    """The stored age even if stale; computed from the birth date only when missing (null or 0)."""
    stored = F.when(F.col("age") != 0, F.col("age"))
    return employee.select("employee_id",
                           F.coalesce(stored, age_on("birth_date", as_of)).cast("int").alias("shown_age"))


def backfill_nulls(df: DataFrame, defaults: dict[str, object], widths: dict[str, int] | None = None) -> DataFrame:
    """Store a default wherever a value is null; empty strings are values and stay.

    A text default is cut to its column width first, as the database would.
    """
    widths = widths or {}
    cols = []
    for name in df.columns:
        if name in defaults:
            value = defaults[name]
            if isinstance(value, str) and name in widths:
                value = value[: widths[name]]
            cols.append(F.coalesce(F.col(name), F.lit(value)).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def drop_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Remove obsolete columns; names that do not exist are ignored."""
    return df.drop(*[c for c in columns if c in df.columns])


def matched_codes(employee: DataFrame, catalog_codes: DataFrame,
                  dimensions: list[Dimension] = CODE_DIMENSIONS) -> DataFrame:
    """Codes as their catalog writes them, where only surrounding white space differs.

    A code that its catalog holds as it stands stays, and so does one that several codes, or none, equal once trimmed.
    """
    spellings = bounded_broadcast(catalog_codes.filter(F.col("code").isNotNull())
                                  .groupBy("catalog", full_trim("code").alias("__trimmed")).agg(F.collect_set("code").alias("__codes")))
    for d in dimensions:
        code, codes = F.col(d.code_column), F.col("__codes")
        only = F.when((F.size(codes) == 1) & ~F.array_contains(codes, code), codes[0])
        employee = (employee.join(spellings.filter(F.col("catalog") == d.catalog).drop("catalog"), full_trim(code) == F.col("__trimmed"), "left")
                    .withColumn(d.code_column, F.coalesce(only, code)).drop("__trimmed", "__codes"))
    return employee


def clean_snapshot(employee: DataFrame, catalog_codes: DataFrame, as_of) -> DataFrame:
    """Every stored row with damaged names repaired, the default e-mail filled in, codes as catalogs write them and ages as of ``as_of``.

    A computed age outside 0 to 99 leaves the stored one. Cleaning a cleaned table changes nothing.
    """
    age = age_on("birth_date", as_of)
    values = {"name": repair_text("name"), "email": F.coalesce("email", F.lit(DEFAULT_EMAIL)),
              "age": F.when(age.between(0, 99), age).otherwise(F.col("age")).cast(employee.schema["age"].dataType)}
    return matched_codes(employee.select(*[values.get(c, F.col(c)).alias(c) for c in employee.columns]), catalog_codes)


def corrections(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Values that differ between two tables with the same keys: ``key``, ``column_name``, ``old_value``, ``new_value`` as text.

    Rows that share a key have to be copies; a null key matches nothing.
    """
    columns = [c for c in before.columns if c != key]
    old, new = (df.transform(once, [key]).select(key, F.struct(*columns).alias(side)) for df, side in ((before, "old"), (after, "new")))
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")),
               F.struct(F.lit(c).alias("column_name"), F.col(f"old.{c}").cast("string").alias("old_value"),
                        F.col(f"new.{c}").cast("string").alias("new_value"))) for c in columns]))
    return old.join(new, key).select(key, F.inline(changed))


def truncate_to_width(c: str | Column, width: int) -> Column:
    """The first ``width`` characters of a text value."""
    c = F.col(c) if isinstance(c, str) else c
    return F.substring(c, 1, width)
