"""Data-quality checks that report offending values instead of raising.

Every check filters to the offending rows before removing repeated
deliveries, so the (rare) offenders are the only rows that are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.encoding import is_damaged, repair_text
from ..functions.text import canonical_digits, email_is_valid, full_trim
from ..specs import CODE_DIMENSIONS, Width
from .joins import bounded_broadcast
from .dedupe import once


def canonical_id_collisions(employee: DataFrame) -> DataFrame:
    """Stored ids that denote the same number (such as '0123' beside '123').

    Groups are counted with a map-side aggregate, and only groups of two or
    more are joined back to the rows, so a large group never sits in one task.
    """
    ids = employee.select("employee_id", canonical_digits("employee_id").alias("canonical"))
    ids = ids.filter(F.col("canonical").isNotNull())
    groups = (ids.groupBy("canonical").agg(F.count(F.lit(1)).alias("group_size"))
              .filter(F.col("group_size") >= 2))
    return ids.join(groups, "canonical").select("employee_id", "canonical", "group_size")


def catalog_key_collisions(catalog_codes: DataFrame) -> DataFrame:
    """Codes of one catalog that become equal once surrounding whitespace is removed."""
    keyed = catalog_codes.select("catalog", F.col("code").alias("stored"),
                                 full_trim("code").alias("code"), "label")
    return (keyed.groupBy("catalog", "code")
            .agg(F.countDistinct("stored").alias("variants"),
                 F.array_sort(F.collect_set("label")).alias("labels"))
            .filter(F.col("variants") >= 2))


def _length(c: Column, width: Width) -> Column:
    return F.octet_length(c) if width.unit == "bytes" else F.char_length(c)


def width_violations(records: DataFrame, widths: dict[str, Width], key: str = "seq") -> DataFrame:
    """One row per record and field whose value is longer than its column allows."""
    checks = [
        F.when(_length(F.col(f), w) > w.limit,
               F.struct(F.lit(f).alias("field"), _length(F.col(f), w).cast("int").alias("measured"),
                        F.lit(w.limit).alias("width")))
        for f, w in widths.items()
    ]
    found = records.select(key, F.explode(F.array_compact(F.array(*checks))).alias("v"))
    return (found.select(key, "v.field", "v.measured", "v.width")
            .transform(once, [key, "field"]))


def email_violations(df: DataFrame, source: str, key: Column, email: str = "email") -> DataFrame:
    """Addresses that break the login form's rule; null and empty values are skipped."""
    c = F.col(email)
    bad = df.filter(c.isNotNull() & (c != "") & ~email_is_valid(c))
    return (bad.select(F.lit(source).alias("source"), key.cast("string").alias("row_key"),
                       c.alias("email"))
            .transform(once, ["source", "row_key"]))


def domain_violations(df: DataFrame, source: str, column: str, allowed: list[str],
                      key: str = "seq") -> DataFrame:
    """Values outside a fixed choice list (exact comparison); null and empty are skipped."""
    c = F.col(column)
    bad = df.filter(c.isNotNull() & (c != "") & ~c.isin(allowed))
    return (bad.select(F.lit(source).alias("source"), F.col(key), c.alias("value"))
            .transform(once, ["source", key]))


def orphan_codes(employee: DataFrame, catalog_codes: DataFrame) -> DataFrame:
    """Codes used by employees that their catalog lacks, with the rows using each.

    The code columns are unpivoted and counted map-side first; only the
    per-code counts meet the catalogs, in a broadcast anti join.
    """
    n = len(CODE_DIMENSIONS)
    args = ", ".join(f"'{d.catalog}', `{d.code_column}`" for d in CODE_DIMENSIONS)
    pairs = employee.select(F.expr(f"stack({n}, {args}) as (catalog, code)"))
    counts = (pairs.filter(F.col("code").isNotNull())
              .groupBy("catalog", "code").agg(F.count(F.lit(1)).alias("employees")))
    known = bounded_broadcast(catalog_codes.select("catalog", "code").distinct())
    return counts.join(known, ["catalog", "code"], "left_anti")


def damaged_text(df: DataFrame, source: str, key: Column, column: str) -> DataFrame:
    """Values carrying mojibake, with their repaired form."""
    c = F.col(column)
    bad = df.filter(is_damaged(c))
    return (bad.select(F.lit(source).alias("source"), key.cast("string").alias("row_key"),
                       c.alias("original"), repair_text(c).alias("repaired"))
            .transform(once, ["source", "row_key"]))


def key_violations(df: DataFrame, table: str, key: list[str]) -> DataFrame:
    """Null and repeated primary keys: ``(table_name, key, rows, problem)``.

    Keys are counted map-side; only keys with a problem leave the aggregate.
    """
    k = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("<null>")) for c in key])
    any_null = F.lit(False)
    for c in key:
        any_null = any_null | F.col(c).isNull()
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
    return (counts.filter(any_null | (F.col("rows") > 1))
            .select(F.lit(table).alias("table_name"), k.alias("key"), "rows",
                    F.when(any_null, "null_key").otherwise("repeated_key").alias("problem")))
