"""Dump jobs: load tables from a SQL text dump, check it, export to it, reconcile it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..sources import dump, sql_files
from ..sources.tables import scan_table
from ..sources.versions import Change, working_tables
from ..specs import (CATALOG_CODES, DEPTO_AREA_COLUMN, DEPTO_KIND_COLUMN, DUMP_CATALOG_TABLES,
                     EMPLOYEE_NAMES)


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dump.parse_lines(scan_table(spark, tables_dir, "dump_lines"))


def dump_load_employee(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the employee statements into a typed table and report unreadable lines beside it."""
    parsed = _parsed(spark, tables_dir)
    out = new_work_dir(spark, "dump-employee")
    dump.load_employee_rows(parsed).write.mode("errorifexists").parquet(f"{out}/employee")
    dump.unreadable_lines(parsed).write.mode("errorifexists").parquet(f"{out}/unreadable")
    return spark.read.parquet(f"{out}/employee")


def dump_load_catalogs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dump.load_catalog_rows(_parsed(spark, tables_dir))


def dump_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dump.manifest(scan_table(spark, tables_dir, "dump_lines"))


def dump_unreadable_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dump.unreadable_lines(_parsed(spark, tables_dir))


def dump_export_employee(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the snapshot as INSERT lines (a text file) and return each row's line."""
    lines = dump.export_lines(scan_table(spark, tables_dir, "employee"))
    out = new_work_dir(spark, "dump-export")
    lines.write.mode("errorifexists").parquet(f"{out}/lines")
    stored = spark.read.parquet(f"{out}/lines")
    stored.filter(F.col("line").isNotNull()).select("line").write.mode("errorifexists").text(f"{out}/dump")
    return stored


SHARED_COLUMNS = [c for c in EMPLOYEE_NAMES if c != "department_code"]


def reconcile(dump_rows: DataFrame, employee: DataFrame) -> DataFrame:
    """Ids only in the dump, only in the snapshot, or in both with different values.

    Within the dump the later line of a repeated id wins. Values are compared
    null-safely over the shared columns; ``differing`` lists the columns that
    differ, ascending.
    """
    others = [c for c in SHARED_COLUMNS if c != "employee_id"]
    latest = (dump_rows.groupBy("employee_id")
              .agg(F.max_by(F.struct(*others), F.struct("file", "line_no")).alias("d")))
    snap = employee.select("employee_id", F.struct(*others).alias("s"))
    joined = latest.join(snap, "employee_id", "full_outer")
    diffs = F.array_sort(F.array_compact(F.array(*[
        F.when(~F.col(f"d.{c}").eqNullSafe(F.col(f"s.{c}")), F.lit(c)) for c in others])))
    status = (F.when(F.col("s").isNull(), "only_dump").when(F.col("d").isNull(), "only_snapshot")
              .when(F.size(diffs) > 0, "changed"))
    empty = F.array().cast("array<string>")
    return (joined.withColumn("status", status).filter(F.col("status").isNotNull())
            .select("employee_id", "status",
                    F.when(F.col("status") == "changed", diffs).otherwise(empty).alias("differing")))


def dump_snapshot_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = dump.load_employee_rows(_parsed(spark, tables_dir))
    return reconcile(rows, scan_table(spark, tables_dir, "employee"))


SEED_CATALOGS = [cat for t, (cat, *_) in DUMP_CATALOG_TABLES.items() if t != "DEPTO"]


def seed_append(catalog_codes: DataFrame, seed: DataFrame, catalogs: list[str]) -> DataFrame:
    """Existing rows of ``catalogs`` plus seed rows whose exact code is new; the first line wins."""
    existing = catalog_codes.filter(F.col("catalog").isin(catalogs)).select("catalog", "code", "label")
    first = (seed.filter(F.col("catalog").isin(catalogs))
             .groupBy("catalog", "code")
             .agg(F.min_by("label", F.struct("file", "line_no")).alias("label")))
    new = first.join(existing.select("catalog", "code").distinct(), ["catalog", "code"], "left_anti")
    return existing.unionByName(new)


def catalog_seed_append(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add seed rows from the dump to the catalogs; the result is the table ``seeded_catalogs``."""
    seed = dump.load_catalog_rows(_parsed(spark, tables_dir))
    tables, _ = working_tables(spark, out_dir, "catalog-seed", {})
    with tables.change() as change:
        return change.replace("seeded_catalogs", seed_append(scan_table(spark, tables_dir, "catalog_codes"), seed, SEED_CATALOGS))


def upsert_by_key(current: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Delete the keys listed in ``new`` and insert its rows: running it twice changes nothing."""
    return current.join(new.select(key).distinct(), key, "left_anti").unionByName(new)


def department_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the dump's department rows (the later line of a repeated code wins) into the table ``department``."""
    rows = dump.load_catalog_rows(_parsed(spark, tables_dir)).filter(F.col("catalog") == "department")
    new = (rows.groupBy("code")
           .agg(F.max_by(F.struct("label", "kind", "area_code"), F.struct("file", "line_no")).alias("r"))
           .select("code", "r.label", "r.kind", "r.area_code"))
    current = (scan_table(spark, tables_dir, "catalog_codes").filter(F.col("catalog") == "department")
               .select("code", "label", "kind", "area_code"))
    tables, start = working_tables(spark, out_dir, "department-upsert", {"department": current})
    with tables.change() as change:
        return change.replace("department", upsert_by_key(start["department"], new, "code"))


def required_columns() -> dict[str, list[str]]:
    req = {t: [code, label] for t, (_, code, label) in DUMP_CATALOG_TABLES.items()}
    req["DEPTO"] += [DEPTO_KIND_COLUMN, DEPTO_AREA_COLUMN]
    return req


class MissingColumnsError(ValueError):
    pass


def reload_catalogs(parsed: DataFrame, change: Change) -> list[DataFrame]:
    """Replace each catalog with the rows of its dump section, one table per catalog, all in one version.

    The column lists are checked first: if any statement lacks a required
    column the job fails naming every missing one and writes nothing. A
    catalog with no rows is written as an empty table.
    """
    missing = missing_required_columns_list(parsed)
    if missing:
        raise MissingColumnsError("dump lacks required columns: "
                                  + ", ".join(f"{t}.{c}" for t, c in missing))
    loaded = change.replace("loaded_catalogs", dump.load_catalog_rows(parsed))
    return [change.replace(cat, loaded.filter(F.col("catalog") == cat).select(*CATALOG_CODES.fieldNames()))
            for cat, *_ in DUMP_CATALOG_TABLES.values()]


def missing_required_columns_list(parsed: DataFrame) -> list[tuple[str, str]]:
    rows = dump.missing_required_columns(parsed, required_columns()).collect()
    return sorted((r.table_name, r.column) for r in rows)


def catalog_reload(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    tables, _ = working_tables(spark, out_dir, "catalog-reload", {})
    with tables.change() as change:
        return reduce(DataFrame.unionByName, reload_catalogs(_parsed(spark, tables_dir), change))


def load_sql_files(spark: SparkSession, path: str) -> DataFrame:
    """Load the ``INSERT`` statements of raw ``.sql`` files and report every one, loaded or not.

    Writes the report, and the loaded rows in one folder per table.
    """
    out = new_work_dir(spark, "sql-files")
    statements = sql_files.insert_statements(sql_files.read_sql_files(spark, path))
    sql_files.parse_statements(statements).write.parquet(f"{out}/report")
    report = spark.read.parquet(f"{out}/report")
    (report.filter(F.col("status") == "loaded").drop("status")
     .write.partitionBy("table_name").parquet(f"{out}/loaded"))
    return report
