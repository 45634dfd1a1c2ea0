"""The SQL dump reader and writer on hand-made lines, and the export/load round trip."""

import datetime as dt
import os

import pandas as pd
from pyspark.sql import functions as F

from staffline.plans.dump_jobs import reconcile, seed_append, upsert_by_key
from staffline.sources import dump
from staffline.sources.tables import scan_table
from staffline.specs import EMPLOYEE_NAMES

# Made-up dump lines for the test; names and ids are invented.
LINES = [
    "-- Exportación de prueba",
    "",
    "SET DEFINE OFF;",
    "-- Tabla: DEPTO",
    "[object Object];",
    "-- Datos de DEPTO (3 registros)",
    "INSERT INTO DEPTO (CODIGODPTO, NOMBRE, Adm-Ing, AREAS_CODIGOAREAS) VALUES ('D1', 'Uno', 'Adm', 'A1');",
    "INSERT INTO DEPTO (CODIGODPTO, NOMBRE, \"Adm-Ing\", AREAS_CODIGOAREAS) VALUES ('D2', 'O''Neil; (x)', 'Ing', NULL);",
    "INSERT INTO DEPTO (CODIGODPTO, NOMBRE, Adm-Ing, AREAS_CODIGOAREAS) VALUES ('D3', 'NULL', 'Adm',",
    " 'A2');",
    "-- Tabla: EMPTY_ONE",
    "-- Tabla EMPTY_ONE sin datos",
    "-- Tabla: DEPTO",
    "INSERT INTO DEPTO (CODIGODPTO, NOMBRE, Adm-Ing, AREAS_CODIGOAREAS) VALUES ('D1', 'Uno bis', 'Adm', 'A1');",
    "INSERT INTO DEPTO (CODIGODPTO, NOMBRE, Adm-Ing) VALUES ('D4', 'Corto', 'Adm', 'A1');",
    "INSERT INTO PERSONA (CEDULAPER, NOMBREPER, FECHAPER, EDADPER) VALUES ('0012', 'Ana', TO_DATE('1990-2-3', 'YYYY-MM-DD'), '35');",
    "INSERT INTO PERSONA (CEDULAPER, NOMBREPER, FECHAPER, EDADPER) VALUES (13, ' Luz ', TO_DATE('1990-02-30', 'YYYY-MM-DD'), 35);",
    "garbage line",
    "COMMIT;",
]


def _lines(spark):
    return spark.createDataFrame([("f.sql", i + 1, v) for i, v in enumerate(LINES)],
                                 "file string, line_no long, value string")


def test_statements_values_and_unreadable_lines(spark):
    parsed = dump.parse_lines(_lines(spark))
    cats = {r.line_no: r for r in dump.load_catalog_rows(parsed).collect()}
    assert cats[7].code == "D1" and cats[7].kind == "Adm" and cats[7].area_code == "A1"
    assert cats[8].label == "O'Neil; (x)" and cats[8].kind == "Ing" and cats[8].area_code is None
    assert 9 not in cats and 10 not in cats and 15 not in cats
    emp = {r.line_no: r for r in dump.load_employee_rows(parsed).collect()}
    assert emp[16].employee_id == "0012" and emp[16].birth_date == dt.date(1990, 2, 3) and emp[16].age == 35
    assert 17 not in emp
    bad = sorted(r.line_no for r in dump.unreadable_lines(parsed).collect())
    assert bad == [9, 10, 15, 17, 18]


def test_manifest_sections(spark):
    got = sorted(tuple(r) for r in dump.manifest(_lines(spark), block_size=4).collect())
    assert got == [("f.sql", 4, "DEPTO", 3, 2), ("f.sql", 11, "EMPTY_ONE", 0, 0), ("f.sql", 13, "DEPTO", None, 2)]


def test_manifest_equals_reading_line_by_line(spark, any_dir):
    rows = pd.read_parquet(os.path.join(any_dir, "dump_lines.parquet")).drop_duplicates(["file", "line_no"]).sort_values(["file", "line_no"])
    want, section, last_file = [], None, None
    for file, line_no, text in rows[["file", "line_no", "value"]].itertuples(index=False):
        if file != last_file:
            section, last_file = None, file
        if text.startswith("-- Tabla: "):
            section = [file, line_no, text[len("-- Tabla: "):].strip(), None, 0]
            want.append(section)
        elif section and text.startswith(f"-- Datos de {section[2]} ("):
            section[3] = int(text.split("(")[1].split()[0])
        elif section and text.strip() == f"-- Tabla {section[2]} sin datos":
            section[3] = 0
        elif section and text.startswith(f"INSERT INTO {section[2]} ") and text.endswith(");"):
            section[4] += 1
    got = sorted(tuple(r) for r in dump.manifest(scan_table(spark, any_dir, "dump_lines"), block_size=500).collect())
    assert got and got == [tuple(r) for r in want]


def test_export_then_load_gives_back_the_rows(spark, any_dir):
    emp = scan_table(spark, any_dir, "employee")
    lines = dump.export_lines(emp)
    assert lines.count() == emp.count()
    ok = lines.filter(F.col("line").isNotNull())
    table = ok.select(F.lit("x.sql").alias("file"), F.monotonically_increasing_id().alias("line_no"),
                      F.col("line").alias("value"))
    loaded = dump.load_employee_rows(dump.parse_lines(table)).drop("file", "line_no")
    cols = [c for c in EMPLOYEE_NAMES if c != "department_code"]
    original = emp.join(ok.select("employee_id"), "employee_id").select(*cols)
    assert loaded.count() == original.count()
    assert loaded.select(*cols).subtract(original).count() == 0
    assert original.subtract(loaded.select(*cols)).count() == 0
    assert dump.unreadable_lines(dump.parse_lines(table)).count() == 0


def test_line_breaks_are_not_exported(spark):
    emp = spark.createDataFrame([("1", "a\nb"), ("2", "ok")], "employee_id string, name string")
    for c in EMPLOYEE_NAMES[2:]:
        emp = emp.withColumn(c, F.lit(None).cast("int" if c == "age" else
                                                  "date" if c.endswith("_date") else "string"))
    got = {r.employee_id: r.line for r in dump.export_lines(emp).collect()}
    assert got["1"] is None and got["2"].startswith("INSERT INTO PERSONA (CEDULAPER, NOMBREPER")
    assert "NULL, NULL" in got["2"]


def test_upsert_is_repeatable_and_seed_keeps_existing(spark):
    cur = spark.createDataFrame([("D1", "old"), ("D9", "keep")], "code string, label string")
    new = spark.createDataFrame([("D1", "new"), ("D2", "two")], "code string, label string")
    once = upsert_by_key(cur, new, "code")
    twice = upsert_by_key(once, new, "code")
    assert sorted(once.collect()) == sorted(twice.collect()) == sorted(
        [("D1", "new"), ("D2", "two"), ("D9", "keep")])
    existing = spark.createDataFrame([("job", "C1", "a", None, None), ("job", "C2 ", "b", None, None)],
                                     "catalog string, code string, label string, kind string, area_code string")
    seed = spark.createDataFrame([("f", 2, "job", "C2", "x"), ("f", 1, "job", "C2", "y"), ("f", 3, "job", "C1", "z")],
                                 "file string, line_no long, catalog string, code string, label string")
    got = sorted(tuple(r) for r in seed_append(existing, seed, ["job"]).collect())
    assert got == [("job", "C1", "a"), ("job", "C2", "y"), ("job", "C2 ", "b")]


def test_reconcile_statuses(spark, small_dir):
    emp = scan_table(spark, small_dir, "employee")
    rows = dump.load_employee_rows(dump.parse_lines(scan_table(spark, small_dir, "dump_lines")))
    out = reconcile(rows, emp)
    assert out.filter("status = 'changed' AND size(differing) = 0").count() == 0
    assert out.filter("status <> 'changed' AND size(differing) > 0").count() == 0
    ids = out.select("employee_id").distinct().count()
    assert ids == out.count()


def test_text_files_get_exact_line_numbers(spark, tmp_path):
    # Made-up dump files; the small split size forces each file over many tasks.
    want = {}
    for name, n in (("a.sql", 3000), ("b.sql", 17), ("c.sql", 1)):
        lines = [f"-- {name} line {i} " + "x" * (i % 37) for i in range(1, n + 1)]
        (tmp_path / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
        want.update({(name, i + 1): v for i, v in enumerate(lines)})
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = dump.read_dump_files(spark, str(tmp_path))
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 3
        got = {(r.file, r.line_no): r.value for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == want
