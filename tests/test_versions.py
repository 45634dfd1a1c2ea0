"""Tables that change together: whole versions or none, and jobs that go on from the last one. All rows are made up."""

import datetime as dt
import os

import pytest

from staffline.plans import change_jobs, directory, dump_jobs, intake_jobs, refresh
from staffline.session import new_work_dir
from staffline.sources.versions import TableFolder, VersionConflictError


@pytest.fixture
def folder(spark):
    return TableFolder(spark, new_work_dir(spark, "versions-test"))


def numbers(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "n int")


def read(folder, name, version=None):
    return sorted(r.n for r in folder.read(name, version).collect())


def test_versions_are_whole_and_stay_readable(spark, folder):
    assert folder.versions() == [] and not folder.has("a")
    with folder.change() as change:
        change.append("a", numbers(spark, 1))
        change.replace("b", numbers(spark))
    with folder.change() as change:
        assert [r.n for r in change.append("a", numbers(spark, 2)).collect()] == [2]
        change.replace("b", numbers(spark, 7))
        assert read(folder, "a") == [1]
    assert folder.versions() == [0, 1]
    assert (read(folder, "a", 0), read(folder, "b", 0)) == ([1], [])
    assert (read(folder, "a"), read(folder, "b")) == ([1, 2], [7])


def test_a_failed_run_changes_nothing(spark, folder):
    with folder.change() as change:
        change.append("a", numbers(spark, 1))
    with pytest.raises(ZeroDivisionError):
        with folder.change() as change:
            change.replace("a", numbers(spark, 2))
            1 / 0
    with pytest.raises(ValueError):
        with folder.change() as change:
            change.append("a", spark.createDataFrame([("x",)], "n string"))
    assert folder.versions() == [0] and read(folder, "a") == [1]
    assert len(os.listdir(f"{folder.path.removeprefix('file:')}/data")) == 1


def test_the_slower_of_two_runs_fails(spark, folder):
    with pytest.raises(VersionConflictError):
        with folder.change() as slow:
            slow.append("a", numbers(spark, 1))
            with folder.change() as fast:
                fast.append("a", numbers(spark, 2))
    assert read(folder, "a") == [2]


def test_jobs_go_on_from_the_last_version(spark, tiny_dir):
    out = new_work_dir(spark, "employee-tables")
    first = intake_jobs.intake_strict_load(spark, tiny_dir, out)
    accepted = first.filter("outcome = 'accepted'").count()
    stored = spark.read.parquet(f"{tiny_dir}/employee.parquet").count()
    tables = TableFolder(spark, out)
    assert accepted and tables.read("employee").count() == stored + accepted
    assert tables.read("quarantine").count() == first.count() - accepted
    # The same records again: everyone accepted before is stored now.
    again = intake_jobs.intake_strict_load(spark, tiny_dir, out)
    assert again.filter("outcome = 'accepted'").count() == 0
    snapshot = change_jobs.change_apply_snapshot(spark, tiny_dir, out)
    assert directory.email_backfill(spark, tiny_dir, out).count() == snapshot.count() == tables.read("employee").count()
    assert tables.read("employee").filter("email IS NULL").count() == 0
    assert tables.read("employee", 0).count() == stored


def test_monthly_versions_add_up_and_can_be_resumed(spark, tiny_dir):
    out = new_work_dir(spark, "months")
    rows = sorted(refresh.monthly_snapshot_versions(spark, tiny_dir, out).collect())
    assert [r.version for r in rows] == list(range(len(rows))) and rows[0].month is None and len(rows) > 2
    for before, r in zip(rows, rows[1:]):
        assert r.employees == before.employees + r.accepted + r.created - r.deleted and r.month.day == 1
    tables = TableFolder(spark, out)
    for r in rows:
        assert tables.read("employee", r.version).count() == r.employees
    assert tables.read("quarantine").filter("reason IS NULL").count() == 0
    assert tables.read("quarantine").count() == sum(r.rejected for r in rows)
    assert sorted(refresh.monthly_snapshot_versions(spark, tiny_dir, out).collect()) == rows


def test_cleanup_lists_every_change_and_settles(spark):
    from staffline.operators import cleaning
    from staffline.specs import EMPLOYEE
    row = dict.fromkeys(EMPLOYEE.fieldNames())
    rows = [row | {"employee_id": "1", "name": "JosÃ©", "email": "a@b.test", "age": 5, "birth_date": dt.date(2000, 1, 1),
                   "risk_code": " R3", "job_code": "C9", "area_code": "a1"},
            row | {"employee_id": "2", "name": "Ana", "age": 40, "birth_date": dt.date(1850, 1, 1), "risk_code": "R5", "job_code": "C12\t"}]
    catalog = [("risk", "R3"), ("risk", "R5 "), ("job", "C12"), ("job", "C12 "), ("area", "A1"), ("area", None)]
    employee = spark.createDataFrame([tuple(r.values()) for r in rows], EMPLOYEE)
    codes = spark.createDataFrame(catalog, "catalog string, code string")
    cleaned = cleaning.clean_snapshot(employee, codes, dt.date(2026, 1, 1))
    found = {tuple(r) for r in cleaning.corrections(employee, cleaned, "employee_id").collect()}
    assert found == {("1", "name", "JosÃ©", "José"), ("1", "age", "5", "26"), ("1", "risk_code", " R3", "R3"),
                     ("2", "email", None, "sincorreo@empresa.com"), ("2", "risk_code", "R5", "R5 ")}
    again = cleaning.clean_snapshot(cleaned, codes, dt.date(2026, 1, 1))
    assert cleaning.corrections(cleaned, again, "employee_id").count() == 0 and again.count() == 2


def test_reload_names_every_missing_column_and_writes_nothing(spark):
    lines = ["INSERT INTO CARGO (CODIGOCARGO) VALUES ('C1');", "INSERT INTO EPS (NOMBREEPS) VALUES ('x');"]
    tables, out = new_work_dir(spark, "short-dump"), new_work_dir(spark, "reloaded")
    spark.createDataFrame([("a.sql", i + 1, v) for i, v in enumerate(lines)], "file string, line_no bigint, value string") \
        .write.parquet(f"{tables}/dump_lines.parquet")
    with pytest.raises(dump_jobs.MissingColumnsError) as error:
        dump_jobs.catalog_reload(spark, tables, out)
    assert str(error.value).count(".") == 2 and "CARGO.NOMBRE" in str(error.value) and "EPS.CODEPS" in str(error.value)
    assert TableFolder(spark, out).versions() == []
