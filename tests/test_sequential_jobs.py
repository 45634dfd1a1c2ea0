"""The order-dependent jobs against plain one-by-one models of their rules."""

import datetime as dt
import os

import pandas as pd

from staffline.operators import changes, intake
from staffline.sources.tables import scan_table

import models

AS_OF = dt.date(2026, 1, 1)


def _pd(spark, d, name):
    return pd.read_parquet(os.path.join(d, f"{name}.parquet"))


def test_strict_intake_equals_one_by_one_model(spark, any_dir):
    rec = scan_table(spark, any_dir, "intake_records")
    emp = scan_table(spark, any_dir, "employee")
    cat = scan_table(spark, any_dir, "catalog_codes")
    judged = intake.judge(rec, emp, cat, intake.strict_profile(AS_OF), AS_OF)
    got = {r.seq: r.outcome for r in intake.outcomes(judged).collect()}
    want = models.strict_outcomes(_pd(spark, any_dir, "intake_records"), _pd(spark, any_dir, "employee"),
                                  _pd(spark, any_dir, "catalog_codes"), AS_OF)
    assert got == want


def test_basic_intake_equals_one_by_one_model(spark, any_dir):
    rec = scan_table(spark, any_dir, "intake_records")
    emp = scan_table(spark, any_dir, "employee")
    judged = intake.judge(rec, emp, None, intake.basic_profile(), AS_OF)
    got = {r.seq: r.outcome for r in intake.outcomes(judged).collect()}
    want = models.basic_outcomes(_pd(spark, any_dir, "intake_records"), _pd(spark, any_dir, "employee"))
    assert got == want


def test_accepted_rows_have_unique_new_ids(spark, small_dir):
    rec = scan_table(spark, small_dir, "intake_records")
    emp = scan_table(spark, small_dir, "employee")
    cat = scan_table(spark, small_dir, "catalog_codes")
    acc = intake.accepted_rows(intake.judge(rec, emp, cat, intake.strict_profile(AS_OF), AS_OF))
    ids = [r.employee_id for r in acc.select("employee_id").collect()]
    assert len(ids) == len(set(ids)) > 0
    stored = {models.canon(v) for v in _pd(spark, small_dir, "employee")["employee_id"]}
    assert not stored & set(ids)


def test_changes_equal_one_by_one_model(spark, any_dir):
    req = scan_table(spark, any_dir, "change_requests")
    emp = scan_table(spark, any_dir, "employee")
    # A tiny block size forces keys across many blocks, exercising the carried state.
    out = changes.change_outcomes(req, emp, block_size=64)
    got = {r.seq: r.outcome for r in out.select("seq", "outcome").collect()}
    want, rows = models.apply_changes(_pd(spark, any_dir, "change_requests"), _pd(spark, any_dir, "employee"))
    assert got == want
    snap = changes.snapshot_after(out, emp).toPandas()
    assert sorted(snap["employee_id"]) == sorted(rows)
    for r in snap.to_dict("records"):
        m = rows[r["employee_id"]]
        assert models.none(r["name"]) == models.none(m["name"])
        assert models.none(r["hire_date"]) == models.none(m["hire_date"])


def test_changes_block_size_does_not_matter(spark, small_dir):
    req = scan_table(spark, small_dir, "change_requests")
    emp = scan_table(spark, small_dir, "employee")
    a = changes.change_outcomes(req, emp, block_size=7).select("seq", "outcome")
    b = changes.change_outcomes(req, emp).select("seq", "outcome")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
