"""Intake rules on hand-built records (all values made up for the test)."""

import datetime as dt

import pandas as pd
import pytest

from staffline.operators import intake
from staffline.specs import CATALOG_CODES, EMPLOYEE, INTAKE_RECORDS

import models

AS_OF = dt.date(2026, 1, 1)
GOOD = dict(employee_id="1000000001", name="Ana Pérez", hire_date="2020-1-5", exam_date="2020-01-02",
            phone="3001112233", email="ana@mail.test", birth_date="1990-02-28", marital_code="1",
            risk_code="R1", nationality_code="NAC01", sex="F", contract="OK", pension_code="FP1",
            work_center_code="CT001", job_code="C01", insurer_code="EPS01", area_code="A001")
CATS = [("marital", "1", "Soltero"), ("risk", "R1", "Nivel I"), ("nationality", "NAC01", "Colombiana"),
        ("pension", "FP1", "Fondo"), ("work_center", "CT001", "Mina"), ("job", "C01 ", "Operario"),
        ("insurer", "EPS01", "Salud"), ("area", "A001", "Adm")]


def _rec(seq, **over):
    r = dict(GOOD, **over)
    return (seq, dt.datetime(2025, 5, 1, 12, 0), "s1", *[r[f] for f in INTAKE_RECORDS.fieldNames()[3:]])


RECORDS = [
    _rec(1, employee_id="1000000002", birth_date="1990-02-30"),   # invalid first submission
    _rec(2, employee_id="1000000002"),                            # valid: takes the id
    _rec(3, employee_id="001000000002"),                          # same number later: duplicate
    _rec(4, employee_id="0012345678"),                            # twin of a stored id
    _rec(5, employee_id=" 1000000003 ", job_code=" C01\t"),        # trimmed id and code both match
    _rec(6, employee_id="1e3"),
    _rec(7, employee_id="１２３"),
    _rec(8, employee_id="1000000004", risk_code="  "),             # blank code: present but unknown
    _rec(9, employee_id="1000000005", birth_date="2027-01-01"),
    _rec(10, employee_id="1000000006", work_center_code=None),
    _rec(11, employee_id="1000000007", name="x" * 26),
    _rec(12, employee_id="1000000008", birth_date="1900-01-01"),   # age 126 is too wide
    _rec(13, employee_id="1000000009", insurer_code=""),
    _rec(14, employee_id="1000000010", job_code="c01"),            # codes are case-sensitive
    _rec(14, employee_id="1000000010", job_code="c01"),            # repeated delivery
]
WANT = {1: "bad_birth_date", 2: "accepted", 3: "duplicate_id", 4: "duplicate_id", 5: "accepted",
        6: "bad_id", 7: "bad_id", 8: "unknown_risk", 9: "future_birth_date", 10: "unknown_work_center",
        11: "too_long", 12: "too_long", 13: "missing_insurer", 14: "unknown_job"}


@pytest.mark.parametrize("inline", [True, False])
def test_strict_outcomes_on_edge_records(spark, monkeypatch, inline):
    if not inline:  # as with more catalog codes than fit into the plan
        monkeypatch.setattr(intake, "_catalog_sets", lambda codes: None)
    rec = spark.createDataFrame(RECORDS, INTAKE_RECORDS)
    emp = spark.createDataFrame([tuple("12345678" if c == "employee_id" else None for c in EMPLOYEE.fieldNames())],
                                EMPLOYEE)
    cat = spark.createDataFrame([(c, k, label, None, None) for c, k, label in CATS], CATALOG_CODES)
    judged = intake.judge(rec, emp, cat, intake.strict_profile(AS_OF), AS_OF)
    got = {r.seq: r.outcome for r in intake.outcomes(judged).collect()}
    assert got == WANT
    model = models.strict_outcomes(pd.DataFrame(RECORDS, columns=INTAKE_RECORDS.fieldNames()),
                                   pd.DataFrame({"employee_id": ["12345678"]}),
                                   pd.DataFrame(CATS, columns=["catalog", "code", "label"]), AS_OF)
    assert model == WANT
    rows = {r.employee_id: r for r in intake.accepted_rows(judged).collect()}
    assert set(rows) == {"1000000002", "1000000003"}
    assert rows["1000000003"].job_code == "C01" and rows["1000000002"].age == 35
    assert rows["1000000002"].hire_date == dt.date(2020, 1, 5)
