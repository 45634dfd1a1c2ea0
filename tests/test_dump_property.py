"""Export then load gives back any text, however many quotes, commas or parentheses it holds."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staffline.sources import dump
from staffline.specs import EMPLOYEE, EMPLOYEE_NAMES

# Made-up values: text drawn from characters that stress the statement format.
ALPHABET = list("abcXYZ ñÁé'\",;()-_/NULTO_DATE0123456789😀\t")
text = st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=30),
                 st.sampled_from(["NULL", "'", "''", ");", ""]))
dates = st.one_of(st.none(), st.dates(min_value=dt.date(1000, 1, 1), max_value=dt.date(2999, 12, 31)))
ages = st.one_of(st.none(), st.integers(min_value=0, max_value=120))


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(text, text, dates, ages, text), min_size=1, max_size=60))
def test_round_trip(spark, rows):
    data = []
    for i, (name, phone, birth, age, code) in enumerate(rows):
        r = {c: None for c in EMPLOYEE_NAMES}
        r.update(employee_id=str(1000 + i), name=name, phone=phone, birth_date=birth, age=age,
                 job_code=code, contract=code)
        data.append(tuple(r[c] for c in EMPLOYEE_NAMES))
    emp = spark.createDataFrame(data, EMPLOYEE)
    lines = dump.export_lines(emp).filter(F.col("line").isNotNull())
    table = lines.select(F.lit("p.sql").alias("file"), F.col("employee_id").cast("long").alias("line_no"),
                         F.col("line").alias("value"))
    parsed = dump.parse_lines(table)
    assert dump.unreadable_lines(parsed).count() == 0
    got = {r.employee_id: r for r in dump.load_employee_rows(parsed).collect()}
    kept = {r.employee_id for r in lines.select("employee_id").collect()}
    for r in emp.collect():
        has_break = any(isinstance(v, str) and ("\n" in v or "\r" in v) for v in r)
        assert (r.employee_id in kept) == (not has_break)
        if has_break:
            continue
        g = got[r.employee_id]
        for c in ("name", "phone", "birth_date", "age", "job_code", "contract"):
            assert getattr(g, c) == getattr(r, c), (c, getattr(g, c), getattr(r, c))
