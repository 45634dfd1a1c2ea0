"""Range predicates of the JDBC source cover every key exactly once (checked with Spark SQL)."""

from staffline.sources.jdbc import column_types, range_predicates
from staffline.sources.tables import scan_table
from staffline.specs import EMPLOYEE


def test_predicates_partition_the_keys(spark, small_dir):
    emp = scan_table(spark, small_dir, "employee").select("employee_id")
    preds = range_predicates(emp, "employee_id", 6)
    assert len(preds) >= 2
    counts = [emp.filter(p).count() for p in preds]
    assert sum(counts) == emp.count()


def test_predicates_with_quotes_and_nulls(spark):
    # Made-up keys, including a quote and a null.
    df = spark.createDataFrame([(k,) for k in ["a", "b'c", "d", None, "zz", "m"] * 50], "k string")
    preds = range_predicates(df, "k", 3)
    assert sum(df.filter(p).count() for p in preds) == df.count()


def test_column_types_avoid_large_objects():
    ddl = column_types(EMPLOYEE)
    assert "employee_id VARCHAR(255)" in ddl and "birth_date DATE" in ddl and "age INTEGER" in ddl
    assert "CLOB" not in ddl
