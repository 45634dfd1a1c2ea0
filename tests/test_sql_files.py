"""INSERT statements of whole .sql files; the scripts are made up for the test."""

from staffline.plans.dump_jobs import load_sql_files
from staffline.session import new_work_dir
from staffline.sources.sql_files import insert_statements, parse_statements

SCRIPT = """-- it's a comment; INSERT INTO EPS (A) VALUES (1);
DELETE FROM OWNER.EPS WHERE N = 'x
INSERT INTO EPS (A) VALUES (2);';
insert into Owner.Eps ("CodEps", NombreEps) -- why; not
  values (01.50, 'O''Hara; (a, b) -- kept
INSERT'); INSERT INTO CARGO_OLD (A, B) VALUES (NULL, to_date('2020-01-02', 'YYYY-MM-DD'));\r
\r
  INSERT INTO CARGO (A, B) VALUES ('one');
COMMIT; INSERT INTO CARGO (A) VALUES ('NULL') ;
SELECT 1 INSERT INTO CARGO (A) VALUES (3);
INSERT INTO CARGO (A) VALUES ('broken off"""


def test_statements_of_a_script(spark):
    files = spark.createDataFrame([(1, SCRIPT), (2, ""), (3, "INSERT INTO PERSONA (A) VALUES (-7);")],
                                  "file_id bigint, text string")
    rows = parse_statements(insert_statements(files)).orderBy("file_id", "line_no").collect()
    assert [tuple(r) for r in rows] == [
        (1, 4, "loaded", "EPS", ["CODEPS", "NOMBREEPS"], ["01.50", "O'Hara; (a, b) -- kept\nINSERT"]),
        (1, 6, "unknown_table", "CARGO_OLD", ["A", "B"], [None, "2020-01-02"]),
        (1, 8, "unreadable", None, None, None),
        (1, 9, "loaded", "CARGO", ["A"], ["NULL"]),
        (1, 11, "unreadable", None, None, None),
        (3, 1, "loaded", "PERSONA", ["A"], ["-7"]),
    ]


def test_files_are_read_whole(spark):
    path = new_work_dir(spark, "scripts")
    spark.createDataFrame([(1, SCRIPT), (7, "-- nothing")], "file_id bigint, text string").write.partitionBy(
        "file_id").text(path)
    report = load_sql_files(spark, path)
    assert sorted(r.line_no for r in report.collect()) == [4, 6, 8, 9, 11]


def test_long_files_do_not_exhaust_the_stack(spark):
    text = "INSERT INTO EPS (A) VALUES ('" + "it''s; " * 200_000 + "');\n" + "COMMIT;\n-- 'x\n" * 100_000
    files = spark.createDataFrame([(1, text)], "file_id bigint, text string")
    row, = parse_statements(insert_statements(files)).collect()
    assert row.status == "loaded" and row.column_values == ["it's; " * 200_000]
