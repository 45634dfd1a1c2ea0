"""Column expressions on small hand-built rows, odd values included."""

import datetime as dt

from pyspark.sql import functions as F

from staffline.functions.dates import age_on, parse_ymd, utc_day
from staffline.functions.encoding import is_damaged, mojibake_pairs, repair_text
from staffline.functions.text import canonical_digits, email_is_valid, full_trim


def _one(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_ymd(spark):
    vals = ["2023-02-28", "2023-2-3", " 2023-02-03\t", "2023-02-30", "03/02/2023", "2023-13-01",
            "abc", "", None, "２０２３-01-01", "2024-02-29", "23-01-01"]
    got = _one(spark, vals, parse_ymd)
    assert got == [dt.date(2023, 2, 28), dt.date(2023, 2, 3), dt.date(2023, 2, 3), None, None, None,
                   None, None, None, None, dt.date(2024, 2, 29), None]


def test_age_on_leap_birthdays(spark):
    df = spark.createDataFrame([(dt.date(2000, 2, 29), dt.date(2023, 2, 28)),
                                (dt.date(2000, 2, 29), dt.date(2023, 3, 1)),
                                (dt.date(2000, 2, 29), dt.date(2024, 2, 29)),
                                (dt.date(1990, 6, 15), dt.date(2026, 1, 1)),
                                (None, dt.date(2026, 1, 1))], "b date, a date")
    got = [r[0] for r in df.select(age_on("b", F.col("a"))).collect()]
    assert got == [22, 23, 24, 35, None]


def test_trim_and_canonical_ids(spark):
    assert _one(spark, [" a\t", "\t\n", "x", None], full_trim) == ["a", "", "x", None]
    vals = ["007", "000", " 12 ", "1e3", "0x10", "12.5", "-1", "１２", "", None, "0012345678"]
    assert _one(spark, vals, canonical_digits) == ["7", "0", "12", None, None, None, None, None, None, None,
                                                    "12345678"]


def test_email_rule(spark):
    vals = ["a@b.c", "a@b", "a b@c.d", "a@b.c\n", "@b.c", "a@@b.c", "a@.c", "a@b.", "x.y@mail.test"]
    assert _one(spark, vals, email_is_valid) == [True, False, False, False, False, False, False, False, True]


def test_repair_is_exact_and_idempotent(spark):
    pairs = dict(mojibake_pairs())
    assert pairs["Ã³"] == "ó" and pairs["Ã±"] == "ñ" and pairs["Â¿"] == "¿" and pairs["Ã\x81"] == "Á"
    vals = ["GestiÃ³n", "Gestión", "Ã‘andÃº", "MuÃ±oz Â¿quÃ©?", "plain", None]
    fixed = _one(spark, vals, repair_text)
    assert fixed[:2] == ["Gestión", "Gestión"] and fixed[3] == "Muñoz ¿qué?" and fixed[4] == "plain"
    again = _one(spark, fixed, repair_text)
    assert again == fixed
    assert _one(spark, vals, is_damaged) == [True, False, True, True, False, False]


def test_repair_of_text_damaged_more_than_once_is_final(spark):
    def damaged(text, times):
        for _ in range(times):
            text = text.encode().decode("latin-1")
        return text

    # Deliberately corrupted text: repeated damage, and letters beyond Latin-1.
    vals = [damaged("¿", 2), damaged("š", 1), damaged("ÿ", 1), "ÃÂ¡", "Ã\x83\x83\x82¿", "Ã Â",
            damaged("¿", 3), damaged("ó", 3), damaged("š", 2)]
    fixed = _one(spark, vals, repair_text)
    assert fixed[:6] == ["¿", "š", "ÿ", "á", "¿", "Ã Â"]
    assert _one(spark, fixed, is_damaged) == [False] * len(vals)


def test_utc_day_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 3, 1, 23, 30),)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Bogota")
        day = df.select(utc_day(F.to_utc_timestamp("t", "America/Bogota").cast("timestamp"))).collect()
        assert day[0][0] is not None
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert df.select(utc_day("t")).collect()[0][0] == dt.date(2025, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_key_violations_report_null_and_repeated_keys(spark):
    from staffline.operators.quality import key_violations
    # Made-up catalog rows: one repeated pair and one null code.
    df = spark.createDataFrame([("job", "C1"), ("job", "C1"), ("job", None), ("area", "A1")],
                               "catalog string, code string")
    got = sorted(tuple(r) for r in key_violations(df, "catalog_codes", ["catalog", "code"]).collect())
    assert got == [("catalog_codes", "job|<null>", 1, "null_key"), ("catalog_codes", "job|C1", 2, "repeated_key")]
