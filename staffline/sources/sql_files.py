"""``INSERT`` statements of whole ``.sql`` files: database exports and hand-written seed scripts.

Unlike :mod:`staffline.sources.dump`, which reads one statement per line, a
statement here may span lines, carry comments and name its table with a schema.
Each file is cut into statements where it is read; only ``INSERT`` is looked at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..specs import DUMP_CATALOG_TABLES

KNOWN_TABLES = ["PERSONA", *DUMP_CATALOG_TABLES]

# Quoted text (a doubled quote is two texts side by side) and comments, both of
# which hide the signs inside; a file may break off in the middle of either.
_HIDDEN = r"'[^']*+(?:'|\z)|--[^\n]*+"
_START = r"(?<![^;\n])\s*+INSERT\b"
INSERT = rf"{_START}(?:{_HIDDEN}|[^;'-]++|-)*+(?:;|\z)"
_BETWEEN = rf"(?:(?!{_START})(?:{_HIDDEN}|[^;\n'-]++|[;\n'-]))++"
STATEMENTS = rf"(?i){INSERT}|{_BETWEEN}"

_TEXT = r"'(?:[^']++|'')*+'"
_VALUE = (rf"(?:TO_DATE\s*\(\s*{_TEXT}\s*,\s*{_TEXT}\s*\)|{_TEXT}|NULL"
          r"|[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:E[+-]?[0-9]+)?)")
_NAME = r"""(?:"[^"]+"|[^\s"'(),.;]+)"""
READABLE = (rf"(?i)^\s*INSERT\s+INTO\s+(?:{_NAME}\s*\.\s*)*({_NAME})\s*\(\s*({_NAME}(?:\s*,\s*{_NAME})*+)\s*\)"
            rf"\s*VALUES\s*\(\s*({_VALUE}(?:\s*,\s*{_VALUE})*+)\s*\)\s*;\z")


def read_sql_files(spark: SparkSession, path: str) -> DataFrame:
    """``(file_id, text)`` of files kept in folders named ``file_id=<number>``, each read whole."""
    return (spark.read.schema("value string, file_id bigint").text(path, wholetext=True)
            .select("file_id", F.col("value").alias("text")))


def _line_feeds(text: Column) -> Column:
    return F.char_length(text) - F.char_length(F.replace(text, F.lit("\n"), F.lit("")))


def insert_statements(files: DataFrame) -> DataFrame:
    """Every ``INSERT`` statement as ``(file_id, line_no, statement)``, ``line_no`` being that of its first word.

    The parts of a file follow one another without gaps, so a statement's line
    is the count of line feeds before it. Text between statements is dropped
    before the files are brought into order for that count.
    """
    parts = files.select("file_id", F.posexplode(F.regexp_extract_all("text", F.lit(STATEMENTS), F.lit(0)))
                         .alias("place", "part"))
    counted = parts.select("file_id", "place", _line_feeds(F.col("part")).alias("feeds"),
                           F.when(F.col("part").rlike(rf"(?i)^\s*INSERT\b"), F.col("part")).alias("part"))
    before = Window.partitionBy("file_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    lead = _line_feeds(F.regexp_extract("part", r"^\s*", 0))
    return (counted.withColumn("before", F.coalesce(F.sum("feeds").over(before), F.lit(0)))
            .filter(F.col("part").isNotNull())
            .select("file_id", (F.col("before") + lead + 1).cast("bigint").alias("line_no"),
                    F.col("part").alias("statement")))


def _plain_name(name: Column) -> Column:
    return F.upper(F.replace(name, F.lit('"'), F.lit("")))


def _plain_value(value: Column) -> Column:
    text = F.regexp_extract(value, _TEXT, 0)
    unquoted = F.replace(F.substring(text, F.lit(2), F.char_length(text) - 2), F.lit("''"), F.lit("'"))
    return F.when(F.upper(value) != "NULL", F.when(text != "", unquoted).otherwise(value))


def parse_statements(statements: DataFrame, known: list[str] = KNOWN_TABLES) -> DataFrame:
    """Each statement's ``status``, ``table_name``, ``column_names`` and ``column_values``.

    A statement is 'unreadable' (the other columns are null) unless it lists as
    many plain values as columns; 'unknown_table' if its table is not one of
    ``known``; else 'loaded'.
    """
    # Comments go, quoted text stays.
    bare = F.regexp_replace("statement", rf"('[^']*+(?:'|\z))|--[^\n]*+", "$1")
    fields = statements.select("file_id", "line_no", bare.alias("bare")).select(
        "file_id", "line_no", F.regexp_extract("bare", READABLE, 1).alias("table"),
        F.regexp_extract_all(F.regexp_extract("bare", READABLE, 2), F.lit(f"({_NAME})")).alias("names"),
        F.regexp_extract_all(F.regexp_extract("bare", READABLE, 3), F.lit(f"(?i)({_VALUE})")).alias("vals"))
    readable = (F.col("table") != "") & (F.size("names") == F.size("vals"))
    table = _plain_name(F.col("table"))
    return fields.select(
        "file_id", "line_no",
        F.when(~readable, "unreadable").when(table.isin(known), "loaded").otherwise("unknown_table").alias("status"),
        F.when(readable, table).alias("table_name"),
        F.when(readable, F.transform("names", _plain_name)).alias("column_names"),
        F.when(readable, F.transform("vals", _plain_value)).alias("column_values"))
