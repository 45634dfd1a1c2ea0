"""SQL text dumps: one ``INSERT`` statement per line, read and written with Spark expressions.

The dump is a table of lines ``(file, line_no, value)``. A line is layout
(blank, a ``--`` comment, or one of the fixed markers) or a statement
``INSERT INTO NAME (c1, c2, ...) VALUES (v1, v2, ...);``. Values are
``NULL``, quoted text (``''`` stands for one quote; ``'NULL'`` is text), bare
numbers and ``TO_DATE('text', 'format')``. Statements are recognised and
split with regular expressions over each line, so no line ever depends on
another one and every line is processed where it is read. General SQL is not
parsed or executed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import parse_ymd
from ..operators.sequence import DEFAULT_BLOCK, last_before
from ..specs import (DEPTO_AREA_COLUMN, DEPTO_KIND_COLUMN, DUMP_CATALOG_TABLES, EMPLOYEE_NAMES,
                     PERSONA_COLUMNS)

# (?s): text values may hold any character, line separators included.
STATEMENT = r"(?s)^INSERT INTO (\S+) \((.*?)\) VALUES \((.*)\);\z"
_QUOTED = r"'(?:[^']++|'')*+'"
_TO_DATE = rf"TO_DATE\(\s*{_QUOTED}\s*,\s*{_QUOTED}\s*\)"
_NUMBER = r"-?[0-9]+(?:\.[0-9]+)?"
VALUE = rf"(?:{_TO_DATE}|{_QUOTED}|NULL|{_NUMBER})"
VALUE_LIST = rf"^\s*{VALUE}(?:\s*,\s*{VALUE})*\s*\z"
TOKEN = rf"({_TO_DATE}|{_QUOTED}|NULL|{_NUMBER})"

# Lines that carry no data.
LAYOUT_MARKERS = ["[object Object];", "SET DEFINE OFF;", "COMMIT;"]
BANNER = r"^-- Tabla: (\S+)\s*\z"
DECLARED = r"^-- Datos de (\S+) \(([0-9]+) registros\)\s*\z"
EMPTY = r"^-- Tabla (\S+) sin datos\s*\z"


def read_dump_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw dump files as ``(file, line_no, value)`` with exact 1-based line numbers.

    Files are read as text lines, split by byte range over many tasks. Within
    a task the lines of one file arrive in order and, for one file, the
    ranges are laid out over partitions in offset order, so a line's number
    is the count of its file's lines in earlier partitions plus its place in
    its own. Those counts come from a small per-(file, partition) summary.
    Files are expected in UTF-8.
    """
    lines = spark.read.text(path).select(
        F.input_file_name().alias("file"), F.spark_partition_id().alias("__p"),
        F.monotonically_increasing_id().alias("__id"), F.col("value"))
    parts = lines.groupBy("file", "__p").agg(F.count(F.lit(1)).alias("__n"), F.min("__id").alias("__first"))
    earlier = Window.partitionBy("file").orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("file", "__p", "__first",
                           F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    numbered = lines.join(offsets, ["file", "__p"])
    return numbered.select(
        F.regexp_extract("file", r"([^/]+)\z", 1).alias("file"),
        (F.col("__before") + F.col("__id") - F.col("__first") + 1).cast("long").alias("line_no"),
        "value")


def _unquote(text: Column) -> Column:
    return F.replace(F.substring(text, F.lit(2), F.char_length(text) - 2), F.lit("''"), F.lit("'"))


def _decode(token: Column) -> Column:
    """A value token as ``struct(kind, text, date)``."""
    date_text = F.regexp_extract(token, r"^TO_DATE\(\s*('(?:[^']++|'')*+')", 1)
    kind = (F.when(token == "NULL", F.lit("null"))
            .when(token.startswith("'"), F.lit("text"))
            .when(token.startswith("TO_DATE"), F.lit("date"))
            .otherwise(F.lit("number")))
    text = (F.when(kind == "text", _unquote(token))
            .when(kind == "date", _unquote(date_text))
            .when(kind == "number", token))
    date = F.when(kind == "date", parse_ymd(_unquote(date_text), trim=False))
    return F.struct(kind.alias("kind"), text.alias("text"), date.alias("date"))


def is_layout(value: Column) -> Column:
    return (F.trim(value) == "") | value.rlike(r"^\s*\z") | value.startswith("--") | value.isin(LAYOUT_MARKERS)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Each line with its statement parts.

    Adds ``is_insert`` (the line is one whole ``INSERT ... );`` statement),
    ``table_name``, ``columns`` (names, double quotes removed), ``vals``
    (decoded values) and ``readable`` (a whole statement whose values are
    well-formed and match its column list one to one).
    """
    v = F.col("value")
    is_insert = F.coalesce(v.rlike(STATEMENT), F.lit(False))
    cols_text = F.regexp_extract(v, STATEMENT, 2)
    vals_text = F.regexp_extract(v, STATEMENT, 3)
    columns = F.transform(F.split(cols_text, ","),
                          lambda c: F.regexp_replace(F.trim(c), r'^"(.*)"\z', "$1"))
    tokens = F.regexp_extract_all(vals_text, F.lit(TOKEN), 1)
    parsed = lines.select(
        "file", "line_no", "value", is_insert.alias("is_insert"),
        F.when(is_insert, F.regexp_extract(v, STATEMENT, 1)).alias("table_name"),
        F.when(is_insert, columns).alias("columns"),
        F.when(is_insert, F.transform(tokens, _decode)).alias("vals"),
        F.when(is_insert, vals_text.rlike(VALUE_LIST)).alias("__list_ok"),
    )
    readable = (F.col("is_insert") & F.col("__list_ok")
                & (F.size("vals") == F.size("columns"))
                & (F.size(F.array_distinct("columns")) == F.size("columns"))
                & F.forall("vals", lambda x: (x["kind"] != "date") | x["date"].isNotNull()))
    full = (parsed.withColumn("readable", F.coalesce(readable, F.lit(False)))
            .withColumn("layout", is_layout(F.col("value")))
            .drop("__list_ok"))
    # The parsed fields come out of a one-element explode: later filters on
    # them (readable, table_name) cannot be pushed below it, so each line is
    # split and decoded once instead of once per filter and projection.
    fields = full.columns
    return (full.select(F.explode(F.array(F.struct(*fields))).alias("__p"))
            .select(*[F.col(f"__p.{c}").alias(c) for c in fields]))


def unreadable_lines(parsed: DataFrame) -> DataFrame:
    """Lines that are neither layout nor a readable statement."""
    return parsed.filter(~F.col("layout") & ~F.col("readable")).select("file", "line_no", "value")


def _value_map(parsed: DataFrame) -> Column:
    return F.map_from_arrays(F.col("columns"), F.col("vals"))


def load_employee_rows(parsed: DataFrame, table: str = "PERSONA") -> DataFrame:
    """Readable employee statements as typed employee rows, with file and line_no."""
    rows = (parsed.filter(F.col("readable") & (F.col("table_name") == table))
            .withColumn("__m", _value_map(parsed)))
    m = F.col("__m")
    cols = [F.col("file"), F.col("line_no")]
    for name in EMPLOYEE_NAMES:
        if name not in PERSONA_COLUMNS:
            continue
        val = F.try_element_at(m, F.lit(PERSONA_COLUMNS[name]))
        if name in ("birth_date", "hire_date", "exam_date"):
            out = F.coalesce(val["date"], F.when(val["kind"] == "text", parse_ymd(val["text"], trim=False)))
        elif name == "age":
            out = val["text"].try_cast("int")
        else:
            out = val["text"]
        cols.append(out.alias(name))
    return rows.select(*cols)


def load_catalog_rows(parsed: DataFrame) -> DataFrame:
    """Readable catalog statements as ``(file, line_no, catalog, code, label, kind, area_code)``.

    The code is the first listed column and the label the second; departments
    also carry their kind and parent area.
    """
    mapping = F.create_map(*[x for t, (cat, *_) in DUMP_CATALOG_TABLES.items() for x in (F.lit(t), F.lit(cat))])
    rows = (parsed.filter(F.col("readable") & F.col("table_name").isin(list(DUMP_CATALOG_TABLES)))
            .withColumn("__m", _value_map(parsed)))
    m = F.col("__m")
    depto = F.col("table_name") == "DEPTO"
    return rows.select(
        "file", "line_no", mapping[F.col("table_name")].alias("catalog"),
        F.col("vals")[0]["text"].alias("code"),
        F.try_element_at(F.col("vals"), F.lit(2))["text"].alias("label"),
        F.when(depto, F.try_element_at(m, F.lit(DEPTO_KIND_COLUMN))["text"]).alias("kind"),
        F.when(depto, F.try_element_at(m, F.lit(DEPTO_AREA_COLUMN))["text"]).alias("area_code"),
    )


def missing_required_columns(parsed: DataFrame, required: dict[str, list[str]]) -> DataFrame:
    """``(table_name, column)`` for every required column absent from a statement's column list."""
    req = F.create_map(*[x for t, cols in required.items() for x in (F.lit(t), F.array(*[F.lit(c) for c in cols]))])
    stmts = parsed.filter(F.col("is_insert") & F.col("table_name").isin(list(required)))
    return (stmts.select("table_name", F.explode(F.array_except(req[F.col("table_name")], F.col("columns")))
                         .alias("column"))
            .distinct())


def manifest(lines: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Per file and ``-- Tabla:`` section: declared row count beside statements found.

    A line belongs to the last banner at or before it, which is carried forward from block to
    block of ``block_size`` lines, so one very large file is spread over all tasks. Of each
    line, only the table it names travels, not its text.
    """
    v = F.col("value")
    statement = v.startswith("INSERT INTO ") & v.endswith(");")
    marks = lines.select(
        "file", "line_no",
        F.when(v.rlike(BANNER), F.struct(F.col("line_no").alias("start_line"), F.regexp_extract(v, BANNER, 1).alias("table_name"))).alias("banner"),
        F.when(statement, F.substring_index(F.substring(v, len("INSERT INTO ") + 1, 1 << 30), " ", 1))
        .when(v.rlike(DECLARED), F.regexp_extract(v, DECLARED, 1))
        .when(v.rlike(EMPTY), F.regexp_extract(v, EMPTY, 1)).alias("names"),
        F.when(v.rlike(DECLARED), F.regexp_extract(v, DECLARED, 2).cast("long")).when(v.rlike(EMPTY), F.lit(0).cast("long")).alias("rows"),
        F.coalesce(statement, F.lit(False)).alias("statement"))
    marks = marks.filter(F.col("banner").isNotNull() | F.col("names").isNotNull())
    placed = (last_before(marks, "file", "line_no", F.col("banner"), "before", block_size=block_size)
              .withColumn("section", F.coalesce("banner", "before")).filter(F.col("section").isNotNull()))
    own = F.col("names") == F.col("section.table_name")
    return (placed.groupBy("file", "section.start_line", "section.table_name")
            .agg(F.max(F.when(own, F.col("rows"))).alias("declared"), F.count_if(F.coalesce(own & F.col("statement"), F.lit(False))).alias("found")))


def _sql_text(c: Column) -> Column:
    return F.concat(F.lit("'"), F.replace(c, F.lit("'"), F.lit("''")), F.lit("'"))


def _sql_date(c: Column) -> Column:
    return F.concat(F.lit("TO_DATE('"), F.date_format(c, "yyyy-MM-dd"), F.lit("', 'YYYY-MM-DD')"))


def export_lines(employee: DataFrame, table: str = "PERSONA") -> DataFrame:
    """``(employee_id, line)``: one INSERT statement per employee row in the dump's format.

    A row holding a line break or carriage return in any text value cannot be
    written on one line and gets a null line instead of a broken statement.
    """
    names = [n for n in EMPLOYEE_NAMES if n in PERSONA_COLUMNS]
    types = dict(employee.dtypes)
    values, breaks = [], []
    for n in names:
        c = F.col(n)
        if types[n] == "date":
            lit = _sql_date(c)
        elif types[n] in ("int", "bigint"):
            lit = c.cast("string")
        else:
            lit = _sql_text(c)
            breaks.append(F.coalesce(c.rlike(r"[\r\n]"), F.lit(False)))
        values.append(F.coalesce(lit, F.lit("NULL")))
    head = f"INSERT INTO {table} (" + ", ".join(PERSONA_COLUMNS[n] for n in names) + ") VALUES ("
    line = F.concat(F.lit(head), F.concat_ws(", ", *values), F.lit(");"))
    broken = F.lit(False)
    for b in breaks:
        broken = broken | b
    return employee.select("employee_id", F.when(~broken, line).alias("line"))
