"""Support jobs: ticket intake into an outbox and a rejects table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import tickets
from ..session import new_work_dir
from ..sources.tables import scan_table


def ticket_intake_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge support tickets; accepted ones go to an outbox, the rest to rejects."""
    judged = tickets.support_tickets(scan_table(spark, tables_dir, "support_tickets"))
    out = new_work_dir(spark, "tickets-support")
    judged.write.mode("errorifexists").parquet(f"{out}/judged")
    stored = spark.read.parquet(f"{out}/judged")
    stored.filter("accepted").select("seq", "ts", "email", "subject_line", "html_body") \
        .write.mode("errorifexists").parquet(f"{out}/outbox")
    stored.filter(~F.col("accepted")).drop("subject_line", "html_body") \
        .write.mode("errorifexists").parquet(f"{out}/rejects")
    return stored.select("seq", "accepted", "subject_line", "html_body")


def ticket_intake_contact(spark: SparkSession, tables_dir: str) -> DataFrame:
    judged = tickets.contact_messages(scan_table(spark, tables_dir, "support_tickets"))
    return judged.select("seq", "accepted", "subject_line")


# Expected-result SQL (DuckDB) for the contact form, compared with the job in the tests.
TICKET_INTAKE_CONTACT_SQL = """
WITH t AS (SELECT DISTINCT seq, name, email, subject, body FROM support_tickets WHERE form = 'contact'),
j AS (SELECT seq, subject,
             coalesce(name <> '', false) AND coalesce(email <> '', false) AND coalesce(subject <> '', false)
             AND coalesce(body <> '', false) AS accepted FROM t)
SELECT seq, accepted, CASE WHEN accepted THEN subject END AS subject_line FROM j"""
