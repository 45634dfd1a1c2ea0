"""Support and contact form submissions: acceptance and mail shaping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import full_trim, is_blank_or_null
from .dedupe import once

TEXT_FIELDS = ["name", "email", "subject", "body"]


def support_tickets(tickets: DataFrame) -> DataFrame:
    """Support-form tickets: trimmed texts, all five fields required.

    The accepted ticket gets the mail subject '[type] subject' and an HTML
    body with line breaks as '<br>'. The type is taken as it is, so a blank
    type still counts as present.
    """
    t = tickets.filter(F.col("form") == "support").transform(once, ["seq"])
    t = t.select("seq", "ts", "form", "type", *[full_trim(f).alias(f) for f in TEXT_FIELDS])
    accepted = ~is_blank_or_null("type")
    for f in TEXT_FIELDS:
        accepted = accepted & ~is_blank_or_null(f)
    subject = F.concat(F.lit("["), F.col("type"), F.lit("] "), F.col("subject"))
    html = F.concat(F.lit("<p><b>Nombre:</b> "), F.col("name"), F.lit("<br><b>Correo:</b> "), F.col("email"),
                    F.lit("</p><p>"), F.replace(F.col("body"), F.lit("\n"), F.lit("<br>")), F.lit("</p>"))
    return t.select("seq", "ts", "form", "name", "email", "type", "subject", "body",
                    accepted.alias("accepted"),
                    F.when(accepted, subject).alias("subject_line"),
                    F.when(accepted, html).alias("html_body"))


def contact_messages(tickets: DataFrame) -> DataFrame:
    """Contact-form messages: nothing is trimmed; name, e-mail, subject and body are required."""
    t = tickets.filter(F.col("form") == "contact").transform(once, ["seq"])
    accepted = F.lit(True)
    for f in TEXT_FIELDS:
        accepted = accepted & ~is_blank_or_null(f)
    return t.select("seq", "ts", "form", "name", "email", "type", "subject", "body",
                    accepted.alias("accepted"), F.when(accepted, F.col("subject")).alias("subject_line"))


def ticket_decisions(tickets: DataFrame) -> DataFrame:
    """Both forms judged by their own rules; any other form value is rejected."""
    sup = support_tickets(tickets).select("seq", "ts", "form", "accepted", "subject_line")
    con = contact_messages(tickets).select("seq", "ts", "form", "accepted", "subject_line")
    other = (tickets.filter(~F.col("form").isin("support", "contact") | F.col("form").isNull())
             .transform(once, ["seq"])
             .select("seq", "ts", "form", F.lit(False).alias("accepted"),
                     F.lit(None).cast("string").alias("subject_line")))
    return sup.unionByName(con).unionByName(other)


def ticket_notifications(decided: DataFrame) -> DataFrame:
    """An 'added' notification per accepted support ticket."""
    ok = decided.filter((F.col("form") == "support") & F.col("accepted"))
    return ok.select("seq", F.lit(None).cast("string").alias("owner"), "ts", F.lit("added").alias("kind"),
                     F.concat(F.lit("Ticket recibido: "), F.col("subject_line")).alias("message"))
