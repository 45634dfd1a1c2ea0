"""Date expressions: strict text dates, ages and UTC calendar days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_, full_trim

_YMD = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"


def parse_ymd(c: str | Column, trim: bool = True) -> Column:
    """A real calendar date written year-month-day (four-digit year, one- or
    two-digit month and day), else null. Impossible dates such as 2023-02-30
    give null instead of an error.

    The shape is checked by a regular expression first, so the lenient
    one-letter parse pattern only ever sees text of exactly that shape.
    """
    t = full_trim(c) if trim else col_(c)
    return F.when(F.coalesce(t.rlike(_YMD), F.lit(False)), F.try_to_date(t, "yyyy-M-d"))


def as_date(value: str | dt.date) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def age_on(birth: str | Column, as_of: str | dt.date | Column) -> Column:
    """Whole years from ``birth`` to ``as_of``, one less if the birthday has not
    come yet that year. A 29 February birthday falls on 1 March in other years."""
    b = col_(birth)
    a = as_of if isinstance(as_of, Column) else as_date(as_of)
    ay = F.year(a)
    leap = ((ay % 4 == 0) & (ay % 100 != 0)) | (ay % 400 == 0)
    bmd = F.month(b) * 100 + F.dayofmonth(b)
    bmd = F.when((bmd == 229) & ~leap, F.lit(301)).otherwise(bmd)
    amd = F.month(a) * 100 + F.dayofmonth(a)
    years = ay - F.year(b) - F.when(amd < bmd, 1).otherwise(0)
    return F.when(b.isNotNull(), years.cast("int"))


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(col_(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))
