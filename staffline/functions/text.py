"""Text column expressions: trimming, ids, e-mail rule and request paths."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _trim_characters() -> str:
    """What a browser's trim removes: space separators (Unicode category Zs),
    tab, line feed, vertical tab, form feed, carriage return, the line and
    paragraph separators, and the byte-order mark."""
    spaces = [chr(c) for c in range(0x10000) if unicodedata.category(chr(c)) == "Zs"]
    return "".join(spaces + ["\t", "\n", "\x0b", "\x0c", "\r", "\u2028", "\u2029", "\ufeff"])


TRIM_CHARACTERS = _trim_characters()


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_trim(c: str | Column) -> Column:
    """Remove every leading and trailing whitespace character (tabs and Unicode spaces too)."""
    return F.btrim(col_(c), F.lit(TRIM_CHARACTERS))


def is_blank_or_null(c: str | Column) -> Column:
    """Null or the empty string; a value of only spaces counts as present."""
    c = col_(c)
    return c.isNull() | (c == F.lit(""))


def is_ascii_digits(c: str | Column) -> Column:
    """True when the value is one or more ASCII digits (null for null)."""
    return col_(c).rlike(r"^[0-9]+\z")


def canonical_digits(c: str | Column) -> Column:
    """Digits without leading zeros ('0' for all zeros); null unless trimmed value is digits."""
    t = full_trim(c)
    return F.when(is_ascii_digits(t), F.regexp_replace(t, r"^0+(?=[0-9])", ""))


# The login form's e-mail rule: no whitespace anywhere, one '@' with text before
# it, and after it a '.' with text on both sides, up to the very end.
EMAIL_PATTERN = r"^[^\s@]+@[^\s@]+\.[^\s@]+\z"


def email_is_valid(c: str | Column) -> Column:
    return col_(c).rlike("(?U)" + EMAIL_PATTERN)


def first_word(c: str | Column) -> Column:
    """Text before the first space, or the whole value."""
    return F.substring_index(col_(c), " ", 1)


def request_path(resource: str | Column) -> Column:
    """A resource without its query ('?...') or fragment ('#...')."""
    return F.regexp_replace(col_(resource), r"(?s)[?#].*\z", "")


def strip_one_trailing_slash(path: str | Column) -> Column:
    return F.regexp_replace(col_(path), r"/\z", "")


def email_key(c: str | Column) -> Column:
    """An address compared case- and space-insensitively."""
    return F.lower(full_trim(c))
