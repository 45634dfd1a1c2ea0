"""Repair of text whose UTF-8 bytes were decoded as Latin-1 (mojibake such as 'Ã³')."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_

# Inverted punctuation of Spanish text, repaired beside the accented letters.
EXTRA_CHARACTERS = "¿¡"


def _accented_letters() -> list[str]:
    """Latin letters with a diacritic (á, Ñ, š, ...) that take two bytes in UTF-8."""
    chars = map(chr, range(0xC0, 0x250))
    return [c for c in chars if unicodedata.category(c).startswith("L")
            and unicodedata.decomposition(c) and not unicodedata.decomposition(c).startswith("<")]


def mojibake_pairs() -> list[tuple[str, str]]:
    """(damaged two-character text, intended character) for each repairable character."""
    chars = _accented_letters() + list(EXTRA_CHARACTERS)
    return [(ch.encode("utf-8").decode("latin-1"), ch) for ch in chars]


_PAIRS = mojibake_pairs()
_LEADS = sorted({bad[0] for bad, _ in _PAIRS})
DAMAGE_PATTERN = "|".join(f"{lead}[{''.join(re.escape(bad[1]) for bad, _ in _PAIRS if bad[0] == lead)}]"
                          for lead in _LEADS)
# A text cut into damaged sequences and everything between them.
_PARTS = rf"(?s){DAMAGE_PATTERN}|[^{''.join(_LEADS)}]++|."


def is_damaged(c: str | Column) -> Column:
    """True when the text holds at least one damaged sequence."""
    return F.coalesce(col_(c).rlike(DAMAGE_PATTERN), F.lit(False))


def _replace_all(c: Column) -> Column:
    """Every damaged sequence replaced at once."""
    letters = F.create_map(*[F.lit(x) for pair in _PAIRS for x in pair])
    parts = F.regexp_extract_all(c, F.lit(_PARTS), F.lit(0))
    return F.array_join(F.transform(parts, lambda p: F.when(F.char_length(p) == 2, F.coalesce(letters[p], p))
                                    .otherwise(p)), "")


def repair_text(c: str | Column) -> Column:
    """Replace damaged sequences by their characters until none is left; clean text is unchanged.

    In text damaged more than once a repaired character can complete another
    damaged sequence. Only 'Ã', 'Â' and the inverted punctuation can do so
    without end, so runs of those are resolved first. Of the letters made
    after that, some begin a further sequence but none ends one: a second
    replacement finishes the text, and repairing it again changes nothing.
    """
    out = F.regexp_replace(col_(c), "Ã\u0083+", "Ã")
    out = F.regexp_replace(out, "Ã\u0082", "Â")
    out = F.regexp_replace(out, f"Â+([{EXTRA_CHARACTERS}])", "$1")
    return _replace_all(_replace_all(out))
