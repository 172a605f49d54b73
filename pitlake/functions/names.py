"""Column expressions that format person names for display and normalise them for matching."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, lower, regexp_replace, replace, translate

# Maps lowercase Latin letters to ASCII. Stroked letters have no Unicode decomposition.
_UNACCENTED = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xE0, 0x250))
    if letter.islower() and unicodedata.normalize("NFD", letter)[0].isascii()
} | {"đ": "d", "ħ": "h", "ı": "i", "ł": "l", "ø": "o"}

_GENERATION_SUFFIX = r"[\s,]+(?:junior|senior|jr|sr)\.?\s*\z"


def full_name(name_column: str) -> Column:
    """Join a name struct's forename and surname with a space; return null if either is null."""
    return concat(f"{name_column}.forename", lit(" "), f"{name_column}.surname")


def comparison_name(name_column: str) -> Column:
    """Lowercase the full name and remove spaces, preserving accents."""
    return replace(
        lower(concat(f"{name_column}.forename", f"{name_column}.surname")), lit(" ")
    )


def normalised_name(name_column: str) -> Column:
    """Lowercase the full name and strip accents, non-letters and suffixes such as "Junior"."""
    without_suffix = regexp_replace(
        lower(full_name(name_column)), _GENERATION_SUFFIX, ""
    )
    unaccented = translate(
        without_suffix, "".join(_UNACCENTED), "".join(_UNACCENTED.values())
    )
    return regexp_replace(unaccented, r"\P{L}", "")
