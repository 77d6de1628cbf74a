"""Missing values, stripping and text cleanup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values read as missing, besides the empty field: the default null markers of the
# CSV reader the source files were produced for.  Matched exactly, without trimming.
NULL_TOKENS = [
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Unicode white space (the White_Space property): tabs, line breaks, no-break and
# typographic spaces included.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
_SPACE_RUN = r"(?U)\s+"


_MISSING_TEXT = ["", *NULL_TOKENS]


def is_missing(c: Column) -> Column:
    """True for null, the empty string or one of the null tokens (never null itself)."""
    return F.coalesce(c.isin(_MISSING_TEXT), F.lit(True))


def present(c: Column) -> Column:
    """The raw value, or null when it is missing (a null value fails the test too)."""
    return F.when(~c.isin(_MISSING_TEXT), c)


def strip(c: Column) -> Column:
    """Remove leading and trailing white space of every kind (``F.trim`` leaves tabs).

    A character-set trim, not a regular expression, so it stays cheap per row.
    """
    return F.btrim(c, F.lit(WHITE_SPACE))


def collapse_spaces(c: Column) -> Column:
    """Replace each run of white space by a single space."""
    return F.regexp_replace(c, _SPACE_RUN, " ")


def clean_label(c: Column) -> Column:
    """Missing to null, otherwise stripped; a stripped ``nan`` is null, ``''`` stays."""
    stripped = strip(present(c))
    return F.when(stripped != F.lit("nan"), stripped)


def prefixed(prefix: str, c: Column) -> Column:
    """Namespace a key; null stays null (``concat`` is null-propagating)."""
    return F.concat(F.lit(prefix), c)
