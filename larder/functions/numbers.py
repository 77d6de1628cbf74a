"""Reading numbers from text.

A value is a number when its stripped text is plain decimal or scientific notation;
anything else (``1,200``, ``Rs. 40``, ``inf``, ``0x1p3``, ``1d``) is null.  Numbers are
parsed into a wide decimal so that rounding is exact and an out-of-range value stays
visible to the column-limit checks instead of silently becoming null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.text import present, strip

NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# Numbers as most are written, which one cast reads exactly.
_PLAIN = r"^[+-]?\d{1,27}(\.\d{0,10})?$"

# Wide enough for any realistic amount with ten fractional digits.
WIDE = T.DecimalType(38, 10)

# Stands for every number too large for the type, so that limit checks still see it.
HUGE = "1" + "0" * 27


def number(c: Column) -> Column:
    """The value as decimal(38,10), or null when it is missing or not a number.

    Decimals after the tenth are cut, not rounded, so a later rounding to fewer places or
    truncation sees the value as written.  (Numbers with an exponent are first read with
    twenty decimals.)  What is too large for the type becomes ``HUGE`` with its sign.
    """
    s = strip(present(c))
    cut = F.regexp_replace(s, r"^([+-]?\d*\.\d{10})\d+$", "$1").try_cast(WIDE)
    fine = s.try_cast(T.DecimalType(38, 20))
    small = (fine - fine % F.lit("0.0000000001").cast(T.DecimalType(20, 20))).try_cast(WIDE)
    approximate = s.try_cast("double")
    large = F.when(F.abs(approximate) > 1, F.signum(approximate).cast("int") * F.lit(HUGE).cast(T.DecimalType(28, 0))).otherwise(F.lit(0))
    exact = F.when(F.lower(s).contains("e"), F.coalesce(small, cut)).otherwise(cut)
    rare = F.when(s.rlike(NUMBER_PATTERN), F.coalesce(exact, large.cast(WIDE)))
    return F.when(s.rlike(_PLAIN), s.try_cast(WIDE)).otherwise(rare)


def round_half_away(x: Column, scale: int) -> Column:
    """Round a decimal half away from zero (Spark's ``round`` on decimals is HALF_UP)."""
    return F.round(x, scale)


def truncate(x: Column) -> Column:
    """Drop the fraction of a decimal, toward zero."""
    return F.when(x < 0, F.ceil(x)).otherwise(F.floor(x))


def to_int(x: Column) -> Column:
    """Narrow a whole decimal to int; out of range gives null."""
    return x.try_cast(T.IntegerType())


def money(c: Column) -> Column:
    """A number rounded to cents, still wide (decimal(38,2)) until it is conformed."""
    return round_half_away(number(c), 2).cast(T.DecimalType(38, 2))


def whole_number(c: Column) -> Column:
    """A number rounded half away from zero to an int."""
    return to_int(round_half_away(number(c), 0))


def truncated_int(c: Column) -> Column:
    """A number truncated toward zero to an int."""
    return to_int(truncate(number(c)))


def narrow(x: Column, data_type: T.DataType) -> Column:
    """Cast to a stored type; a value that does not fit becomes null."""
    return x.try_cast(data_type)
