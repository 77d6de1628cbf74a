"""Order measures read from free text: distance, line items and dish entries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.text import strip

DISTANCE = T.DecimalType(18, 6)

# One entry of an item list: "<quantity> x <dish>".
ITEM_ENTRY_PATTERN = r"^(\d+) x (.*)$"


def distance_km(c: Column) -> Column:
    """Digits and dots of the lower-cased text as a number; units are ignored.

    ``<1km`` reads 1, ``500m`` 500 and ``2-3km`` 23; ``1.2.3`` or no digits give null.
    """
    digits = F.nullif(F.regexp_replace(F.lower(c), r"[^0-9.]", ""), F.lit(""))
    return digits.try_cast(DISTANCE)


def items_count(c: Column) -> Column:
    """Number of line items: non-overlapping `` x `` separators, 0 when there is no list."""
    return F.coalesce(F.regexp_count(c, F.lit(" x ")), F.lit(0)).cast("int")


def item_entries(c: Column) -> Column:
    """The list split into its ``, ``-separated entries."""
    return F.split(c, ", ")


def entry_quantity(entry: Column) -> Column:
    return F.when(
        entry.rlike(ITEM_ENTRY_PATTERN),
        F.regexp_extract(entry, ITEM_ENTRY_PATTERN, 1).try_cast("bigint"),
    )


def entry_dish(entry: Column) -> Column:
    return F.when(
        entry.rlike(ITEM_ENTRY_PATTERN),
        strip(F.regexp_extract(entry, ITEM_ENTRY_PATTERN, 2)),
    )
