"""Parsing order times, event times and dates without depending on the session zone.

Order and event times are wall-clock values with no zone, so they are assembled with
``try_make_timestamp_ntz`` from their parts; an impossible date or time gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.text import collapse_spaces, strip

# "09:19 PM, March 05 2024": hour, minute and day with one or two digits.
ORDER_TIME_PATTERN = r"^(\d{1,2}):(\d{1,2}) ([AaPp][Mm]), ([A-Za-z]+) (\d{1,2}) (\d{4})$"

# "2024-03-05 14:22:31", "2024-03-05T14:22:31" or with a trailing "Z".
EVENT_TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})Z?$"

# A yyyy-mm-dd date, alone or followed by a space or "T" and a time.
EVENT_DATE_PATTERN = r"^(\d{4}-\d{2}-\d{2})([ T]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?)?$"



def order_time(c: Column) -> Column:
    """Parse an order placement time; null when missing, malformed or impossible.

    One pattern match validates the layout.  The calendar date is parsed as a DATE
    (impossible dates such as February 30 give null) and the clock time is added as a
    day-time interval, so the result never passes through the session time zone.
    Field access uses plain substring splits rather than further regular expressions.
    """
    text = collapse_spaces(c)
    clock = F.substring_index(text, ", ", 1)
    day = F.try_to_date(F.substring_index(text, ", ", -1), "MMMM d yyyy")
    hour12 = F.substring_index(clock, ":", 1).try_cast("int")
    minute = F.substring_index(F.substring_index(clock, " ", 1), ":", -1).try_cast("int")
    pm = F.lower(F.substring_index(clock, " ", -1)) == F.lit("pm")
    hour24 = F.when(pm, hour12 % 12 + 12).otherwise(hour12 % 12)
    valid = text.rlike(ORDER_TIME_PATTERN) & hour12.between(1, 12) & minute.between(0, 59)
    return F.when(
        valid,
        day.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hour24, minute, F.lit(0)),
    )


def event_time(c: Column) -> Column:
    """Parse a stripped event timestamp as a zone-less timestamp, else null.

    The layout is fixed-width once validated, so the fields are plain substrings.
    """
    text = strip(c)

    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).try_cast("int")

    return F.when(
        text.rlike(EVENT_TIME_PATTERN),
        F.try_make_timestamp_ntz(
            part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)
        ),
    )


def event_date(c: Column) -> Column:
    """The yyyy-mm-dd date written at the start of the stripped text, else null."""
    text = strip(c)
    return F.when(
        text.rlike(EVENT_DATE_PATTERN),
        F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"),
    )


def weekday_name(ts: Column) -> Column:
    """Full English weekday name (``dayname`` abbreviates)."""
    return F.date_format(ts, "EEEE")


def clock_text(ts: Column) -> Column:
    return F.date_format(ts, "HH:mm:ss")


def month_start(d: Column) -> Column:
    return F.trunc(d, "month").cast("date")


def utc_date_of_seconds(seconds: Column) -> Column:
    """Calendar date (UTC) of a count of seconds since 1970-01-01."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).try_cast("int"))


def hour_start(ts: Column) -> Column:
    """A zone-less timestamp truncated to its hour, computed from its own fields."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def wall_clock_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 00:00 of a zone-less timestamp, from its own fields.

    Differences of these values are exact whatever the session time zone; converting to
    a zoned timestamp first would gain or lose an hour across daylight-saving changes.
    """
    return (
        F.unix_date(F.to_date(ts)).cast("bigint") * F.lit(86400)
        + F.hour(ts) * F.lit(3600)
        + F.minute(ts) * F.lit(60)
        + F.second(ts)
    )
