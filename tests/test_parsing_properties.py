"""Parsing rules agree with plain-Python versions of the same rules on generated text.

The strings are made up by the generator: mixes of digits, signs, dots, exponents,
spaces, month names and unit letters, valid and invalid alike.
"""

import calendar
import re
from datetime import date, datetime
from decimal import ROUND_DOWN, Decimal, InvalidOperation, localcontext

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from larder.functions import numbers, orders, text, times

SETTINGS = settings(max_examples=60, deadline=None, suppress_health_check=list(HealthCheck))
WS = "\t\n\x0b\x0c\r \x85\xa0                　"
MISSING = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
           "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}


def spark_values(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[1] for r in df.select("i", expr(F.col("v"))).orderBy("i").collect()]


def py_number(v):
    if v is None or v in MISSING:
        return None
    s = v.strip(WS)
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", s):
        return None
    try:
        d = Decimal(s)
    except InvalidOperation:
        return None
    if d.is_zero():
        return Decimal(0)
    if d.adjusted() >= 28:
        return Decimal(10) ** 27 * (1 if d > 0 else -1)
    with localcontext() as ctx:
        ctx.prec = 400
        return d.quantize(Decimal("1E-10"), rounding=ROUND_DOWN)


number_text = st.one_of(
    st.sampled_from(sorted(MISSING) + [" 4 ", "1e2", "1,200", "inf", "-.5", "5.", ".", "1d", "0x1p3"]),
    st.from_regex(r"[ \t]?[+-]?[0-9]{0,4}(\.[0-9]{0,3})?([eE][+-]?[0-9]{1,2})?[ \xa0]?", fullmatch=True),
    st.text(alphabet="0123456789.+-eE ,x", max_size=8),
)


@SETTINGS
@given(st.lists(number_text, min_size=1, max_size=30))
def test_number_matches_python(spark, values):
    got = spark_values(spark, values, numbers.number)
    for v, g in zip(values, got):
        want = py_number(v)
        assert (g is None) == (want is None), v
        if want is not None:
            assert g == want, v


MONTHS = [calendar.month_name[i] for i in range(1, 13)]


def py_order_time(v):
    if v is None or v in MISSING:
        return None
    t = re.sub(r"\s+", " ", v)
    m = re.fullmatch(r"(\d{1,2}):(\d{1,2}) ([AaPp][Mm]), ([A-Za-z]+) (\d{1,2}) (\d{4})", t)
    if not m:
        return None
    h, mi, ap, mon, d, y = m.groups()
    h, mi, d, y = int(h), int(mi), int(d), int(y)
    names = [x.lower() for x in MONTHS]
    if not (1 <= h <= 12 and 0 <= mi <= 59) or mon.lower() not in names:
        return None
    try:
        day = date(y, names.index(mon.lower()) + 1, d)
    except ValueError:
        return None
    hour = h % 12 + (12 if ap.lower() == "pm" else 0)
    return datetime(day.year, day.month, day.day, hour, mi)


order_text = st.builds(
    lambda h, mi, ap, mon, d, y, sp: f"{h}:{mi}{sp}{ap},{sp}{mon} {d} {y}",
    st.sampled_from(["0", "1", "09", "12", "13", "7"]),
    st.sampled_from(["0", "05", "5", "59", "60", "61"]),
    st.sampled_from(["AM", "pm", "Pm", "XM"]),
    st.sampled_from(MONTHS + ["Sep", "MARCH", "Febuary"]),
    st.sampled_from(["1", "05", "29", "30", "31", "0", "32"]),
    st.sampled_from(["2024", "2023", "24"]),
    st.sampled_from([" ", "  ", "\t"]),
)


@SETTINGS
@given(st.lists(st.one_of(order_text, number_text), min_size=1, max_size=30))
def test_order_time_matches_python(spark, values):
    got = spark_values(spark, values, times.order_time)
    assert got == [py_order_time(v) for v in values]


def py_distance(v):
    if v is None:
        return None
    s = re.sub(r"[^0-9.]", "", v.lower())
    if s == "" or s.count(".") > 1 or s == ".":
        return None
    return Decimal(s)


@SETTINGS
@given(st.lists(st.text(alphabet="0123456789.kmKM<>- x", max_size=8), min_size=1, max_size=30))
def test_distance_matches_python(spark, values):
    got = spark_values(spark, values, orders.distance_km)
    for v, g in zip(values, got):
        want = py_distance(v)
        assert (g is None) == (want is None), v
        if want is not None and len(str(int(want))) <= 12:
            assert g == want, v


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet="12 xX,ab", max_size=12)), min_size=1, max_size=30))
def test_items_count_matches_python(spark, values):
    got = spark_values(spark, values, orders.items_count)
    assert got == [0 if v is None else v.count(" x ") for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.sampled_from(sorted(MISSING)), st.text(alphabet=" \txyNa" + "\xa0", max_size=6)),
                min_size=1, max_size=30))
def test_clean_label_matches_python(spark, values):
    def py(v):
        if v is None or v in MISSING:
            return None
        s = v.strip(WS)
        return None if s == "nan" else s

    assert spark_values(spark, values, text.clean_label) == [py(v) for v in values]


event_text = st.builds(
    lambda y, mo, d, sep, h, mi, s, z, pad: f"{pad}{y}-{mo}-{d}{sep}{h}:{mi}:{s}{z}{pad}",
    st.sampled_from(["2024", "2023", "999"]),
    st.sampled_from(["01", "02", "13", "1"]),
    st.sampled_from(["01", "29", "30", "31", "5"]),
    st.sampled_from([" ", "T", "", "  "]),
    st.sampled_from(["00", "23", "24", "7"]),
    st.sampled_from(["00", "59", "60"]),
    st.sampled_from(["00", "31", "61"]),
    st.sampled_from(["", "Z", "+01:00"]),
    st.sampled_from(["", " ", "\t"]),
)


def py_event_date(v):
    if v is None:
        return None
    s = v.strip(WS)
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})([ T]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?)?", s)
    if not m:
        return None
    try:
        return date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def py_event_time(v):
    if v is None:
        return None
    s = v.strip(WS)
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})Z?", s)
    if not m:
        return None
    try:
        return datetime(*[int(x) for x in m.groups()])
    except ValueError:
        return None


@SETTINGS
@given(st.lists(st.one_of(st.none(), event_text, st.sampled_from(["05/03/2024 14:22", "2024-03-05"])),
                min_size=1, max_size=30))
def test_event_date_and_time_match_python(spark, values):
    assert spark_values(spark, values, times.event_date) == [py_event_date(v) for v in values]
    assert spark_values(spark, values, times.event_time) == [py_event_time(v) for v in values]
