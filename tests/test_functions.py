"""Column rules on small hand-built rows, odd values included.

All values are made up for these tests.
"""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from larder.functions import numbers, orders, text, times


def one_column(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def apply(spark, values, expr):
    df = one_column(spark, values)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_missing_tokens_are_null_without_trimming(spark):
    got = apply(spark, ["", "NA", " NA ", "nan", "None", "x", None, "#N/A N/A"], text.present)
    assert got == [None, None, " NA ", None, None, "x", None, None]


def test_numbers_accept_only_plain_and_scientific_notation(spark):
    got = apply(spark, [" 4 ", "1e2", "1,200", "1d", "inf", "abc", "-.5", "0x1p3", "NaN"], numbers.number)
    assert got == [Decimal("4"), Decimal("100"), None, None, None, None, Decimal("-0.5"), None, None]


def test_truncation_is_toward_zero(spark):
    assert apply(spark, ["3.7", "-3.7", "24.5"], numbers.truncated_int) == [3, -3, 24]


def test_money_rounds_half_away_from_zero(spark):
    got = apply(spark, ["2.675", "-2.675", "10", "Rs. 40", "1,250.00"], numbers.money)
    assert got == [Decimal("2.68"), Decimal("-2.68"), Decimal("10.00"), None, None]


def test_whole_number_rounds_half_away_from_zero(spark):
    assert apply(spark, ["2.5", "12.0", "s-1", "-2.5"], numbers.whole_number) == [3, 12, None, -3]


def test_clean_label_strips_every_space_and_nulls_nan(spark):
    got = apply(spark, ["\tclick", " nan ", "  ", " page_view ", "nan", ""], text.clean_label)
    assert got == ["click", None, "", "page_view", None, None]


def test_order_time_parsing(spark):
    got = apply(
        spark,
        [
            "12:00 AM, May 1 2024",
            "3:5 pm, May 1 2024",
            "1:00 PM, Sep 10 2024",
            "1:00 PM, February 30 2024",
            "12:61 AM, June 02 2024",
            "25:10 PM, March 03 2024",
            "09:19  PM,  March 05 2024",
            "2024-05-01 10:00",
            "0:30 AM, May 1 2024",
            "12:30 PM, MARCH 5 2024",
        ],
        times.order_time,
    )
    assert got == [
        datetime(2024, 5, 1, 0, 0),
        datetime(2024, 5, 1, 15, 5),
        None,
        None,
        None,
        None,
        datetime(2024, 3, 5, 21, 19),
        None,
        None,
        datetime(2024, 3, 5, 12, 30),
    ]


def test_distance_ignores_units(spark):
    got = apply(spark, ["<1km", "2.5 KM", "500m", "2-3km", "nan", "1.2.3", None, "near"], orders.distance_km)
    assert [None if g is None else float(g) for g in got] == [1, 2.5, 500, 23, None, None, None, None]


def test_items_count_counts_line_items(spark):
    got = apply(spark, ["2 x A, 1 x B", "a x x b", "1 X A", None], orders.items_count)
    assert got == [2, 1, 0, 0]


def test_event_date_and_time(spark):
    values = ["2024-03-05 14:22:31", " 2024-03-05T14:22:31Z ", "05/03/2024 14:22", "2024-02-30 10:00:00", None, "2024-03-05"]
    assert apply(spark, values, times.event_date) == [
        datetime(2024, 3, 5).date(), datetime(2024, 3, 5).date(), None, None, None, datetime(2024, 3, 5).date(),
    ]
    assert apply(spark, values, times.event_time) == [
        datetime(2024, 3, 5, 14, 22, 31), datetime(2024, 3, 5, 14, 22, 31), None, None, None, None,
    ]


def test_share_percent_rounds_half_away(spark):
    from larder.plans.marts import share_percent

    df = spark.createDataFrame([(1, 32), (31, 32), (1, 3)], "n long, t long")
    got = [r[0] for r in df.select(share_percent(F.col("n"), F.col("t"))).collect()]
    assert got == [Decimal("3.13"), Decimal("96.88"), Decimal("33.33")]
