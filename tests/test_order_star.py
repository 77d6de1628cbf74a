"""The order star and its marts on five hand-written raw orders."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from larder import schemas
from larder.plans import marts, orders
from larder.plans.orders import OrderStar

# Made-up raw orders for this test: a padded and a conflicting restaurant name, an
# unreadable total, a missing distance and item list, and an unparseable time.
ROWS = [
    (1, "1", "10", "Bistro", "North", "Alpha", "a", "11:38 PM, September 10 2024", "Delivered", "3km", "2 x Soup, 1 x Tea", "100.00"),
    (2, "2", "10", " Annex ", "South", "Alpha", "b", "11:38 PM, September 10 2024", "Rejected", "<1km", "1 x Tea", "50.50"),
    (3, "3", "10", "Annex", "East", "Alpha", "a", "09:05 AM, September 10 2024", "Delivered", None, None, "oops"),
    (4, "4", "20", "Cafe", "West", "Beta", "c", "12:00 AM, September 11 2024", "Delivered", "2.5km", "3 x Pie", None),
    (5, "5", "30", "Diner", "West", "Beta", "d", "not a time", "Delivered", "1km", "1 x Pie", "10.00"),
]
COLS = ["line_no", "order_id", "restaurant_id", "restaurant_name", "subzone", "city", "customer_id",
        "order_placed_at", "order_status", "distance", "items_in_order", "total"]


@pytest.fixture()
def raw(spark):
    data = [dict(zip(COLS, r)) for r in ROWS]
    full = [tuple(d.get(f.name) for f in schemas.ORDERS_RAW.fields) for d in data]
    return spark.createDataFrame(full, schemas.ORDERS_RAW)


def test_dimensions(raw):
    assert sorted(tuple(r) for r in orders.dim_restaurant(raw).collect()) == [
        ("10", "Annex", "South", "Alpha"), ("20", "Cafe", "West", "Beta"), ("30", "Diner", "West", "Beta"),
    ]
    assert sorted(r[0] for r in orders.dim_customer_orders(raw).collect()) == ["ORD_a", "ORD_b", "ORD_c", "ORD_d"]
    times = {r.time_key: (r.weekday, r.time) for r in orders.dim_time(raw).collect()}
    assert times == {1: ("Tuesday", "23:38:00"), 2: ("Tuesday", "09:05:00"), 3: ("Wednesday", "00:00:00"), 4: (None, None)}


def test_fact(raw):
    fact = {r.order_id: r for r in orders.fact_orders(raw).collect()}
    assert sorted(fact) == ["1", "2", "3", "4"]
    assert fact["3"].total is None and fact["4"].total is None
    assert fact["1"].customer_id == "ORD_a"
    assert fact["4"].order_placed_at == datetime(2024, 9, 11, 0, 0)
    rejected = [tuple(r) for r in orders.rejected_orders(raw).collect()]
    assert rejected == [(5, "5", "bad_order_time")]


def test_restaurant_name_conflicts(raw):
    got = [tuple(r) for r in orders.restaurant_name_conflicts(raw).collect()]
    assert got == [("10", 2, "Annex")]
