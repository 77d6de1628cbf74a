"""Delivery fact and trend reports on small hand-written rows, made up for these tests."""

from datetime import date, datetime

import pytest

from larder import schemas
from larder.plans import app_reports, clickstream, deliveries, order_reports, orders, review_reports
from larder.plans.orders import OrderStar


def rows(spark, schema, *records):
    """Raw rows numbered from 1; fields that a record leaves out are null."""
    data = [tuple({"line_no": i, **r}.get(f) for f in schema.fieldNames()) for i, r in enumerate(records, 1)]
    return spark.createDataFrame(data, schema)


def order(order_id, customer, placed, status="Delivered", items=None, restaurant="10"):
    return dict(order_id=order_id, restaurant_id=restaurant, customer_id=customer, order_placed_at=placed,
                order_status=status, items_in_order=items, city="Alpha", subzone="North")


@pytest.fixture(scope="module")
def raw_orders(spark):
    return rows(
        spark, schemas.ORDERS_RAW,
        order("1", "a", "09:00 PM, January 01 2024", items="2 x Tea, 1 x Soup, 1 x Tea"),
        order("2", "a", "09:30 PM, January 08 2024", " CANCELLED ", "1 x Soup, 1 x Pie, 1 x Tea"),
        order("3", "b", "09:10 PM, January 09 2024", "Rejected", "1 x Pie, x"),
        order("4", "a", "01:00 PM, March 05 2024", "Timed out", "x"),
        order("5", "c", "01:00 PM, March 06 2024"),
    )


def update(order_id, status, at, rider="7"):
    return dict(order_id=order_id, rider_id=rider, status=status, updated_at=at)


def test_deliveries(spark, raw_orders):
    updates = rows(
        spark, schemas.DELIVERIES_RAW,
        update("1", "delivered", "2024-01-01 21:40:00", "NA"),
        update("1", " Delivered", "2024-01-01T21:30:00Z", "8"),
        update("1", "delivered", "2024-01-01 21:30:00", "9"),
        update("1", "ASSIGNED", "2024-01-01 21:05:00"),
        update("2", "delivered", "2024-01-07 21:40:00"),
        update("3", "picked_up", "2024-01-09 21:20:00"),
        update("4", "delivered", "pending"), update("99", "delivered", "2024-01-01 21:40:00"),
        update(None, None, None), update("5", "delivered", "2024-03-06 13:00:10"),
    )
    judged = deliveries.judged_updates(raw_orders, updates)
    assert sorted((r.line_no, r.reason) for r in deliveries.unusable_updates(judged).collect()) == [
        (5, "before_placement"), (7, "unreadable_time"), (8, "unknown_order"), (9, "unknown_order")]
    fact = deliveries.fact_deliveries(judged)
    assert {r.order_id: (r.rider_id, r.assigned_at, r.delivery_seconds) for r in fact.collect()} == {
        "1": ("8", datetime(2024, 1, 1, 21, 5), 1800), "3": (None, None, None), "5": ("7", None, 10)}
    area = deliveries.delivery_times_by_area(fact, OrderStar(raw_orders))
    assert sorted(tuple(r) for r in area.collect()) == [
        ("Alpha", "North", 13, 1, 10.0, 10, 10), ("Alpha", "North", 21, 1, 1800.0, 1800, 1800)]


def test_percentiles_are_times_of_real_deliveries(spark, raw_orders):
    seconds = [5, 1, 4, 2, 3, 9, 9, 9, 9, 20]
    fact = spark.createDataFrame(
        [("10", datetime(2024, 1, 1, 8), s) for s in seconds], "restaurant_id string, order_placed_at timestamp_ntz, delivery_seconds long")
    got = deliveries.delivery_times_by_area(fact, OrderStar(raw_orders)).collect()
    assert [tuple(r)[3:] for r in got] == [(10, 7.1, 5, 9)]


def test_cohorts(raw_orders):
    got = order_reports.customer_cohort_retention(orders.fact_orders(raw_orders)).collect()
    assert sorted(tuple(r) for r in got) == [
        (date(2024, 1, 1), 0, 2, 2, 1.0), (date(2024, 1, 1), 2, 1, 2, 0.5), (date(2024, 3, 1), 0, 1, 1, 1.0)]


def test_dishes_ordered_together(raw_orders):
    got = order_reports.dishes_ordered_together(orders.fact_orders(raw_orders)).collect()
    assert sorted(tuple(r) for r in got) == [
        ("Pie", "Soup", 1, 2, 2, 0.75), ("Pie", "Tea", 1, 2, 2, 0.75), ("Soup", "Tea", 2, 2, 2, 1.5)]


def test_cancellation_trend(raw_orders):
    got = order_reports.restaurant_cancellation_trend(orders.fact_orders(raw_orders)).collect()
    assert sorted(tuple(r)[1:] for r in got) == [
        (date(2024, 1, 1), 1, 0, 0.0, None, False), (date(2024, 1, 8), 2, 2, 1.0, 0.0, True),
        (date(2024, 3, 4), 2, 0, 0.0, 2 / 3, False)]


def test_abandoned_carts(spark):
    event = lambda user, kind, product, at: dict(user_id=user, event_type=kind, product_id=product, event_time=at)
    raw = rows(
        spark, schemas.CLICKSTREAM_RAW,
        event("1", "add_to_cart", "p", "2024-01-02 10:00:00"), event("1", "purchase", "p", "2024-01-01 10:00:00"),
        event("1", "add_to_cart", "q", "2024-01-01 10:00:00"), event("1", "purchase", "q", "2024-01-01 10:00:00"),
        event("2", " add_to_cart", "p", "2024-01-03 10:00:00"), event(None, "add_to_cart", "p", "2024-01-03 10:00:00"),
        event("2", "add_to_cart", "nan", "2024-01-03 10:00:00"), event("2", "add_to_cart", "r", "later"),
    )
    got = app_reports.abandoned_carts(clickstream.typed_events(raw), clickstream.build_users(raw)).collect()
    assert sorted(tuple(r) for r in got) == [
        ("CLK_U1", "1", "p", datetime(2024, 1, 2, 10)), ("CLK_U2", "2", "p", datetime(2024, 1, 3, 10))]


def test_sentiment_drift(spark):
    fact = spark.createDataFrame(
        [("a", "0", 0.5), ("a", "86400", 0.0), ("a", "40000000", 0.9), ("a", "80000000", -0.25),
         ("b", "0", 0.5), ("b", "soon", 0.1), ("b", "99999999999999999999", 0.1)],
        "reviewer_id string, time string, sentiment_score double")
    got = review_reports.reviewer_sentiment_drift(fact).collect()
    assert [tuple(r) for r in got] == [("a", 1970, 1972, 0.25, -0.25, -0.5)]
