"""Reporting marts over the order, event and review facts.

``orders_base`` joins each order to its restaurant; the other order marts aggregate it.
Revenue counts every status and ``aov`` averages only non-null totals, so it need not
equal revenue divided by orders.  Aggregations are partial before their shuffle, and
nothing here sorts unless a report asks for an order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from larder import schemas
from larder.functions import orders as measures
from larder.functions import times
from larder.operators.lookup import lookup
from larder.plans.orders import OrderStar

BASE_COLUMNS = [
    "order_id", "order_placed_at", "order_date", "order_status", "delivery_type",
    "distance_km", "items_count", "bill_subtotal", "packaging_charges",
    "restaurant_discount_promo", "restaurant_discount_flat", "gold_discount",
    "brand_pack_discount", "total", "restaurant_id", "restaurant_name", "subzone", "city",
]

PERCENT = T.DecimalType(5, 2)


def orders_base_from(star: OrderStar, keep_line_no: bool = False) -> DataFrame:
    """Order facts joined to their restaurant, with date, distance and item count.

    The restaurant lookup broadcasts a dimension within the size bound and otherwise
    splits restaurants holding a large share of orders off to a broadcast.
    """
    fact = conform_keep_line(star.fact_wide())
    dim = star.restaurants().select(
        F.col("restaurant_id").alias("_rid"),
        "restaurant_name", "subzone", "city", "_rows",
    )
    joined = lookup(
        fact, dim, [("restaurant_id", "_rid")],
        ["restaurant_name", "subzone", "city"],
        how="inner", weight_col="_rows", rows=star.restaurant_rows(),
    )
    names = [F.col("restaurant_name"), F.col("subzone"), F.col("city")]
    line = [F.col(schemas.LINE_NO)] if keep_line_no else []
    return joined.select(*line, *_measures(), *names)


def order_measures(raw_orders: DataFrame) -> DataFrame:
    """``orders_base`` without the restaurant's name and area, for reports that use neither.

    Every order's restaurant is in the dimension, so leaving the lookup out loses no row.
    """
    return conform_keep_line(OrderStar(raw_orders).fact_wide()).select(*_measures())


def _measures() -> list[Column]:
    return [
        F.col("order_id"),
        F.col("order_placed_at"),
        F.to_date("order_placed_at").alias("order_date"),
        F.col("order_status"),
        F.col("delivery_type"),
        measures.distance_km(F.col("distance")).alias("distance_km"),
        measures.items_count(F.col("items_in_order")).alias("items_count"),
        *[F.col(c) for c in BASE_COLUMNS[7:14]],
        F.col("restaurant_id"),
    ]


def conform_keep_line(fact_wide: DataFrame) -> DataFrame:
    """The stored fact types with ``line_no`` kept alongside."""
    return fact_wide.select(
        schemas.LINE_NO,
        *[
            F.col(f.name).try_cast(f.dataType).alias(f.name)
            for f in schemas.FACT_ORDERS.fields
        ],
    )


def orders_base(raw_orders: DataFrame) -> DataFrame:
    return orders_base_from(OrderStar(raw_orders))


def revenue_daily(base: DataFrame) -> DataFrame:
    """Orders, revenue and average order value per order date."""
    return base.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total").alias("revenue"),
        F.try_divide(F.sum("total"), F.count("total")).cast("double").alias("aov"),
    ).select("order_date", "orders", "revenue", "aov")


def revenue_by_area(base: DataFrame) -> DataFrame:
    return base.groupBy("city", "subzone").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total").alias("revenue")
    )


def share_percent(part: F.Column, whole: F.Column) -> F.Column:
    """``100 * part / whole`` rounded half away from zero to two places, exactly."""
    exact = part.cast(T.DecimalType(20, 0)) * F.lit(100) / whole.cast(T.DecimalType(20, 0))
    return F.round(exact, 2).cast(PERCENT)


def order_status_ratio(base: DataFrame) -> DataFrame:
    """Share of each status; the total is a window over the per-status rows only."""
    counts = base.groupBy("order_status").agg(F.count(F.lit(1)).alias("orders"))
    total = F.sum("orders").over(Window.partitionBy())
    return counts.select("order_status", "orders", share_percent(F.col("orders"), total).alias("pct"))


def distance_items_dist(base: DataFrame) -> DataFrame:
    return base.where(F.col("distance_km").isNotNull()).select(
        "order_date", "distance_km", "items_count", "total"
    )


def restaurant_revenue(base: DataFrame) -> DataFrame:
    """Orders and revenue per restaurant, with its name and area."""
    return base.groupBy("restaurant_id", "restaurant_name", "city", "subzone").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total").alias("revenue")
    )


def event_funnel(fact_events: DataFrame) -> DataFrame:
    """Daily events per cleaned event name."""
    return fact_events.groupBy(
        "event_name", times.event_date(F.col("timestamp")).alias("event_date")
    ).agg(F.count(F.lit(1)).alias("events"))


def reviews_summary(fact_reviews: DataFrame) -> DataFrame:
    return fact_reviews.groupBy("score").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("sentiment_score").alias("avg_sentiment")
    )
