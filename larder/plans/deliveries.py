"""Deliveries: riders' status updates put together with the orders they carried.

An update is usable if it names an order of the order fact and has a readable time that is not
before the order was placed.  The earliest time of each status counts, so updates sent again or
late change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from larder import schemas
from larder.functions import text, times
from larder.operators.lookup import lookup
from larder.plans.orders import OrderStar, fact_orders_wide

L = schemas.LINE_NO


def judged_updates(raw_orders: DataFrame, raw_updates: DataFrame) -> DataFrame:
    """Every update with its order's placement, and the ``reason`` if it can't be used.

    An order id on several order rows stands for the earliest placed of them.  Adaptive
    execution splits a skewed partition of updates, so a hot or null order id is no obstacle.
    """
    placement = F.min(F.struct("order_placed_at", "restaurant_id")).alias("placement")
    placed = fact_orders_wide(raw_orders).groupBy("order_id").agg(placement)
    updates = raw_updates.withColumn("_at", times.event_time(text.present(F.col("updated_at"))))
    reason = (
        F.when(F.col("placement").isNull(), "unknown_order")
        .when(F.col("_at").isNull(), "unreadable_time")
        .when(F.col("_at") < F.col("placement.order_placed_at"), "before_placement")
    )
    return updates.join(placed, "order_id", "left").withColumn("reason", reason)


def unusable_updates(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("reason").isNotNull()).select(*schemas.DELIVERIES_RAW.fieldNames(), "reason")


def fact_deliveries(judged: DataFrame) -> DataFrame:
    """One row per order with a usable update: its steps, rider and seconds to delivery."""
    status = F.lower(text.strip(F.col("status")))

    def earliest(name: str) -> F.Column:
        return F.min(F.when(status == F.lit(name), F.col("_at"))).alias(f"{name}_at")

    handover = F.when(
        status == F.lit("delivered"),
        F.struct("_at", L, text.present(F.col("rider_id")).alias("rider_id")),
    )
    steps = judged.where(F.col("reason").isNull()).groupBy("order_id").agg(
        F.min("placement").alias("placement"), F.min(handover).alias("handover"),
        earliest("assigned"), earliest("picked_up"), earliest("delivered"),
    )
    seconds = times.wall_clock_seconds(F.col("delivered_at")) - times.wall_clock_seconds(
        F.col("placement.order_placed_at")
    )
    return steps.select(
        "order_id", "placement.restaurant_id", "placement.order_placed_at", "handover.rider_id",
        "assigned_at", "picked_up_at", "delivered_at", seconds.cast("bigint").alias("delivery_seconds"),
    )


def delivery_times_by_area(fact: DataFrame, star: OrderStar) -> DataFrame:
    """Mean, median and 90th percentile of delivery times per area and hour of placement.

    Deliveries are first counted per area, hour and second; the percentiles are read from the
    running counts, so a busy area costs one row per distinct duration.
    """
    area = star.restaurants().select(F.col("restaurant_id").alias("_rid"), "city", "subzone", "_rows")
    timed = lookup(
        fact.where(F.col("delivery_seconds").isNotNull()), area, [("restaurant_id", "_rid")],
        ["city", "subzone"], weight_col="_rows", rows=star.restaurant_rows(),
    )
    group = ["city", "subzone", "hour"]
    counts = timed.groupBy(
        "city", "subzone", F.hour("order_placed_at").alias("hour"), "delivery_seconds"
    ).agg(F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(*group)
    ranked = counts.withColumns({
        "_upto": F.sum("_n").over(whole.orderBy("delivery_seconds")),
        "_all": F.sum("_n").over(whole),
    })

    def at_rank(tenths: int) -> F.Column:
        reached = F.col("_upto") * 10 >= F.col("_all") * tenths
        return F.min(F.when(reached, F.col("delivery_seconds")))

    return ranked.groupBy(*group).agg(
        F.sum("_n").alias("deliveries"),
        (F.sum(F.col("_n") * F.col("delivery_seconds")) / F.sum("_n")).alias("avg_seconds"),
        at_rank(5).alias("median_seconds"), at_rank(9).alias("p90_seconds"),
    )
