"""The order star: order fact, restaurant, ordering-customer and time dimensions.

All four are built from one read of the raw order export.  The dimensions use every raw
row, including rows the fact later drops; the fact keeps rows that have an order id,
restaurant id, customer id and a readable placement time.  Builders keep ``line_no``
and wide money types; ``conform`` narrows to the stored schema after the checks.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder import schemas
from larder.functions import numbers, text, times
from larder.operators.keys import Numbered, number_by_first_appearance
from larder.operators.lookup import materialise

L = schemas.LINE_NO

# Reasons a raw order row is left out of the fact, in the order they are tested.
REJECT_REASONS = [
    ("missing_order_id", "order_id"),
    ("missing_restaurant_id", "restaurant_id"),
    ("missing_customer_id", "customer_id"),
]


def parsed_orders(raw: DataFrame, *more: F.Column) -> DataFrame:
    """Raw order rows with missing markers nulled, times parsed and money typed.

    Every order table derives from these rows, so a load can parse the source once.  Columns
    given as ``more`` are added.
    """
    p = text.present
    money = [numbers.money(F.col(c)).alias(c) for c in schemas.MONEY_COLUMNS]
    listing = [
        text.strip(p(F.col(c))).alias(f"listed_{c}")
        for c in ("restaurant_name", "subzone", "city")
    ]
    return raw.select(
        L,
        p(F.col("order_id")).alias("order_id"),
        p(F.col("restaurant_id")).alias("restaurant_id"),
        text.prefixed("ORD_", p(F.col("customer_id"))).alias("customer_id"),
        times.order_time(p(F.col("order_placed_at"))).alias("order_placed_at"),
        p(F.col("order_status")).alias("order_status"),
        p(F.col("delivery")).alias("delivery_type"),
        p(F.col("distance")).alias("distance"),
        p(F.col("items_in_order")).alias("items_in_order"),
        p(F.col("instructions")).alias("instructions"),
        p(F.col("discount_construct")).alias("discount_construct"),
        p(F.col("cancellation_reason")).alias("cancellation_reason"),
        p(F.col("order_ready_marked")).alias("order_ready_marked"),
        *money,
        *listing,
        *more,
    )


def fact_orders_wide(raw: DataFrame) -> DataFrame:
    """Order fact rows with ``line_no`` kept and money still wide (decimal(38,2))."""
    return fact_from_parsed(parsed_orders(raw))


def fact_from_parsed(parsed: DataFrame) -> DataFrame:
    kept = parsed.where(
        F.col("order_id").isNotNull()
        & F.col("restaurant_id").isNotNull()
        & F.col("customer_id").isNotNull()
        & F.col("order_placed_at").isNotNull()
    )
    return kept.select(L, *schemas.FACT_ORDERS.fieldNames())


def conform(df: DataFrame, table: str) -> DataFrame:
    """Narrow a built table to its stored schema; values that do not fit become null."""
    schema = schemas.WAREHOUSE[table]
    return df.select(
        *[numbers.narrow(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields]
    )


def fact_orders(raw: DataFrame) -> DataFrame:
    return conform(fact_orders_wide(raw), "fact_orders")


def rejected_orders(raw: DataFrame) -> DataFrame:
    """Raw rows the fact drops, with the first reason each fails."""
    parsed = parsed_orders(raw, F.col("order_id").alias("_raw_id"))
    reason = None
    for label, column in REJECT_REASONS:
        cond = F.col(column).isNull()
        reason = F.when(cond, F.lit(label)) if reason is None else reason.when(cond, F.lit(label))
    reason = reason.when(F.col("order_placed_at").isNull(), F.lit("bad_order_time"))
    return (
        parsed.select(L, F.col("_raw_id").alias("order_id"), reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def _restaurant_listing(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        L,
        "restaurant_id",
        F.col("listed_restaurant_name").alias("restaurant_name"),
        F.col("listed_subzone").alias("subzone"),
        F.col("listed_city").alias("city"),
    ).where(F.col("restaurant_id").isNotNull())


def dim_restaurant_weighted(raw: DataFrame) -> DataFrame:
    return restaurants_from_parsed(parsed_orders(raw))


def restaurants_from_parsed(parsed: DataFrame) -> DataFrame:
    """One row per restaurant id plus ``_rows``, the raw rows listing it.

    The kept listing has the smallest stripped name (binary order, nulls last), then the
    smallest ``line_no``; subzone and city come from the same row.  ``min_by`` is
    partially aggregated, so a restaurant with a third of all orders costs one row per
    task before the shuffle.
    """
    listing = _restaurant_listing(parsed)
    rank = F.struct(
        F.col("restaurant_name").isNull(), F.col("restaurant_name"), F.col(L)
    )
    chosen = F.min_by(F.struct("restaurant_name", "subzone", "city"), rank)
    return listing.groupBy("restaurant_id").agg(
        chosen.alias("_kept"), F.count(F.lit(1)).alias("_rows")
    ).select(
        "restaurant_id",
        F.col("_kept.restaurant_name").alias("restaurant_name"),
        F.col("_kept.subzone").alias("subzone"),
        F.col("_kept.city").alias("city"),
        "_rows",
    )


def dim_restaurant(raw: DataFrame) -> DataFrame:
    return dim_restaurant_weighted(raw).select(*schemas.DIM_RESTAURANT.fieldNames())


def restaurant_name_conflicts(raw: DataFrame, dim: DataFrame | None = None) -> DataFrame:
    """Restaurants listed under two or more distinct stripped names."""
    listing = _restaurant_listing(parsed_orders(raw)).where(F.col("restaurant_name").isNotNull())
    names = (
        listing.select("restaurant_id", "restaurant_name").distinct()
        .groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("names"))
        .where(F.col("names") >= 2)
    )
    kept = (dim if dim is not None else dim_restaurant(raw)).select(
        "restaurant_id", F.col("restaurant_name").alias("kept_name")
    )
    return names.join(kept, "restaurant_id", "left").select("restaurant_id", "names", "kept_name")


def dim_customer_orders(raw: DataFrame) -> DataFrame:
    """Distinct ``ORD_`` customer keys over all raw rows with a customer id."""
    return customers_from_parsed(parsed_orders(raw))


def customers_from_parsed(parsed: DataFrame) -> DataFrame:
    return parsed.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()


def dim_time_numbered(raw: DataFrame) -> Numbered:
    return times_from_parsed(parsed_orders(raw))


def times_from_parsed(parsed: DataFrame) -> Numbered:
    """Distinct parsed placement times numbered by first appearance.

    Rows without a readable time share one member whose attributes are all null.
    """
    placed = parsed.select(L, "order_placed_at")
    numbered = number_by_first_appearance(placed, "order_placed_at", L, "time_key")
    ts = F.col("order_placed_at")
    frame = numbered.frame.select(
        F.col("time_key").cast("bigint").alias("time_key"),
        ts,
        F.to_date(ts).alias("date"),
        times.clock_text(ts).alias("time"),
        F.dayofmonth(ts).alias("day"),
        F.month(ts).alias("month"),
        F.year(ts).alias("year"),
        times.weekday_name(ts).alias("weekday"),
    )
    return Numbered(frame, numbered.rows, numbered.weight)


def dim_time(raw: DataFrame) -> DataFrame:
    return dim_time_numbered(raw).frame


class OrderStar:
    """The four order tables built from one read of the raw orders.

    ``persist=True`` (used by the load) keeps the parsed rows in memory, spilling to
    disk, so the source is scanned and parsed once for all four tables; lost blocks
    are recomputed from the source.  Reports that need one table leave it off and let
    Spark prune the scan to that table's columns.
    """

    def __init__(self, raw: DataFrame, persist: bool = False):
        self.raw = raw
        self.parsed = parsed_orders(raw)
        if persist:
            self.parsed = self.parsed.persist(StorageLevel.MEMORY_AND_DISK)
        self._restaurants: DataFrame | None = None
        self._restaurant_rows: int | None = None

    def restaurants(self) -> DataFrame:
        """dim_restaurant with ``_rows``, checkpointed once and reused."""
        if self._restaurants is None:
            self._restaurants = materialise(restaurants_from_parsed(self.parsed))
            self._restaurant_rows = self._restaurants.count()
        return self._restaurants

    def restaurant_rows(self) -> int:
        self.restaurants()
        return self._restaurant_rows

    def fact_wide(self) -> DataFrame:
        return fact_from_parsed(self.parsed)

    def dim_restaurant(self) -> DataFrame:
        return self.restaurants().select(*schemas.DIM_RESTAURANT.fieldNames())

    def dim_customer_orders(self) -> DataFrame:
        return customers_from_parsed(self.parsed)

    def dim_time(self) -> DataFrame:
        return times_from_parsed(self.parsed).frame

    def release(self) -> None:
        self.parsed.unpersist()
