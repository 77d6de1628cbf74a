"""Order analyses beyond the core marts: calendars, mixes, customers and dishes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from larder import schemas
from larder.functions import orders as measures
from larder.functions import text, times
from larder.plans import marts

REVENUE = T.DecimalType(20, 2)


def revenue_reconciliation(base: DataFrame) -> DataFrame:
    """Total orders and revenue as the base and three revenue marts report them."""
    def totals(source: str, df: DataFrame, orders: F.Column, revenue: F.Column) -> DataFrame:
        return df.agg(
            orders.cast("bigint").alias("orders"), revenue.cast(REVENUE).alias("revenue")
        ).select(F.lit(source).alias("source"), "orders", "revenue")

    parts = [
        totals("orders_base", base, F.count(F.lit(1)), F.sum("total")),
        totals("revenue_daily", marts.revenue_daily(base), _orders_sum(), F.sum("revenue")),
        totals("revenue_by_area", marts.revenue_by_area(base), _orders_sum(), F.sum("revenue")),
        totals(
            "restaurant_revenue", marts.restaurant_revenue(base), _orders_sum(), F.sum("revenue")
        ),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def _orders_sum() -> F.Column:
    """Sum of a mart's order counts; a mart with no groups holds zero orders."""
    return F.coalesce(F.sum("orders"), F.lit(0))


def revenue_by_city_month(base: DataFrame) -> DataFrame:
    return base.groupBy("city", times.month_start(F.col("order_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total").alias("revenue")
    )


def orders_by_weekday_hour(fact: DataFrame) -> DataFrame:
    ts = F.col("order_placed_at")
    return fact.groupBy(
        times.weekday_name(ts).alias("weekday"), F.hour(ts).alias("hour")
    ).agg(F.count(F.lit(1)).alias("orders"))


def restaurant_status_ratio(base: DataFrame) -> DataFrame:
    """Each status's share of its restaurant's orders (window over aggregated rows)."""
    counts = base.groupBy("restaurant_id", "order_status").agg(F.count(F.lit(1)).alias("orders"))
    total = F.sum("orders").over(Window.partitionBy("restaurant_id"))
    return counts.select(
        "restaurant_id", "order_status", "orders",
        marts.share_percent(F.col("orders"), total).alias("pct"),
    )


def cancellation_reasons(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("cancellation_reason").isNotNull()).groupBy(
        "order_status", "cancellation_reason"
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("restaurant_compensation").alias("compensation"),
        F.sum("restaurant_penalty").alias("penalty"),
    )


DISCOUNT_OUTPUTS = [
    ("subtotal", "bill_subtotal"),
    ("promo", "restaurant_discount_promo"),
    ("flat", "restaurant_discount_flat"),
    ("gold", "gold_discount"),
    ("brand_pack", "brand_pack_discount"),
]


def discount_totals_daily(base: DataFrame) -> DataFrame:
    return base.groupBy("order_date").agg(
        *[F.sum(src).alias(dst) for dst, src in DISCOUNT_OUTPUTS]
    )


def exact_mean(c: str) -> F.Column:
    """Mean of non-null decimals as a double, from the exact sum and count."""
    return F.try_divide(F.sum(c), F.count(c)).cast("double")


def restaurant_prep_times(fact: DataFrame) -> DataFrame:
    return fact.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("orders"),
        exact_mean("kpt_duration").alias("avg_kpt"),
        exact_mean("rider_wait_time").alias("avg_rider_wait"),
        F.max("kpt_duration").alias("max_kpt"),
    )


def dish_popularity(fact_with_line: DataFrame) -> DataFrame:
    """Orders containing each dish and its total quantity.

    Entries are first combined per (order row, dish), which a popular dish cannot skew
    because the order row is part of the key; the per-dish totals are then partially
    aggregated before their shuffle.
    """
    entries = fact_with_line.where(F.col("items_in_order").isNotNull()).select(
        schemas.LINE_NO,
        F.explode(measures.item_entries(F.col("items_in_order"))).alias("_entry"),
    )
    parsed = entries.select(
        schemas.LINE_NO,
        measures.entry_dish(F.col("_entry")).alias("dish"),
        measures.entry_quantity(F.col("_entry")).alias("_qty"),
    ).where(F.col("dish").isNotNull() & F.col("_qty").isNotNull())
    per_order = parsed.groupBy(schemas.LINE_NO, "dish").agg(F.sum("_qty").alias("_qty"))
    return per_order.groupBy("dish").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("_qty").cast("bigint").alias("quantity")
    )


def customer_order_frequency(fact: DataFrame) -> DataFrame:
    return fact.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("order_placed_at").alias("first_order_at"),
        F.max("order_placed_at").alias("last_order_at"),
        F.sum("total").alias("spend"),
    )


def new_vs_repeat_customers_daily(fact: DataFrame) -> DataFrame:
    """Ordering customers per day, split by whether the day holds their first order.

    Two small per-date tables are joined - one from distinct (customer, date) pairs and
    one from each customer's first date - so no fact-sized join is needed.
    """
    dated = fact.select("customer_id", F.to_date("order_placed_at").alias("order_date"))
    customers = dated.distinct().groupBy("order_date").agg(F.count(F.lit(1)).alias("customers"))
    firsts = (
        dated.groupBy("customer_id").agg(F.min("order_date").alias("order_date"))
        .groupBy("order_date").agg(F.count(F.lit(1)).alias("new_customers"))
    )
    joined = customers.join(firsts, "order_date", "left")
    new = F.coalesce(F.col("new_customers"), F.lit(0)).cast("bigint")
    return joined.select(
        "order_date", "customers", new.alias("new_customers"),
        (F.col("customers") - new).alias("returning"),
    )


def order_calendar_gaps(base: DataFrame) -> DataFrame:
    """Dates between the first and last order date that have no order.

    The calendar has one row per day of the order period (bounded by its length, not by
    the data); the order dates are reduced to distinct days before the anti join.
    """
    days = base.select("order_date").distinct()
    span = base.agg(F.min("order_date").alias("_lo"), F.max("order_date").alias("_hi"))
    calendar = span.where(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence("_lo", "_hi")).alias("gap_date")
    )
    return calendar.join(days, calendar["gap_date"] == days["order_date"], "left_anti")


def approx_order_total_quantiles(base: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Daily median and 90th percentile of totals from mergeable quantile sketches."""
    totals = base.where(F.col("total").isNotNull())
    q = F.percentile_approx("total", [0.5, 0.9], accuracy)
    return totals.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"), q.alias("_q")
    ).select(
        "order_date", "orders",
        F.col("_q")[0].cast(schemas.MONEY).alias("p50"),
        F.col("_q")[1].cast(schemas.MONEY).alias("p90"),
    )


def top_restaurants_per_city(revenue: DataFrame, k: int = 3) -> DataFrame:
    """Top restaurants per city; the rank filter lets Spark limit each city map-side."""
    w = Window.partitionBy("city").orderBy(
        F.col("revenue").desc_nulls_last(), F.col("restaurant_id").asc_nulls_last()
    )
    ranked = revenue.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "city", F.col("rank").cast("int").alias("rank"), "restaurant_id",
        "restaurant_name", "orders", "revenue",
    )


def revenue_running_total(daily: DataFrame) -> DataFrame:
    """Running and trailing seven-day revenue over the order calendar.

    The windows run over one row per order date, a table bounded by the calendar.
    """
    revenue = F.coalesce(F.col("revenue"), F.lit(0).cast(REVENUE)).cast(REVENUE)
    days = daily.select("order_date", revenue.alias("revenue"))
    ordered = Window.orderBy("order_date")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    week = Window.orderBy(F.unix_date("order_date")).rangeBetween(-6, 0)
    return days.select(
        "order_date", "revenue",
        F.sum("revenue").over(running).cast(REVENUE).alias("cumulative_revenue"),
        F.sum("revenue").over(week).cast(REVENUE).alias("revenue_7d"),
    )


def restaurant_hourly_load(fact: DataFrame) -> DataFrame:
    """Orders per restaurant and hour of placement, with the share of the restaurant's day.

    Sizes kitchen staffing per restaurant.  The per-restaurant total is a window over
    the aggregated (restaurant, hour) rows - at most 24 per restaurant.
    """
    counts = fact.groupBy("restaurant_id", F.hour("order_placed_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("orders")
    )
    total = F.sum("orders").over(Window.partitionBy("restaurant_id"))
    return counts.select(
        "restaurant_id", "hour", "orders", marts.share_percent(F.col("orders"), total).alias("pct")
    )


def delivery_type_mix_daily(base: DataFrame) -> DataFrame:
    """Orders and revenue per day and delivery type (platform or self delivery)."""
    return base.groupBy("order_date", "delivery_type").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total").alias("revenue")
    )


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    """Share of each month's new customers who order again, by months since their first.

    Works on distinct (customer, month) rows, so the window per customer holds one row per
    calendar month at most.
    """
    month = times.month_start(F.to_date("order_placed_at"))
    active = fact.select("customer_id", month.alias("_month")).distinct()
    cohort = F.min("_month").over(Window.partitionBy("customer_id"))
    number = lambda d: F.year(d) * 12 + F.month(d)
    since = (number("_month") - number("cohort_month")).cast("int")
    counts = active.withColumn("cohort_month", cohort).groupBy(
        "cohort_month", since.alias("months_since")
    ).agg(F.count(F.lit(1)).alias("customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return counts.withColumn("cohort_size", size).withColumn(
        "retention", F.col("customers") / F.col("cohort_size")
    )


def dishes_ordered_together(fact: DataFrame) -> DataFrame:
    """Pairs of dishes that orders hold together, with their lift over chance.

    Pairs are formed inside each order row and counted with partial aggregation, so a
    popular dish never gathers its orders in one place.
    """
    entries = measures.item_entries(F.col("items_in_order"))
    dish = lambda e: F.when(measures.entry_quantity(e).isNotNull(), measures.entry_dish(e))
    dishes = F.array_sort(F.array_distinct(F.array_compact(F.transform(entries, dish))))
    orders = fact.select(dishes.alias("_dishes")).where(F.size("_dishes") > 0)
    total = orders.agg(F.count(F.lit(1))).scalar()
    single = orders.select(F.explode("_dishes").alias("dish")).groupBy("dish").agg(
        F.count(F.lit(1)).alias("_orders")
    )
    first = orders.select("_dishes", F.posexplode("_dishes").alias("_at", "dish_a"))
    later = F.slice("_dishes", F.col("_at") + 2, F.size("_dishes"))
    pairs = first.select("dish_a", F.explode(later).alias("dish_b")).groupBy("dish_a", "dish_b").agg(
        F.count(F.lit(1)).alias("orders_together")
    )
    counted = pairs.join(single.toDF("dish_a", "orders_a"), "dish_a").join(
        single.toDF("dish_b", "orders_b"), "dish_b"
    )
    lift = F.col("orders_together").cast("double") * total / (
        F.col("orders_a").cast("double") * F.col("orders_b")
    )
    return counted.select(
        "dish_a", "dish_b", "orders_together", "orders_a", "orders_b", lift.alias("lift")
    )


def restaurant_cancellation_trend(fact: DataFrame) -> DataFrame:
    """Weekly share of cancelled and rejected orders per restaurant, against all earlier weeks."""
    status = F.lower(text.strip(F.col("order_status")))
    weekly = fact.groupBy(
        "restaurant_id", F.trunc(F.to_date("order_placed_at"), "week").alias("week")
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(status.isin("cancelled", "rejected")).alias("cancelled"),
    )
    earlier = Window.partitionBy("restaurant_id").orderBy("week").rowsBetween(
        Window.unboundedPreceding, -1
    )
    share = F.col("cancelled") / F.col("orders")
    before = F.sum("cancelled").over(earlier) / F.sum("orders").over(earlier)
    return weekly.withColumns({"share": share, "earlier_share": before}).withColumn(
        "rising", F.coalesce(F.col("share") > F.col("earlier_share"), F.lit(False))
    )
