"""Clickstream analyses: activity, sessions, funnel steps, purchases and traffic.

``user_sk`` is a one-to-one relabelling of the raw user id (missing ids being one
member), so counts of distinct users are taken on the raw id and the surrogate key is
attached only where a report shows it - after aggregating, to one row per user or
session instead of one per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions import times
from larder.operators.lookup import lookup
from larder.plans.clickstream import UserDimension

REVENUE = T.DecimalType(20, 2)
FUNNEL_STEPS = [("viewers", "product_view"), ("carters", "add_to_cart"), ("buyers", "purchase")]
PURCHASE = "purchase"


def dated(events: DataFrame) -> DataFrame:
    """Typed events (see ``clickstream.typed_events``) with their ``event_date``."""
    return events.withColumn("event_date", times.event_date(F.col("timestamp")))


def daily_active_users(events: DataFrame) -> DataFrame:
    """Distinct users and events per day, via per-(day, user) partial counts."""
    per_user = dated(events).groupBy("event_date", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_user.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("users"), F.sum("_n").cast("bigint").alias("events")
    )


def approx_daily_active_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Daily users from HyperLogLog++ sketches (merged map-side), exact event counts.

    The user key is wrapped with its null flag so the missing-id member is counted.
    """
    member = F.struct(F.col("user_id").isNull(), F.col("user_id"))
    return dated(events).groupBy("event_date").agg(
        F.approx_count_distinct(member, rsd).cast("bigint").alias("users_approx"),
        F.count(F.lit(1)).alias("events"),
    )


def funnel_conversion_daily(events: DataFrame) -> DataFrame:
    """Daily users reaching each funnel step, from distinct (day, user, step) rows."""
    step = F.when(F.col("event_name").isin([s for _, s in FUNNEL_STEPS]), F.col("event_name"))
    reached = dated(events).select("event_date", "user_id", step.alias("_step")).distinct()
    return reached.groupBy("event_date").agg(
        *[F.count_if(F.col("_step") == F.lit(s)).alias(name) for name, s in FUNNEL_STEPS]
    )


def purchase_revenue_daily(events: DataFrame) -> DataFrame:
    purchases = dated(events).where(F.col("event_name") == F.lit(PURCHASE))
    per_user = purchases.groupBy("event_date", "user_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_amt")
    )
    return per_user.groupBy("event_date").agg(
        F.sum("_n").cast("bigint").alias("purchases"),
        F.sum("_amt").cast(REVENUE).alias("revenue"),
        F.count(F.lit(1)).alias("buyers"),
    )


def top_products_purchased(events: DataFrame, k: int = 20) -> DataFrame:
    purchases = events.where(
        (F.col("event_name") == F.lit(PURCHASE)) & F.col("productid").isNotNull()
    )
    per_product = purchases.groupBy("productid").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("revenue")
    )
    return per_product.orderBy(F.col("purchases").desc(), F.col("productid").asc()).limit(k)


def user_activity(events: DataFrame, users: UserDimension) -> DataFrame:
    """Per-user activity, aggregated by raw id first, then labelled with ``user_sk``."""
    # Distinct counts copy their input rows, so events are summed up per session and day first.
    per_day = dated(events).groupBy("user_id", "sessionid", "event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_name") == F.lit(PURCHASE)).alias("purchases"),
    )
    per_user = per_day.groupBy("user_id").agg(
        F.sum("events").alias("events"),
        F.count_distinct("sessionid").alias("sessions"),
        F.sum("purchases").alias("purchases"),
        F.count_distinct("event_date").alias("active_days"),
    )
    dim = users.frame.select("user_sk", F.col("user_id").alias("_uid"))
    joined = per_user.join(dim, per_user["user_id"].eqNullSafe(dim["_uid"]), "inner")
    return joined.select("user_sk", "user_id", "events", "sessions", "purchases", "active_days")


def session_summary(events: DataFrame, users: UserDimension) -> DataFrame:
    """One row per (user, session), then labelled with the user's surrogate key."""
    is_purchase = F.col("event_name") == F.lit(PURCHASE)
    ts = times.event_time(F.col("timestamp"))
    per_session = events.where(F.col("sessionid").isNotNull()).groupBy(
        "user_id", "sessionid"
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.min(ts).alias("first_event"),
        F.max(ts).alias("last_event"),
        F.count_if(is_purchase).alias("purchases"),
        F.sum(F.when(is_purchase, F.col("amount"))).cast(REVENUE).alias("amount"),
    )
    dim = users.frame.select(F.col("user_id").alias("_uid"), "user_sk", "_rows")
    labelled = lookup(
        per_session, dim, [("user_id", "_uid")], ["user_sk"],
        how="inner", weight_col="_rows", rows=users.rows,
        total_weight=users.events, null_safe=True,
    )
    duration = times.wall_clock_seconds(F.col("last_event")) - times.wall_clock_seconds(
        F.col("first_event")
    )
    return labelled.select(
        "user_sk", "sessionid", "events", "first_event", "last_event",
        duration.cast("bigint").alias("duration_seconds"), "purchases", "amount",
    )


def hourly_events_by_type(events: DataFrame) -> DataFrame:
    ts = times.event_time(F.col("timestamp"))
    timed = events.select("event_name", ts.alias("_ts")).where(F.col("_ts").isNotNull())
    return timed.groupBy("event_name", times.hour_start(F.col("_ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("events")
    )


def abandoned_carts(events: DataFrame, users: UserDimension) -> DataFrame:
    """Products a user put in the cart and has not bought since, in any session."""
    at = times.event_time(F.col("timestamp"))

    def latest(step: str) -> F.Column:
        return F.max(F.when(F.col("event_name") == F.lit(step), at))

    pairs = events.where(F.col("user_id").isNotNull() & F.col("productid").isNotNull()).groupBy(
        "user_id", "productid"
    ).agg(latest("add_to_cart").alias("added_at"), latest(PURCHASE).alias("_bought_at"))
    left = pairs.where(
        F.col("added_at").isNotNull()
        & (F.col("_bought_at").isNull() | (F.col("_bought_at") < F.col("added_at")))
    )
    dim = users.frame.select(F.col("user_id").alias("_uid"), "user_sk", "_rows")
    return lookup(
        left, dim, [("user_id", "_uid")], ["user_sk"], how="inner", weight_col="_rows",
        rows=users.rows, total_weight=users.events,
    ).select("user_sk", "user_id", "productid", "added_at")
