"""Reports and builds runnable from a folder of raw sources.

Every function takes ``(spark, source_dir)``: ``source_dir`` holds one Parquet dataset
per raw source (``order_history``, ``survey_responses``, ``app_clickstream``,
``product_reviews``, ``sentiment_lexicon``), and the function returns the report as a
lazy DataFrame with its documented columns.  Where a report has a natural order it is
sorted; dashboard lists are top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder import schemas
from larder.operators import quality
from larder.operators.lookup import materialise
from larder.operators.sinks import VersionedWrite, quarantine
from larder.plans import (
    app_reports, audits, clickstream, deliveries, marts, order_reports, orders,
    review_reports, reviews,
)
from larder.plans.listings import product_listing_groups as listing_groups
from larder.plans.orders import OrderStar
from larder.plans.sentiment_model import train_sentiment_model
from larder.sources.raw import SourceFolder


def _src(spark: SparkSession, source_dir: str) -> SourceFolder:
    return SourceFolder(spark, source_dir)


def _base(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.orders_base_from(OrderStar(_src(spark, source_dir).orders()))


def _measures(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.order_measures(_src(spark, source_dir).orders())


def _fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.fact_orders(_src(spark, source_dir).orders())


def _events(spark: SparkSession, source_dir: str) -> DataFrame:
    return clickstream.typed_events(_src(spark, source_dir).clickstream())


def _fact_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return reviews.fact_reviews(src.reviews(), src.lexicon())


def _fact_app_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return clickstream.fact_app_events(_src(spark, source_dir).clickstream())


# Warehouse builds -------------------------------------------------------------------

def fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fact_orders(spark, source_dir)


def dim_restaurant(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.dim_restaurant(_src(spark, source_dir).orders())


def dim_customer_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.dim_customer_orders(_src(spark, source_dir).orders())


def dim_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.dim_time(_src(spark, source_dir).orders())


def dim_user(spark: SparkSession, source_dir: str) -> DataFrame:
    return clickstream.dim_user(_src(spark, source_dir).clickstream())


def fact_app_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fact_app_events(spark, source_dir)


def review_sentiment(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return reviews.review_sentiment(src.reviews(), src.lexicon())


def fact_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fact_reviews(spark, source_dir)


def dim_reviewer(spark: SparkSession, source_dir: str) -> DataFrame:
    return reviews.dim_reviewer(_src(spark, source_dir).reviews())


# Marts ------------------------------------------------------------------------------

def orders_base(spark: SparkSession, source_dir: str) -> DataFrame:
    return _base(spark, source_dir)


def revenue_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.revenue_daily(_measures(spark, source_dir)).orderBy("order_date")


def revenue_by_area(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.revenue_by_area(_base(spark, source_dir)).orderBy(
        F.col("revenue").desc_nulls_first(), F.col("city").asc_nulls_last(),
        F.col("subzone").asc_nulls_last(),
    )


def order_status_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.order_status_ratio(_measures(spark, source_dir)).orderBy(
        F.col("orders").desc(), F.col("order_status").asc_nulls_last()
    )


def distance_items_dist(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.distance_items_dist(_measures(spark, source_dir))


def event_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.event_funnel(_events(spark, source_dir)).orderBy(
        F.col("event_date").asc_nulls_last(), F.col("event_name").asc_nulls_last()
    )


def reviews_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.reviews_summary(_fact_reviews(spark, source_dir)).orderBy("score")


def restaurant_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.restaurant_revenue(_base(spark, source_dir)).orderBy(
        F.col("revenue").desc_nulls_first(), F.col("restaurant_id").asc_nulls_last()
    )


def mart_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    from larder.plans.views import mart_row_counts as counts

    return counts(spark, source_dir)


# Dashboards -------------------------------------------------------------------------


# Order analyses ---------------------------------------------------------------------

def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_reports.revenue_reconciliation(_base(spark, source_dir))


def revenue_by_city_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_reports.revenue_by_city_month(_base(spark, source_dir)).orderBy(
        F.col("city").asc_nulls_last(), "month"
    )


def orders_by_weekday_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_reports.orders_by_weekday_hour(_fact_orders(spark, source_dir))


def restaurant_status_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_reports.restaurant_status_ratio(_measures(spark, source_dir))


def cancellation_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_reports.cancellation_reasons(_fact_orders(spark, source_dir))


def discount_totals_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_reports.discount_totals_daily(_measures(spark, source_dir)).orderBy("order_date")


def restaurant_prep_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_reports.restaurant_prep_times(_fact_orders(spark, source_dir))


def dish_popularity(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = orders.fact_orders_wide(_src(spark, source_dir).orders())
    return order_reports.dish_popularity(fact)


def customer_order_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_reports.customer_order_frequency(_fact_orders(spark, source_dir))


def new_vs_repeat_customers_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_reports.new_vs_repeat_customers_daily(_fact_orders(spark, source_dir)).orderBy(
        "order_date"
    )


def order_calendar_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_reports.order_calendar_gaps(_measures(spark, source_dir)).orderBy("gap_date")


def approx_order_total_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_reports.approx_order_total_quantiles(_measures(spark, source_dir)).orderBy(
        "order_date"
    )


def top_restaurants_per_city(spark: SparkSession, source_dir: str) -> DataFrame:
    revenue = marts.restaurant_revenue(_base(spark, source_dir))
    return order_reports.top_restaurants_per_city(revenue)


def revenue_running_total(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_reports.revenue_running_total(marts.revenue_daily(_measures(spark, source_dir)))


# Clickstream analyses ---------------------------------------------------------------

def daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return app_reports.daily_active_users(_events(spark, source_dir)).orderBy(
        F.col("event_date").asc_nulls_last()
    )


def approx_daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return app_reports.approx_daily_active_users(_events(spark, source_dir)).orderBy(
        F.col("event_date").asc_nulls_last()
    )


def session_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _src(spark, source_dir).clickstream()
    users = clickstream.build_users(raw)
    return app_reports.session_summary(clickstream.typed_events(raw), users)


def funnel_conversion_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return app_reports.funnel_conversion_daily(_events(spark, source_dir)).orderBy(
        F.col("event_date").asc_nulls_last()
    )


def purchase_revenue_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return app_reports.purchase_revenue_daily(_events(spark, source_dir)).orderBy(
        F.col("event_date").asc_nulls_last()
    )


def top_products_purchased(spark: SparkSession, source_dir: str) -> DataFrame:
    return app_reports.top_products_purchased(_events(spark, source_dir))


def user_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _src(spark, source_dir).clickstream()
    users = clickstream.build_users(raw)
    return app_reports.user_activity(clickstream.typed_events(raw), users)


def hourly_events_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return app_reports.hourly_events_by_type(_events(spark, source_dir))


# Survey analyses --------------------------------------------------------------------


# Review analyses --------------------------------------------------------------------

def reviewer_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return review_reports.reviewer_activity(_fact_reviews(spark, source_dir))


def product_listing_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return listing_groups(_src(spark, source_dir).reviews())


def sentiment_model_training(spark: SparkSession, source_dir: str) -> DataFrame:
    return train_sentiment_model(spark, materialise(_fact_reviews(spark, source_dir)))


def product_review_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return review_reports.product_review_scores(_src(spark, source_dir).reviews())


def sentiment_score_disagreement(spark: SparkSession, source_dir: str) -> DataFrame:
    return review_reports.sentiment_score_disagreement(_fact_reviews(spark, source_dir))


def review_helpfulness(spark: SparkSession, source_dir: str) -> DataFrame:
    return review_reports.review_helpfulness(_src(spark, source_dir).reviews()).orderBy("score")


def reviews_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return review_reports.reviews_monthly(_fact_reviews(spark, source_dir)).orderBy("month")


# Checks and audits ------------------------------------------------------------------


def rejected_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order rows the fact drops, stored in the quarantine table ``rejected_orders``."""
    rows = orders.rejected_orders(_src(spark, source_dir).orders())
    return quarantine(spark, "rejected_orders", rows)


def rejected_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review rows the review fact drops, stored in quarantine."""
    rows = reviews.rejected_reviews(_src(spark, source_dir).reviews())
    return quarantine(spark, "rejected_reviews", rows)


def restaurant_name_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.restaurant_name_conflicts(_src(spark, source_dir).orders())


def duplicate_event_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.duplicate_event_rows(_src(spark, source_dir).clickstream())


def _raw_sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    src = _src(spark, source_dir)
    return {
        "survey_responses": src.survey(),
        "order_history": src.orders(),
        "app_clickstream": src.clickstream(),
        "product_reviews": src.reviews(),
    }


def raw_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.raw_null_profile(_raw_sources(spark, source_dir))


def unparsed_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.unparsed_values(_raw_sources(spark, source_dir))


# Load audit -------------------------------------------------------------------------

# Each warehouse table and the raw source it is built from.
TABLE_SOURCES = {
    "dim_restaurant": "order_history",
    "dim_customer_orders": "order_history",
    "dim_time": "order_history",
    "fact_orders": "order_history",
    "dim_user": "app_clickstream",
    "fact_app_events": "app_clickstream",
    "fact_reviews": "product_reviews",
    "dim_reviewer": "product_reviews",
}


def restaurant_hourly_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_reports.restaurant_hourly_load(_fact_orders(spark, source_dir))


def delivery_type_mix_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_reports.delivery_type_mix_daily(_measures(spark, source_dir)).orderBy(
        "order_date", F.col("delivery_type").asc_nulls_last()
    )


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_reports.customer_cohort_retention(_fact_orders(spark, source_dir))


def dishes_ordered_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_reports.dishes_ordered_together(_fact_orders(spark, source_dir))


def restaurant_cancellation_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_reports.restaurant_cancellation_trend(_fact_orders(spark, source_dir))


def abandoned_carts(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _src(spark, source_dir).clickstream()
    return app_reports.abandoned_carts(clickstream.typed_events(raw), clickstream.build_users(raw))


def reviewer_sentiment_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    return review_reports.reviewer_sentiment_drift(_fact_reviews(spark, source_dir))


# Deliveries -------------------------------------------------------------------------


def fact_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the delivery fact as ``dw.fact_deliveries`` and unusable updates in quarantine."""
    src = _src(spark, source_dir)
    judged = materialise(deliveries.judged_updates(src.orders(), src.deliveries()))
    quarantine(spark, "unusable_delivery_updates", deliveries.unusable_updates(judged))
    versions = VersionedWrite(spark)
    versions.write("fact_deliveries", deliveries.fact_deliveries(judged))
    versions.publish()
    return spark.table(f"{versions.database}.fact_deliveries")


def delivery_times_by_area(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    fact = deliveries.fact_deliveries(deliveries.judged_updates(src.orders(), src.deliveries()))
    return deliveries.delivery_times_by_area(fact, OrderStar(src.orders()))
